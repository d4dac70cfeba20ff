"""Mix sources to target weights by weighted random order without replacement.

Every source gets a target number of words. A document's place in its source is an
exponential key, ``-ln(u) / quality``, so that better documents tend to come first.
A source gives as many complete epochs as fit its target, then the documents with the
smallest keys until the rest of the target is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbory.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: Keys are counted in this many equal ranges of a source; only inside one are documents put in order.
KEY_RANGES = 1 << 16
LEAST_QUALITY = 0.1


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality``: words of the text (null: none), and the share
    of letters in it as a simple measure of prose, never under ``LEAST_QUALITY``."""
    letters = F.regexp_count("text", F.lit(r"\p{L}")) / F.greatest(F.length("text"), F.lit(1))
    return docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORDS)).cast("long"), F.lit(0)).alias("size"),
                       F.greatest(F.coalesce(letters, F.lit(0.0)), F.lit(LEAST_QUALITY)).alias("quality"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    The sources, by code point with null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``most_epochs`` times its source; what
    is over goes to the others by weight. The cut-off is found in one pass over the
    sources in the order in which they fill up.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    s = sizes.withColumn("weight", w).withColumn("limit", F.col("source_size") * float(most_epochs))
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    s = (s.withColumn("budget", F.sum("source_size").over(everything) * float(total_share))
         .withColumn("full_before", F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
         .withColumn("weight_left", F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("level", (F.col("budget") - F.col("full_before")) / F.col("weight_left")))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("full_before", "level"))).over(everything)["level"]
    return s.select("source", "source_size", F.least(F.col("limit"), F.coalesce(open_level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                most_epochs: float = 2, seed: int = 7) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``sized(doc_id, source, size, quality)``.

    ``taken`` counts the words that the mix takes, repeats included: whole documents
    only, so a source ends within half a document of its target. The random numbers
    come from ``doc_id`` and ``seed``, so reruns agree. A null source is a source of its
    own; documents without words take nothing. Other columns are ignored. No task holds
    a whole source: prefix sums run over ranges of the key, then inside each range.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    key = -F.log(u) / F.col("quality")
    # Scaled so that no range holds more than ten times its share, be a source all of the least or of full quality.
    rows = (sized.select("doc_id", "source", "size", key.alias("key"))
            .withColumn("range", F.floor((1 - F.exp(-LEAST_QUALITY * F.col("key"))) * KEY_RANGES)))
    ranges = materialize(rows.groupBy("source", "range").agg(F.sum("size").alias("in_range")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("in_range").alias("source_size")), weights, total_share, most_epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.withColumn("offset", F.coalesce(F.sum("in_range").over(before), F.lit(0)))
               .withColumnRenamed("source", "s").withColumnRenamed("range", "r")
               .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source", "in_range"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    start = F.col("offset") + F.coalesce(F.col("prior"), F.lit(0))
    part = F.when(start + F.col("size") / 2 <= F.col("target") - epochs * F.col("source_size"), 1).otherwise(0)
    return (rows.withColumn("prior", F.sum("size").over(inside))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (epochs + part)).cast("long").alias("taken")))

"""Find benchmark items inside documents by size-partitioned MinHash containment.

A short test item inside a long document has a tiny Jaccard similarity, so the search
asks for containment instead: which share of the item's word shingles occurs in the
document. Items are partitioned by size. Each item is sketched by its smallest shingle
hashes; its size class says how many of them a document must hold, and how many shingles
a document needs to be worth a look. The candidates are then verified by exact
containment of the shingles' text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbory.session import materialize

#: Smallest hashes kept of an item. At a containment of 0.8 a document misses more than
#: ten of 16 with a probability of about one in 50,000.
MINIMA = 16
ENOUGH = 6


def _worded(texts: DataFrame, key: str) -> DataFrame:
    """``entry, words``: the lower-case runs of letters and digits of each text that has any.

    An entry is an id with a hash of its text, so texts that share an id stay apart.
    Entries compare as equal where both ids are null.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return texts.select(F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("version")).alias("entry"), words.alias("words")).filter(F.size("words") > 0)


def _shingles(worded: DataFrame, width: int) -> DataFrame:
    """``entry, size, hash, shingle``: one row for each run of ``width`` words, ``size`` in all."""
    size = F.size("words") - width + 1
    parts = [F.get("words", F.col("at") + i) for i in range(width)]
    return (worded.filter(size > 0).select("entry", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), size - 1)).alias("at"))
            .select("entry", "size", F.xxhash64(*parts).alias("hash"), F.concat_ws(" ", *parts).alias("shingle")))


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, shared, item_size, containment``: the items found in each document.

    ``docs(doc_id, text)`` is searched for ``benchmark(item_id, text)``; a pair is
    returned when at least ``containment`` of the item's distinct shingles occur in the
    document. Case and punctuation do not matter. An item shorter than a shingle is one
    shingle of its own length, and found in every document that holds these words in a
    row. Null and empty texts match nothing. Each text is judged by itself: rows that
    share an id, null included, give one result for a pair of ids, that of the highest
    containment. Other columns are ignored.
    """
    items = materialize(_worded(benchmark, "item_id").distinct(), "benchmark-words")
    # At most one width for each length up to that of a shingle.
    widths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect()) or [shingle_words]
    width = F.least(F.size("words"), F.lit(shingle_words))
    items = materialize(reduce(DataFrame.unionByName, [_shingles(items.filter(width == w), w).select("entry", "hash", "shingle") for w in widths])
                        .distinct().withColumnRenamed("entry", "item"), "benchmark")
    # Written, so that Spark knows its size and can split an item that very many documents hold.
    sizes = materialize(items.groupBy("item").agg(F.count("*").alias("item_size")), "item-sizes")
    smallest = Window.partitionBy("item").orderBy("hash")
    size_class = F.floor(F.log2("item_size"))
    sketch = (items.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= MINIMA)
              .join(sizes, "item")
              .select("hash", "item", F.ceil(F.pow(F.lit(2), size_class) * containment).alias("least_size"),
                      F.least(F.lit(ENOUGH), F.ceil(F.least("item_size", F.lit(MINIMA)) * containment)).alias("enough")))
    sketch = materialize(sketch, "sketch")

    def shingles(worded: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [_shingles(worded, w) for w in widths])

    hits = shingles(_worded(docs, "doc_id")).select("entry", "size", "hash").join(sketch, "hash").filter("size >= least_size")
    candidates = materialize(hits.groupBy("entry", "item").agg(F.count_distinct("hash").alias("n"), F.first("enough").alias("enough"))
                             .filter("n >= enough").select("entry", "item"), "candidates")
    # Only the shingles of a document's own candidates are looked up in it, so a frequent shingle meets no other items.
    wanted = materialize(candidates.join(items.select("item", "shingle"), "item"), "wanted-shingles")
    texts = _worded(docs, "doc_id").join(candidates.select("entry").distinct(), "entry", "left_semi")
    shared = (wanted.join(shingles(texts).select("entry", "shingle").distinct(), ["entry", "shingle"])
              .groupBy("entry", "item").agg(F.count("*").alias("shared")))
    found = shared.join(sizes, "item").withColumn("containment", F.col("shared") / F.col("item_size")).filter(F.col("containment") >= containment)
    return (found.groupBy(F.col("entry.id").alias("doc_id"), F.col("item.id").alias("item_id"))
            .agg(F.max(F.struct("containment", "shared", "item_size")).alias("best"))
            .select("doc_id", "item_id", "best.shared", "best.item_size", "best.containment"))

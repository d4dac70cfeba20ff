"""Remove runs of lines that repeat across a corpus.

Lines are grouped into chunks whose boundaries depend on the lines around them alone: a hash
that rolls over the hashes of neighbouring lines says where one ends. So a shared run has the
same chunks wherever it stands, and a chunk of several lines that an earlier document holds
is removed in one piece. What is left of shared runs, at their ends or because they are short,
is found by pairs of neighbouring lines. Blank lines belong to what is around them, and every
removal follows a comparison of bytes.

Of every repeated pair of lines the first copy stays, even where it is part of a run that
would go. So lines that stood together still do so somewhere. A single line that repeats
between others stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbory.session import materialize

#: Lines in a chunk, on average.
CHUNK_LINES = 4


def _chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, version, start, n, hash, filled, following, hashes``: the chunks of each text.

    A chunk has ``n`` lines from ``start``, counted from 1; those in ``filled`` have text.
    ``following`` is the next such line after it, null at the end, and ``hashes`` are those
    of all lines up to that one.
    """
    lined = (docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n", -1).alias("lines"))
             .select("doc_id", "version", F.transform("lines", lambda x: F.xxhash64(x)).alias("all"),
                     F.filter(F.transform("lines", lambda x, i: F.when(x.rlike(r"\S"), i + 1)), lambda i: i.isNotNull()).alias("at")))
    line = lambda k: F.get("all", F.get("at", k) - 1)
    ends = F.transform("at", lambda x, k: F.when((k == F.size("at") - 1) | (F.pmod(F.xxhash64(line(k), line(k + 1)), F.lit(CHUNK_LINES)) == 0), k + 1))
    # An inner explode would filter by its array first, and compute that anew for each line.
    cut = (lined.withColumn("ends", F.filter(ends, lambda k: k.isNotNull()))
           .select("doc_id", "version", "all", "at", "ends", F.posexplode_outer("ends").alias("i", "next")).filter("next is not null")
           .withColumn("k", F.when(F.col("i") == 0, 0).otherwise(F.get("ends", F.col("i") - 1))))
    start, stop, following = F.get("at", "k"), F.get("at", F.col("next") - 1), F.get("at", "next")
    return cut.select("doc_id", "version", start.alias("start"), (stop - start + 1).alias("n"), F.xxhash64(F.slice("all", start, stop - start + 1)).alias("hash"),
                      F.slice("at", F.col("k") + 1, F.col("next") - F.col("k")).alias("filled"), following.alias("following"),
                      F.slice("all", start, F.coalesce(following, stop) - start + 1).alias("hashes"))


def _pairs(chunks: DataFrame) -> DataFrame:
    """``doc_id, version, start, n, hash, again``: neighbouring lines with text, but for those inside of removed chunks.

    ``again`` marks pairs whose other copies may all be inside of removed chunks.
    """
    size = F.size("filled")
    low, high = F.when(F.col("copy"), size - 1).otherwise(0), size - F.when(F.col("following").isNull(), 2).otherwise(1)
    inner = F.col("i") < size - 1
    stop = F.when(inner, F.get("filled", F.col("i") + 1)).otherwise(F.col("following"))
    return (chunks.filter(low <= high).select("*", F.explode(F.sequence(low, high)).alias("i"))
            .select("doc_id", "version", F.get("filled", "i").alias("at"), stop.alias("stop"), "start", "hashes", (inner & F.col("first").isNotNull()).alias("again"))
            .select("doc_id", "version", F.col("at").alias("start"), (F.col("stop") - F.col("at") + 1).alias("n"),
                    F.xxhash64(F.slice("hashes", F.col("at") - F.col("start") + 1, F.col("stop") - F.col("at") + 1)).alias("hash"), "again"))


def _first_copies(spans: DataFrame, again: Column) -> DataFrame:
    """``hash, first``: the first place of each span that has several, or for which ``again`` is true."""
    place = F.struct("doc_id", "start", "version")
    found = spans.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max(again).alias("again"))
    # Written first, so that Spark shuffles both sides of the join and can split a span that very many documents hold.
    return materialize(found.filter(F.col("again") | ~F.col("first").eqNullSafe(F.col("last"))).select("hash", "first"), "first-lines").hint("merge")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, lines_removed`` for every row of ``docs(doc_id, text)``.

    The first copy is the one with the smallest ``doc_id``, then the earliest in its text.
    A line goes if it is part of a later copy of a pair, and of no first copy of a
    repeated one. A document whose every line is removed gets an empty text; a null text
    stays null. Rows equal in ``doc_id`` and text count as one document and get the same
    result. Other columns are ignored.
    """
    in_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    stays = in_first & (F.col("start") == F.col("first.start"))
    chunks = materialize(_chunks(docs), "line-chunks")
    several = F.size("filled") > 1
    chunks = chunks.join(_first_copies(chunks.filter(several), F.lit(False)), "hash", "left")
    chunks = materialize(chunks.withColumn("copy", F.col("first").isNotNull() & ~stays), "judged-chunks")
    pairs = _pairs(chunks)
    ahead = F.col("start") - F.col("first.start")
    # A pair that begins inside its own first copy, as in three equal lines, is no copy of it.
    pairs = pairs.join(_first_copies(pairs, F.col("again")), "hash").filter(~(in_first & (ahead > 0) & (ahead < F.col("n"))))
    span = ["doc_id", "version", "start", "n", "hash"]
    repeated = (chunks.filter("first is not null").select(*span, stays.alias("stays"), F.lit(False).alias("pair"))
                .unionByName(pairs.select(*span, stays.alias("stays"), F.lit(True).alias("pair"))))
    # The bytes of the repeated spans alone, one row for each.
    spans = repeated.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "hash", "stays", "pair")).alias("spans"))
    spans = materialize(spans, "line-spans").withColumnsRenamed({"doc_id": "d", "version": "v"})
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    # What repeats grows with the corpus, so it is never broadcast: both sides are shuffled at any size.
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))
    found = (texts.join(spans.hint("merge"), same).select("doc_id", "version", F.split("text", "\n", -1).alias("lines"), F.explode("spans").alias("s"))
             .select("doc_id", "version", "s.*", F.array_join(F.slice("lines", F.col("s.start"), F.col("s.n")), "\n").alias("bytes")))
    found = materialize(found, "line-bytes")
    kept = found.filter("stays").select("hash", "bytes")
    gone = found.filter("not stays").join(kept.hint("merge"), ["hash", "bytes"], "left_semi").select("doc_id", "version", "start", "n", "stays")
    judged = gone.unionByName(found.filter("stays and pair").select("doc_id", "version", "start", "n", "stays"))
    numbers = F.sequence("start", F.col("start") + F.col("n") - 1)
    listed = lambda chosen: F.flatten(F.collect_set(F.when(chosen, numbers)))
    drop = (judged.groupBy("doc_id", "version").agg(F.sort_array(F.array_except(listed(~F.col("stays")), listed(F.col("stays")))).alias("drop"))
            .filter(F.size("drop") > 0).withColumnsRenamed({"doc_id": "d", "version": "v"}))
    # Lines in a row become one run.
    begins = F.filter("drop", lambda x, i: (i == 0) | (x > F.get("drop", i - 1) + 1))
    ends = F.filter("drop", lambda x, i: (i == F.size("drop") - 1) | (F.get("drop", i + 1) > x + 1))
    runs = materialize(drop.select("d", "v", F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), b.alias("stop"))).alias("runs")), "line-drops")
    lined = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n", -1).alias("lines"))
    # What lies between the runs, each piece from the end of one to the start of the next.
    after = lambda i: F.when(i == 0, F.lit(1)).otherwise(F.get("runs", i - 1)["stop"] + 1)
    starts = F.concat(F.transform("runs", lambda r: r["start"]), F.array(F.size("lines") + 1))
    rest = F.flatten(F.transform(starts, lambda start, i: F.slice("lines", after(i), start - after(i))))
    return (lined.join(runs.hint("merge"), same, "left")
            .select("doc_id", F.array_join(F.when(F.col("runs").isNull(), F.col("lines")).otherwise(rest), "\n").alias("text"),
                    F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"] + 1), F.lit(0)).alias("lines_removed")))

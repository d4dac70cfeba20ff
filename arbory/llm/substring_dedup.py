"""Find and remove passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the last 16 bytes chooses the ends of chunks, so text put in
before a passage does not move the chunks inside it. Chunks are compared by a 128-bit
digest. Neighbouring repeated chunks form a passage; short ones are chance and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbory.session import materialize

GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(text: bytes, average: int, most: int) -> np.ndarray:
    """End offsets of the chunks of a UTF-8 text; no character is cut.

    The gear hash ``h = 2 h + gear[byte]`` in 16 bits forgets all but the last 16 bytes, so
    all positions are computed at once by doubling the window.
    """
    raw = np.frombuffer(text, np.uint8)
    h = GEAR[raw]
    for step in (1, 2, 4, 8):
        h[step:] = h[step:] + (h[:-step] << np.uint16(step))
    starts = (raw & 0xC0) != 0x80
    ends = np.flatnonzero((h[:-1] < (1 << 16) // average) & starts[1:]) + 1
    ends = np.concatenate((ends, [len(raw)]))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > most:
        extra = [np.arange(e - g + most, e, most) for e, g in zip(ends[gaps > most], gaps[gaps > most])]
        extra = np.concatenate(extra)
        for _ in range(3):
            extra = extra - ~starts[extra]
        ends = np.union1d(ends, extra)
    return ends


def chunks(docs: DataFrame, average: int, most: int) -> DataFrame:
    """``doc_id, span, high, low, again``: all chunks, as ``start << 32 | stop`` in bytes and two halves of the digest.

    ``again`` marks a repeat inside the document. Plain numbers keep the many rows short.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_digest
        for b in batches:
            ids, spans, digests, again, held = [], [], [], [], 0
            for doc_id, text in zip(b["doc_id"], b["text"]):
                if not text:
                    continue
                ends = chunk_ends(text, average, most)
                starts = np.concatenate(([0], ends[:-1]))
                found = np.frombuffer(b"".join([digest(text[i:j]) for i, j in zip(starts.tolist(), ends.tolist())]), "<i8").reshape(-1, 2)
                repeat = np.ones(len(ends), bool)
                repeat[np.unique(found[:, 0], return_index=True)[1]] = False
                ids.append(np.full(len(ends), doc_id))
                spans.append(starts << 32 | ends)
                digests.append(found)
                again.append(repeat)
                held += len(ends)
                if held > 200_000:
                    yield _frame(ids, spans, digests, again)
                    ids, spans, digests, again, held = [], [], [], [], 0
            if held:
                yield _frame(ids, spans, digests, again)

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, span long, high long, low long, again boolean")


def _frame(ids: list, spans: list, digests: list, again: list) -> pd.DataFrame:
    both = np.concatenate(digests)
    return pd.DataFrame({"doc_id": np.concatenate(ids), "span": np.concatenate(spans), "high": both[:, 1], "low": both[:, 0],
                         "again": np.concatenate(again)})


def repeated_passages(docs: DataFrame, average: int = 32, most: int = 1024, least_bytes: int = 64) -> DataFrame:
    """``doc_id, start, stop, stays``: passages that other documents hold too, as byte spans of the UTF-8 text.

    ``stays`` is true in the document with the smallest ``doc_id``, which keeps the passage.
    Rows without an id or text have no passages; rows that share a ``doc_id`` count as one
    document. Other columns are ignored.
    """
    found = chunks(docs, average, most)
    # Written first, so that Spark shuffles both sides of the join and can split a chunk that very many documents hold.
    repeated = materialize(found.filter("not again").groupBy("high", "low")
                           .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last"),
                           "repeated-chunks")
    # What repeats grows with the corpus, so it is never broadcast, here or below.
    places = found.drop("again").join(repeated.hint("merge"), ["high", "low"]).select(
        "doc_id", F.shiftright("span", 32).cast("int").alias("start"), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("stop"), (F.col("doc_id") == F.col("first")).alias("stays"))
    by_doc = Window.partitionBy("doc_id").orderBy("start", "stop")
    breaks = F.coalesce((F.lag("stop").over(by_doc) != F.col("start")) | (F.lag("stays").over(by_doc) != F.col("stays")), F.lit(True))
    return (places.withColumn("breaks", breaks.cast("int")).withColumn("run", F.sum("breaks").over(by_doc))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.first("stays").alias("stays"))
            .filter(F.col("stop") - F.col("start") >= least_bytes).select("doc_id", "start", "stop", "stays"))


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id, text, own_id``, where rows that share an id but not the text have a hash of both as ``doc_id``."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    of_text = F.xxhash64("text")
    shared = materialize(rows.groupBy("doc_id").agg(F.min(of_text).alias("least"), F.max(of_text).alias("most")).filter("least <> most")
                         .select(F.col("doc_id").alias("shared_id")), "shared-ids")
    return rows.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(
        F.when(F.col("shared_id").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text")).alias("doc_id"), "text", F.col("doc_id").alias("own_id"))


def remove_repeated_passages(docs: DataFrame, **settings: int) -> DataFrame:
    """``doc_id, text, removed_bytes, passages`` for the documents that hold a repeated passage.

    ``text`` is what remains after later copies are cut out; ``passages`` are the spans found,
    those that stay included. Documents that share nothing are not returned. Rows that share an id but not the text
    are documents of their own.
    """
    docs = _one_text_per_id(docs)
    spans = materialize(repeated_passages(docs, **settings), "passages")
    per_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop", "stays"))).alias("passages"))
    cut = F.filter("passages", lambda p: ~p["stays"])
    # What lies between the removed spans, each piece from one span's end to the next one's start.
    piece = lambda p, i: F.struct(F.when(i == 0, F.lit(0)).otherwise(F.get("cut", i - 1)["stop"]).alias("start"), p["start"].alias("stop"))
    ends = F.concat("cut", F.array(F.struct(F.octet_length("text").alias("start"), F.octet_length("text").alias("stop"), F.lit(False).alias("stays"))))
    raw = F.col("text").cast("binary")
    keep = F.transform(F.transform(ends, piece), lambda s: F.substring(raw, s["start"] + 1, s["stop"] - s["start"]).cast("string"))
    return (docs.join(per_doc.hint("merge"), "doc_id").withColumn("cut", cut)
            .select(F.col("own_id").alias("doc_id"), F.array_join(keep, "").alias("text"),
                    F.aggregate("cut", F.lit(0), lambda n, s: n + s["stop"] - s["start"]).alias("removed_bytes"), "passages"))

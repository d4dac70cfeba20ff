"""SimHash fingerprints of documents and the groups that near-equal ones form.

A document's fingerprint has bit *i* set when more than half of its word
shingles have it set in their hash. Two fingerprints within ``max_bits`` of each
other share at least ``8 - max_bits`` of their eight bytes at the same position.
An inverted index over positional bytes finds such pairs: the eight positions are
split into ``max_bits + 2`` groups, of which any close pair shares two whole ones,
so each fingerprint is posted under every pair of groups. Candidates are kept when
the tally of shared positional bytes reaches the guaranteed minimum, and the bit
distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.llm.components import connected_components
from arbory.session import materialize

#: Postings longer than this are linked through common neighbours instead of pairwise.
LONG_POSTING = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, HASHES_AT_ONCE):
        part = [digest(line[a:b], 42) for a, b in zip(starts[i:i + HASHES_AT_ONCE], stops[i:i + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs(doc_id, text)``.

    ASCII capitals are lowered and words are runs of anything but ASCII white
    space. A text with fewer words than a shingle is one shingle; a null text, or
    one without words, has fingerprint zero.
    """
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"), printed(F.col("text").cast("binary")).alias("fp"))


def _masks(max_bits: int) -> list[int]:
    """Signed masks over the byte positions of every pair of position groups."""
    groups = [g.tolist() for g in np.array_split(np.arange(8), max_bits + 2)]
    masks = [sum(0xFF << (8 * p) for p in a + b) for a, b in combinations(groups, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _within(column, radius: int):
    """Array of (value, flips): the fingerprint with up to ``radius`` bits flipped."""
    flips = [(0, 0)] + [(1 << i, 1) for i in range(64)]
    if radius > 1:
        flips += [((1 << i) | (1 << j), 2) for i, j in combinations(range(64), 2)]
    signed = [(m - (1 << 64) if m >> 63 else m, k) for m, k in flips]
    table = F.expr("array(" + ",".join(f"struct({m}L as m, {k} as k)" if m != -(1 << 63)
                                       else f"struct(shiftleft(1L, 63) as m, {k} as k)" for m, k in signed) + ")")
    return F.transform(table, lambda x: F.struct(column.bitwiseXOR(x["m"]).alias("near"), x["k"].alias("flips")))


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all of ``fps(fp, node)`` within ``max_bits``.

    ``fp`` must not repeat. Short postings give every close pair. In a long one
    the fingerprints are linked through the values around them instead: two lie
    within ``max_bits`` exactly when flipping half of the bits of each can lead to a
    common value. That costs a fixed number of rows for each, needs no pairs and
    leaves every group connected.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    post = F.array(*[F.struct(F.lit(i).alias("groups"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(_masks(max_bits))])
    index = fps.select("fp", "node", F.explode(post).alias("key"))
    index = materialize(index.join(index.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1"), "key"),
                        "postings")
    short = index.filter(F.col("length") <= LONG_POSTING)
    one, two = short.alias("x"), short.alias("y")
    shared = sum(F.when(F.shiftrightunsigned(F.col("x.fp").bitwiseXOR(F.col("y.fp")), 8 * p).bitwiseAND(F.lit(255)) == 0, 1)
                 .otherwise(0) for p in range(8))
    pairs = (one.join(two, (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp")))
             .filter(shared >= 8 - max_bits)
             .filter(F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    around = (index.filter(F.col("length") > LONG_POSTING).select("fp", "node").distinct()
              .select("node", F.explode(_within(F.col("fp"), outer)).alias("v")).select("node", "v.near", "v.flips"))
    centre = around.groupBy("near").agg(F.min(F.when(F.col("flips") <= inner, F.col("node"))).alias("m"),
                                        F.count("*").alias("n")).filter("n > 1 and m is not null")
    return pairs.union(around.join(centre, "near").filter("node <> m").select(F.col("node").alias("a"), F.col("m").alias("b")))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Other columns are
    ignored. Repeated rows give repeated rows; rows with a null ``doc_id`` never stand
    for a group. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(distinct, max_bits))
    to_group = (distinct.join(groups, "node", "left")
                .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(to_group, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))

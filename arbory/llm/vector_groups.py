"""Group near-equal embeddings with a product-quantised inverted index.

Every vector is filed under its nearest coarse centroid and is also sent to the other
nearby ones. Its residual is coded by one code word for each subspace. Inside a list the
distance between a vector and a coded one comes from a table of subspace distances; pairs
that may be close enough are then compared exactly, by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.llm.components import connected_components
from arbory.session import materialize

#: Rows of a list that meet in one task; longer lists are compared part by part.
PART_ROWS = 4096


def kmeans(x: np.ndarray, k: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """At most ``k`` centroids of the rows of ``x``."""
    centroids = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = nearest(x, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(centroids))
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


def nearest(x: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centroids of each row, nearest first."""
    away = (centroids ** 2).sum(axis=1) - 2 * x @ centroids.T
    n = min(n, len(centroids))
    some = np.argpartition(away, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(away, some, axis=1), axis=1, kind="stable"), axis=1)


@dataclass
class Quantiser:
    """Coarse centroids, and for each subspace the code words of residuals."""

    centroids: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int, codes: int) -> Quantiser:
        centroids = kmeans(x, lists)
        rest = x - centroids[nearest(x, centroids, 1)[:, 0]]
        return cls(centroids, [kmeans(part, codes) for part in np.array_split(rest, min(subspaces, x.shape[1]), axis=1)])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each is from what its codes say."""
        parts = np.array_split(rest, len(self.words), axis=1)
        codes = np.stack([nearest(p, w, 1)[:, 0] for p, w in zip(parts, self.words)], axis=1)
        coded = np.concatenate([w[codes[:, m]] for m, w in enumerate(self.words)], axis=1)
        return codes, np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of every residual to every coded vector, by table lookup."""
        total = np.zeros((len(rest), len(codes)))
        for m, (part, words) in enumerate(zip(np.array_split(rest, len(self.words), axis=1), self.words)):
            table = ((part[:, None, :] - words[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, m]]
        return total


def _unit(rows: pd.Series, width: int) -> np.ndarray:
    """Rows scaled to length one in double precision, shorter ones filled up with zeros."""
    x = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        x[i, :len(v)] = v
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links ``a, b``."""
    group = np.arange(n)
    while True:
        new = group.copy()
        np.minimum.at(new, a, group[b])
        np.minimum.at(new, b, group[a])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(model: Quantiser, width: int, least_cosine: float):
    """Compares two parts of one inverted list."""
    farthest = np.sqrt(2 - 2 * least_cosine)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "node"], ignore_index=True)
        here, one, two = (int(rows[c].iloc[0]) for c in ("list", "one", "two"))
        x = _unit(rows["embedding"], width)
        rest = x - model.centroids[here]
        part, home, size = rows["part"].to_numpy(), rows["home"].to_numpy(), rows["embedding"].map(len).to_numpy()
        probes = np.stack(rows["probes"].to_list())
        codes, error = model.encode(rest)
        links, group, everything = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.arange(len(rows))
        copies = rows["copies"].to_numpy()
        targets = np.flatnonzero(home == here)
        for i in range(0, len(rows), 256):
            asks = np.arange(i, min(i + 256, len(rows)))
            near = np.sqrt(np.maximum(model.distances(rest[asks], codes[targets]), 0)) <= farthest + error[targets] + 1e-9
            a, b = np.nonzero(near)
            a, b = asks[a], targets[b]
            # Each pair once: in the parts it belongs to, by order at home, and in one list only.
            ok = (np.minimum(part[a], part[b]) == one) & (np.maximum(part[a], part[b]) == two) & (size[a] == size[b])
            ok &= np.where(home[a] == here, a < b, (home[a] > here) | ~(probes[b] == home[a][:, None]).any(axis=1))
            a, b = a[ok], b[ok]
            close = [np.einsum("ij,ij->i", x[a[j:j + 8192]], x[b[j:j + 8192]]) >= least_cosine for j in range(0, len(a), 8192)]
            if not any(c.any() for c in close):
                continue
            a, b = a[np.concatenate(close)], b[np.concatenate(close)]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            group = local_groups(len(rows), np.concatenate((a, everything)), np.concatenate((b, group)))
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links, "group": node[group]})[links > 0]

    return run


def vector_groups(vectors: DataFrame, least_cosine: float = 0.9, probes: int = 12, lists: int | None = None,
                  sample_rows: int = 20_000, subspaces: int = 8, codes: int = 64) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors found at a cosine of at least ``least_cosine``,
    ``component_id`` is the smallest ``vec_id`` reachable over such links. Vectors that are
    null, empty or zero, that hold null or non-finite numbers or have no id, link with nothing, and
    vectors of different lengths never link. Equal vectors are compared once. Other
    columns are ignored.

    The index is fitted on at most ``sample_rows`` distinct vectors and holds all of them.
    A pair is compared when either vector's ``probes`` nearest lists include the other's own
    list. ``lists`` defaults to one for every 256 vectors, 4,096 at most; a longer list is
    compared part by part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    good = rows.filter(usable)
    distinct = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("embedding").toPandas()["embedding"]
    model = Quantiser.fit(_unit(sample, width), lists or min(4096, -(-total // 256)), subspaces, codes)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            near = nearest(_unit(b["embedding"], width), model.centroids, probes)
            yield b.assign(home=near[:, 0], probes=list(near))

    filed = distinct.mapInPandas(file, "embedding array<double>, node long, copies long, home int, probes array<int>")
    entries = materialize(filed.select("*", F.explode("probes").alias("list")), "inverted-lists")
    parts = entries.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = entries.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("one"), F.greatest("part", other).alias("two")))
    found = (dealt.withColumn("meets", F.explode(meets)).select("*", "meets.one", "meets.two").drop("meets", "parts")
             .groupBy("list", "one", "two").applyInPandas(_compare(model, width, least_cosine), "node long, links long, group long"))
    found = materialize(found, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    result = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    # Unusable vectors match no distinct one.
    return (rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(result, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))

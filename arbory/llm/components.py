"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.session import materialize


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node points to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct_edges(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it point to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct_edges(moved.union(least.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node named in ``edges``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, rows with a null end are ignored. ``component`` is
    the smallest node reachable. Each round is written to the shared folder, so
    the plan stays short and a lost executor costs one round; the number of
    rounds grows with the logarithm of the longest chain of links.
    """
    edges = materialize(_distinct_edges(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                        .filter("a is not null and b is not null")), "links")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = None
    while True:
        now = edges.agg(digest.alias("d")).first()["d"]
        if now == before or now[0] == 0:
            break
        before = now
        edges = materialize(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

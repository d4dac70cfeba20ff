"""Joins that stay balanced when one key holds a large share of the rows.

In a hierarchy a catch-all category can be the parent of a tenth of all
nodes, so joining children to their parent's row puts that share into one
task. :func:`lookup_join` finds such hot keys with a map-side-combined
count, serves them from a broadcast of their (checked, bounded) right-side
rows and sends every other key through an ordinary shuffle join, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbory.session import materialize

# A key with at least this many left rows is served by broadcast.
HOT_KEY_ROWS = 1_000_000
# Largest number of right-side rows broadcast for the hot keys.
MAX_HOT_RIGHT_ROWS = 100_000


def hot_keys(left: DataFrame, left_key: str, hot_rows: int | None = None) -> DataFrame:
    """The keys of ``left`` with at least ``hot_rows`` rows, as a small
    written table ``_hot_key``; the count combines map-side."""
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    return materialize(
        left.groupBy(F.col(left_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= F.lit(hot_rows)).select("_hot_key"), "hot-keys")


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                condition: Column | None = None, how: str = "inner",
                hot_rows: int | None = None, max_hot_right: int | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key == right_key`` (and
    ``condition``), ``how`` being 'inner' or 'left'.

    Column names of the two sides must be distinct. The result is the same
    as a plain join; only the physical plan differs for hot keys. The hot
    keys never pass through the driver: they are a small table that is
    broadcast to split both sides. Pass ``hot`` (from :func:`hot_keys`) to
    reuse one count for several joins of the same left side.
    """
    max_hot_right = MAX_HOT_RIGHT_ROWS if max_hot_right is None else max_hot_right
    on = F.col(left_key) == F.col(right_key)
    if condition is not None:
        on = on & condition
    if hot is None:
        hot = hot_keys(left, left_key, hot_rows)
    n_hot = hot.count()
    if n_hot == 0 or n_hot > max_hot_right:
        return left.join(right, on, how)
    hot_b = F.broadcast(hot)
    right_hot = right.join(hot_b, F.col(right_key) == F.col("_hot_key"), "left_semi")
    if right_hot.limit(max_hot_right + 1).count() > max_hot_right:
        return left.join(right, on, how)
    left_hot = left.join(hot_b, F.col(left_key) == F.col("_hot_key"), "left_semi")
    left_cold = left.join(hot_b, F.col(left_key) == F.col("_hot_key"), "left_anti")
    right_cold = right.join(hot_b, F.col(right_key) == F.col("_hot_key"), "left_anti")
    served = left_hot.join(F.broadcast(right_hot), on, how)
    return served.unionByName(left_cold.join(right_cold, on, how))

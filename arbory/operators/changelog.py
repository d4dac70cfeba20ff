"""Changelog primitives: a log read as a keyed table, table diffs and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.constants import ROOT
from arbory.sources.edits import reject_reason


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as ``keys + order + values``.

    ``max`` over a struct ordered by ``order`` then ``values`` is an ordinary
    aggregate: it combines map-side, so a key with many records never puts
    them all into one task. Null values are kept (unlike ``max_by`` in some
    engines).
    """
    keys, order, values = list(keys), list(order), list(values)
    agg = df.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + values])


def table_changes(new: DataFrame, old: DataFrame, key: str, values: Sequence[str],
                  change_col: str | None = "change") -> DataFrame:
    """Rows of ``new`` whose key is absent from ``old`` or whose values
    differ, nulls comparing equal. ``change_col`` says 'new' or 'changed'."""
    values = list(values)
    o = old.select(F.col(key).alias("_k"), *[F.col(v).alias(f"_old_{v}") for v in values])
    same = None
    for v in values:
        e = F.col(v).eqNullSafe(F.col(f"_old_{v}"))
        same = e if same is None else same & e
    joined = new.join(o, F.col(key) == F.col("_k"), "left")
    out = joined.filter(F.col("_k").isNull() | ~same)
    cols = [c for c in new.columns]
    if change_col:
        out = out.withColumn(change_col, F.when(F.col("_k").isNull(), F.lit("new")).otherwise(F.lit("changed")))
        cols.append(change_col)
    return out.select(*cols)


def upsert(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``stored`` with every row whose key occurs in ``updates`` replaced."""
    kept = stored.join(updates.select(F.col(key).alias("_k")), F.col(key) == F.col("_k"), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def trimmed_edges(records: DataFrame, bound: int) -> DataFrame:
    """The kept edits that any read at or after ``bound`` needs, as stored: every later one and, of the others, the last of each child, the
    last of each child that names another node, and the last that names each parent.

    ``records``: ``seq, child_id, parent_id, edited_at``, copies allowed.
    """
    row = F.struct("seq", "child_id", "parent_id", "edited_at")
    valid = records.filter(reject_reason(F.col("child_id"), F.col("parent_id")).isNull()).select(row.alias("r"))
    parent = F.coalesce("r.parent_id", F.lit(ROOT))
    is_self = parent == F.col("r.child_id")
    # Which of its three roles a record can have; the last one in each is kept.
    roles = F.array(F.struct(F.lit("child").alias("role"), F.col("r.child_id").alias("of")),
                    F.when(~is_self, F.struct(F.lit("moved").alias("role"), F.col("r.child_id").alias("of"))),
                    F.when(~is_self, F.struct(F.lit("parent").alias("role"), parent.alias("of"))))
    early = valid.filter(F.col("r.seq") <= F.lit(bound)).select("r", F.explode(roles).alias("k")).filter(F.col("k").isNotNull())
    needed = early.groupBy("k").agg(F.max("r").alias("r")).select("r")
    return needed.unionByName(valid.filter(F.col("r.seq") > F.lit(bound))).distinct().select("r.*")

"""Parent transitions and child events.

A parent transition pairs a kept, non-self record with the parent of the
child's previous non-self record; restatements (old equals new) emit nothing,
and self-parent records are not seen at all. Each transition expands into a
remove from the old parent (when there is one) and an add to the new one,
re-keyed by parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _previous_parent(kept: DataFrame) -> DataFrame:
    """Non-self kept records, each with the parent of the child's previous
    non-self record. Per-child order is ``(seq, parent_id)``."""
    w = Window.partitionBy("child_id").orderBy("seq", "parent_id")
    return (kept.filter(~F.col("child_id").eqNullSafe(F.col("parent_id")))
            .withColumn("old_parent_id", F.lag("parent_id").over(w)))


def parent_transitions(kept: DataFrame) -> DataFrame:
    """``seq, child_id, old_parent_id, new_parent_id`` for every real move;
    a child's first assignment has a null old parent."""
    return (_previous_parent(kept)
            .filter(~F.col("old_parent_id").eqNullSafe(F.col("parent_id")))
            .select("seq", "child_id", "old_parent_id", F.col("parent_id").alias("new_parent_id")))


def noop_edits(kept: DataFrame) -> DataFrame:
    """Non-self records that restate the parent of the child's previous
    non-self record: ``seq, child_id, parent_id``."""
    return (_previous_parent(kept)
            .filter(F.col("old_parent_id") == F.col("parent_id"))
            .select("seq", "child_id", "parent_id"))


def child_transitions(transitions: DataFrame) -> DataFrame:
    """Expand transitions into ``seq, parent_id, child_id, is_add`` events:
    a remove for a non-null old parent, then an add for the new one."""
    events = F.array(
        F.struct(F.col("old_parent_id").alias("parent_id"), F.lit(False).alias("is_add")),
        F.struct(F.col("new_parent_id").alias("parent_id"), F.lit(True).alias("is_add")))
    return (transitions.select("seq", "child_id", F.inline(events))
            .filter(F.col("parent_id").isNotNull())
            .select("seq", "parent_id", "child_id", "is_add"))


def move_counts(kept: DataFrame) -> DataFrame:
    """Per child: kept records, parent transitions (first assignment
    included) and moves (transitions with an old parent)."""
    records = kept.groupBy("child_id").agg(F.count(F.lit(1)).alias("n_records"))
    moves = (parent_transitions(kept).groupBy("child_id")
             .agg(F.count(F.lit(1)).alias("n_transitions"),
                  F.count("old_parent_id").alias("n_moves")))
    return (records.join(moves, "child_id", "left")
            .select("child_id", "n_records",
                    F.coalesce("n_transitions", F.lit(0)).cast("bigint").alias("n_transitions"),
                    F.coalesce("n_moves", F.lit(0)).cast("bigint").alias("n_moves")))

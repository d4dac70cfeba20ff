"""The edit log: scan, validation and the kept-record view.

An edit says "the parent of ``child_id`` is now ``parent_id``" at log
position ``seq``. Redelivered copies share ``seq`` and are dropped once.
Ids compare exactly: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.constants import ROOT, UNDEFINED
from arbory.schemas import EDGE_EDITS

# Reasons a record is refused, in the order they are tested.
REJECT_REASONS = ("null_child", "empty_child", "reserved_child", "undef_parent")


def read_edge_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan an edit log with its fixed schema, one row per distinct record.

    Values are returned untouched: null, empty, padded and reserved ids and
    null times are kept. Copies are identical rows, so ``distinct`` drops
    them with a hash aggregate whose partial step collapses a hot group of
    copies before the shuffle.
    """
    return spark.read.schema(EDGE_EDITS).parquet(path).distinct()


def read_edge_log_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan an edit log as stored, copies included."""
    return spark.read.schema(EDGE_EDITS).parquet(path)


def distinct_edges(raw: DataFrame) -> DataFrame:
    """Distinct (seq, child_id, parent_id) records of any edge log."""
    return raw.select("seq", "child_id", "parent_id").distinct()


def reject_reason(child: Column, parent: Column) -> Column:
    """The first validation rule a record breaks, or null when it is kept."""
    return (F.when(child.isNull(), F.lit("null_child"))
            .when(child == F.lit(""), F.lit("empty_child"))
            .when(child.isin(ROOT, UNDEFINED), F.lit("reserved_child"))
            .when(parent.eqNullSafe(F.lit(UNDEFINED)), F.lit("undef_parent")))


def edge_rejects(records: DataFrame) -> DataFrame:
    """Records refused by validation, with the reason.

    Null parents, self-parents and unknown parents are not rejects.
    """
    return (records
            .withColumn("reason", reject_reason(F.col("child_id"), F.col("parent_id")))
            .filter(F.col("reason").isNotNull())
            .select("seq", "child_id", "parent_id", "reason"))


def default_parent_to_root(records: DataFrame) -> DataFrame:
    """Replace a null parent by the root sentinel; nothing else changes."""
    return records.withColumn("parent_id", F.coalesce(F.col("parent_id"), F.lit(ROOT)))


def kept_edges(records: DataFrame) -> DataFrame:
    """The records that pass validation, null parents mapped to the root.

    Output: ``seq, child_id, parent_id`` with ``parent_id`` never null.
    """
    return default_parent_to_root(
        records.filter(reject_reason(F.col("child_id"), F.col("parent_id")).isNull())
        .select("seq", "child_id", "parent_id"))


def split_self_parents(kept: DataFrame) -> DataFrame:
    """Route every kept edit to one of two branches with ``is_self``.

    Null-safe equality: a null parent (already the root) is never a self-parent.
    """
    return kept.select("seq", "child_id", "parent_id",
                       F.col("child_id").eqNullSafe(F.col("parent_id")).alias("is_self"))

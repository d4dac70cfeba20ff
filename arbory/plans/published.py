"""Jobs over a published lineage changelog (``lineage_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.operators.bounds import median_bound
from arbory.operators.repair import repair_lineage
from arbory.plans.common import table_path, write_table
from arbory.session import scratch_path
from arbory.sources import lineage_log as src


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_lineage_log(spark, table_path(tables_dir, "lineage_log"))


def lineage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as a console line in publication order ('dump all')."""
    return src.lineage_history(_log(spark, tables_dir))


def lineage_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last record per id ('dump latest'), tombstones as null."""
    return src.lineage_latest(_log(spark, tables_dir))


def lineage_latest_as_of(spark: SparkSession, tables_dir: str, bound: int | None = None) -> DataFrame:
    """The last record per id up to ``bound`` (default: the median seq)."""
    log = _log(spark, tables_dir)
    if bound is None:
        bound = median_bound(log.select("seq"))
    return src.lineage_latest(log, bound)


def format_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's latest lineage as a console line."""
    return src.format_lineage(_log(spark, tables_dir))


def compact_lineage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per id, tombstoned ids removed; written as a table."""
    compact = src.live_lineage(_log(spark, tables_dir))
    return write_table(compact, scratch_path(spark, "compact_lineage_log"))


def cycle_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lineages that contain their own id; the refused rows are
    written with a warning reason."""
    refused = src.cycle_guard(_log(spark, tables_dir))
    written = write_table(refused, scratch_path(spark, "cycle_guard"))
    return written.select("id", "lineage", "seq")


def lineage_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored paths that disagree with the stored parent's path."""
    return src.consistency_audit(_log(spark, tables_dir))


def repair_published_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored paths that went stale after moves higher up, with the right
    ones; the whole repaired lineage table is written."""
    repaired = write_table(repair_lineage(src.live_lineage(_log(spark, tables_dir))),
                           scratch_path(spark, "repair_published_lineage"))
    return repaired.filter(~F.col("new_lineage").eqNullSafe(F.col("old_lineage")))


def child_sets_from_lineage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent's direct children rebuilt from stored lineages alone."""
    return src.child_sets_from_log(_log(spark, tables_dir))


def redundant_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-publication waste per id."""
    return src.redundant_publications(_log(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view ``lineage_log``; each states
# what the job of the same name returns.
LINEAGE_LATEST_SQL = """
SELECT id, lineage, seq FROM (
  SELECT id, lineage, seq, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM lineage_log)
WHERE rn = 1
"""

COMPACT_LINEAGE_LOG_SQL = f"""
SELECT id, lineage, seq FROM ({LINEAGE_LATEST_SQL}) WHERE lineage IS NOT NULL
"""

FORMAT_LINEAGE_SQL = f"""
SELECT id, 'ID ' || id || ' has parents '
           || CASE WHEN lineage IS NULL THEN 'null' ELSE '[' || array_to_string(lineage, ', ') || ']' END AS line
FROM ({LINEAGE_LATEST_SQL})
"""

LINEAGE_HISTORY_SQL = """
SELECT seq, 'ID ' || id || ' has parents '
            || CASE WHEN lineage IS NULL THEN 'null' ELSE '[' || array_to_string(lineage, ', ') || ']' END AS line
FROM lineage_log ORDER BY seq
"""

CYCLE_GUARD_SQL = f"""
SELECT id, lineage, seq FROM ({COMPACT_LINEAGE_LOG_SQL}) WHERE list_contains(lineage, id)
"""

CHILD_SETS_FROM_LINEAGE_LOG_SQL = f"""
WITH kids AS (
  SELECT id, lineage[len(lineage)] AS parent_id FROM ({COMPACT_LINEAGE_LOG_SQL})
  WHERE len(lineage) > 0 AND lineage[len(lineage)] <> '__undef__')
SELECT parent_id, list_sort(list(DISTINCT id)) AS children, CAST(count(DISTINCT id) AS BIGINT) AS n_children
FROM kids GROUP BY parent_id
"""

"""Rebuild stored lineages from the direct parents they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.constants import ROOT, UNDEFINED
from arbory.operators.lineage import resolve_lineage
from arbory.session import materialize

# Stands before every id while paths are resolved, so that a stored id which
# equals a sentinel stays an id.
_MARK = "="


def repair_lineage(stored: DataFrame) -> DataFrame:
    """``id, old_lineage, new_lineage, status`` for every row of ``stored(id,
    lineage)``, whose ids are distinct and lineages not null.

    Only the last element of a stored lineage, the parent, is trusted. A parent
    that is unknown, null or the id itself gives ``[__undef__]``, one without a
    row of its own has unknown ancestry, and ids on or below a cycle get null.
    """
    last = F.element_at("lineage", -1)
    marked = F.concat(F.lit(_MARK), "id")
    parent = (F.when(F.size("lineage") == 0, F.lit(ROOT))
              .when(last.isNull() | (last == F.lit(UNDEFINED)), marked)
              .otherwise(F.concat(F.lit(_MARK), last)))
    rows = stored.select(marked.alias("id"), parent.alias("parent_id"))
    named = rows.filter(F.col("parent_id") != F.lit(ROOT)).select(F.col("parent_id").alias("id"),
                                                                  F.lit(None).cast("string").alias("parent_id"))
    # The greatest parent of an id is its own, as ids that are only named have none.
    nodes = rows.unionByName(named).groupBy("id").agg(F.max("parent_id").alias("parent_id"))
    resolved = resolve_lineage(materialize(nodes, "repair-nodes"))
    plain = F.transform("lineage", lambda a: F.when(a == F.lit(UNDEFINED), a).otherwise(F.substring(a, 2, 2 ** 31 - 1)))
    new = resolved.select(F.expr("substring(id, 2)").alias("n_id"), plain.alias("new_lineage"), "status")
    return (stored.join(new, F.col("id") == F.col("n_id"))
            .select("id", F.col("lineage").alias("old_lineage"), "new_lineage", "status"))


# Reference SQL (DuckDB dialect) over a view ``lineage_log``: the rows that a
# repair changes.
REPAIR_PUBLISHED_LINEAGE_SQL = """
WITH RECURSIVE stored AS (
  SELECT id, lineage, lineage[len(lineage)] AS parent_id FROM (
    SELECT id, lineage, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM lineage_log)
  WHERE rn = 1 AND lineage IS NOT NULL),
walk(id, new_lineage) AS (
  SELECT s.id, CASE WHEN len(s.lineage) = 0 THEN CAST([] AS VARCHAR[])
                    WHEN s.parent_id IS NULL OR s.parent_id IN ('__undef__', s.id) THEN ['__undef__']
                    ELSE ['__undef__', s.parent_id] END
  FROM stored s LEFT JOIN stored p ON p.id = s.parent_id
  WHERE len(s.lineage) = 0 OR s.parent_id IS NULL OR s.parent_id IN ('__undef__', s.id) OR p.id IS NULL
  UNION ALL
  SELECT s.id, list_append(w.new_lineage, w.id)
  FROM walk w JOIN stored s ON s.parent_id = w.id AND s.id <> w.id AND s.parent_id <> '__undef__')
SELECT s.id, s.lineage AS old_lineage, w.new_lineage,
       CASE WHEN w.new_lineage IS NULL THEN 'cycle' WHEN w.new_lineage[1] = '__undef__' THEN 'undefined'
            ELSE 'rooted' END AS status
FROM stored s LEFT JOIN walk w ON w.id = s.id
WHERE w.new_lineage IS DISTINCT FROM s.lineage
"""

"""Jobs compared with their reference SQL run in DuckDB over the same
tables."""

import os

import duckdb
import pytest

from arbory.operators import repair
from arbory.plans import hierarchy, published

TABLES = ["edge_edits", "lineage_log"]

CASES = [
    ("edge_rejects", hierarchy.edge_rejects, hierarchy.EDGE_REJECTS_SQL),
    ("parent_transitions", hierarchy.parent_transitions, hierarchy.PARENT_TRANSITIONS_SQL),
    ("child_transitions", hierarchy.child_transitions, hierarchy.CHILD_TRANSITIONS_SQL),
    ("child_sets", hierarchy.child_sets, hierarchy.CHILD_SETS_SQL),
    ("build_lineage", hierarchy.build_lineage, hierarchy.BUILD_LINEAGE_SQL),
    ("lineage_paths", hierarchy.lineage_paths, hierarchy.LINEAGE_PATHS_SQL),
    ("node_depth_histogram", hierarchy.node_depth_histogram, hierarchy.NODE_DEPTH_HISTOGRAM_SQL),
    ("lineage_ignoring_null_parents", hierarchy.lineage_ignoring_null_parents,
     hierarchy.LINEAGE_IGNORING_NULL_PARENTS_SQL),
    ("late_edit_conflicts", hierarchy.late_edit_conflicts, hierarchy.LATE_EDIT_CONFLICTS_SQL),
    ("repair_published_lineage", published.repair_published_lineage, repair.REPAIR_PUBLISHED_LINEAGE_SQL),
    ("lineage_latest", published.lineage_latest, published.LINEAGE_LATEST_SQL),
    ("compact_lineage_log", published.compact_lineage_log, published.COMPACT_LINEAGE_LOG_SQL),
    ("format_lineage", published.format_lineage, published.FORMAT_LINEAGE_SQL),
    ("lineage_history", published.lineage_history, published.LINEAGE_HISTORY_SQL),
    ("cycle_guard", published.cycle_guard, published.CYCLE_GUARD_SQL),
    ("child_sets_from_lineage_log", published.child_sets_from_lineage_log,
     published.CHILD_SETS_FROM_LINEAGE_LOG_SQL),
]


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(odd_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, odd_dir, con, name, job, sql):
    want = _norm(con.sql(sql).fetchall())
    got = _norm(job(spark, odd_dir).collect())
    assert got == want

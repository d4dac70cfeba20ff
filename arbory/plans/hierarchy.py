"""Jobs over the edit log ``edge_edits``: the lineage build, its parts and
reports on the resolved hierarchy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.constants import ROOT, UNDEFINED
from arbory.functions.columns import lineage_path
from arbory.functions.text import normalize_id
from arbory.operators import analysis, children, transitions
from arbory.operators.acyclic import cycle_closing_edits
from arbory.operators.changelog import latest_by_key
from arbory.operators.lineage import extend_lineage as extend_step
from arbory.operators.lineage import lineage_seeds as seeds_of
from arbory.operators.lineage import node_table, resolve_lineage
from arbory.plans.common import EditLog, table_path, write_table
from arbory.session import materialize
from arbory.sources import edits as edit_source
from arbory.sources.named import publish_named, read_named

# Default parent whose child-set history is published.
DEFAULT_HISTORY_PARENT = "dept-03"
# Default node for subtree drill-down.
DEFAULT_SUBTREE_NODE = "dept-01"
# Names of the published parent transitions, child transitions, child sets and lineage.
PUBLISHED_NAMES = ("child-parent-transition", "parent-child-transition", "children", "destination")


def read_edge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit log with its fixed schema, one row per distinct record."""
    return EditLog(spark, tables_dir).records


def latest_parent_per_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log compaction without validation: per non-null child id the parent
    (null kept) and seq of its highest-seq record; written as a table."""
    log = EditLog(spark, tables_dir)
    latest = latest_by_key(log.records.filter(F.col("child_id").isNotNull()),
                           ["child_id"], ["seq"], ["parent_id"]).select("child_id", "parent_id", "seq")
    return write_table(latest, log.output("latest_parent_per_child"))


def edge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records refused by validation with the reason, written as the
    rejects table of the lineage job."""
    log = EditLog(spark, tables_dir)
    return write_table(edit_source.edge_rejects(log.records), log.output("edge_rejects"))


def default_parent_to_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with a null parent replaced by the root sentinel."""
    recs = EditLog(spark, tables_dir).records
    return edit_source.default_parent_to_root(recs.select("seq", "child_id", "parent_id"))


def split_self_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept record flagged as self-parent or ordinary."""
    return edit_source.split_self_parents(EditLog(spark, tables_dir).kept)


def self_parent_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose current record names themselves: ``[__undef__]``."""
    n = EditLog(spark, tables_dir).nodes
    return n.filter(F.col("parent_id") == F.col("id")).select("id", F.array(F.lit(UNDEFINED)).alias("lineage"))


def root_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose current parent is the root: the empty lineage."""
    n = EditLog(spark, tables_dir).nodes
    return n.filter(F.col("parent_id") == F.lit(ROOT)).select(
        "id", F.array().cast("array<string>").alias("lineage"))


def noop_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records that restate the child's previous non-self parent."""
    return transitions.noop_edits(EditLog(spark, tables_dir).kept)


def parent_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real move with the child's previous parent, written as the
    transition table."""
    log = EditLog(spark, tables_dir)
    return write_table(transitions.parent_transitions(log.kept), log.output("parent_transitions"))


def _child_events(log: EditLog) -> DataFrame:
    return transitions.child_transitions(transitions.parent_transitions(log.kept))


def child_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes and adds keyed by parent, written as an append-only log."""
    log = EditLog(spark, tables_dir)
    return write_table(_child_events(log), log.output("child_transitions"))


def move_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per child: kept records, transitions and real moves."""
    return transitions.move_counts(EditLog(spark, tables_dir).kept)


def child_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent's current children, emptied sets kept; written as the
    child-set table."""
    log = EditLog(spark, tables_dir)
    sets = children.child_sets(children.memberships(_child_events(log)))
    return write_table(sets, log.output("child_sets"))


def child_set_size_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of a parent's set after every child event."""
    return children.child_set_size_history(_child_events(EditLog(spark, tables_dir)))


def child_set_history(spark: SparkSession, tables_dir: str,
                      parent: str = DEFAULT_HISTORY_PARENT) -> DataFrame:
    """One parent's running child set after each of its events, written as
    the child-set changelog."""
    log = EditLog(spark, tables_dir)
    ranges = materialize(children.child_set_ranges(_child_events(log), parent), "child-set-ranges")
    write_table(children.expand_child_sets(ranges), log.output("child_set_history"))
    # Ordering the ranges orders the events; the sets themselves need not be sorted.
    return children.expand_child_sets(ranges.orderBy("range"))


def stale_child_set_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships whose child now names another parent (itself)."""
    log = EditLog(spark, tables_dir)
    members = children.memberships(_child_events(log))
    current = log.nodes.filter(F.col("parent_id").isNotNull()).select(F.col("id").alias("child_id"), "parent_id")
    return children.stale_members(members, current)


def lineage_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's lineage paired with its child set."""
    log = EditLog(spark, tables_dir)
    sets = children.child_sets(children.memberships(_child_events(log)))
    return children.lineage_transitions(sets, log.lineage)


def lineage_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose lineage needs no recursion: root, self and missing."""
    return seeds_of(EditLog(spark, tables_dir).nodes)


def extend_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One propagation step from the resolved parents."""
    log = EditLog(spark, tables_dir)
    return extend_step(log.nodes, log.lineage)


def missing_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholders with their current children count."""
    log = EditLog(spark, tables_dir)
    return analysis.missing_parents(log.kept, log.nodes)


def missing_parent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child events that named a parent with no record yet."""
    log = EditLog(spark, tables_dir)
    return analysis.missing_parent_history(log.kept, _child_events(log))


def late_parent_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids named as a parent before their own first record."""
    return analysis.late_parent_arrivals(EditLog(spark, tables_dir).kept)


def cycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes on or below a parent cycle with the cycle they reach, written
    as the cycle report table."""
    log = EditLog(spark, tables_dir)
    rep = log.resolved.filter(F.col("status") == F.lit("cycle")).select("id", "on_cycle", "cycle_id")
    return write_table(rep, log.output("cycle_report"))


def build_lineage(spark: SparkSession, tables_dir: str, null_parent: str = "root") -> DataFrame:
    """The lineage job: drop redelivered copies, quarantine invalid records,
    resolve every node and write the rejects, lineage and cycle tables.
    Returns the lineage table. ``null_parent`` is that of :class:`EditLog`."""
    log = EditLog(spark, tables_dir, null_parent=null_parent)
    out = log.output("build_lineage")
    write_table(edit_source.edge_rejects(log.records), f"{out}/rejects")
    resolved = write_table(log.resolved, f"{out}/resolved")
    write_table(resolved.filter(F.col("status") == F.lit("cycle")).select("id", "on_cycle", "cycle_id"),
                f"{out}/cycle_report")
    return write_table(resolved.select("id", "lineage", "depth", "status"), f"{out}/lineage")


def lineage_ignoring_null_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lineage job where a record without a parent is no edit: it neither
    moves its child nor declares it."""
    return build_lineage(spark, tables_dir, null_parent="ignore")


def lineage_refusing_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lineage job where no edit may put a node under itself: such an edit is
    refused, its child keeps the parent it had, and no lineage is ever cyclic.
    Refused edits are written with a warning as their reason."""
    log = EditLog(spark, tables_dir)
    out = log.output("lineage_refusing_cycles")
    kept = materialize(log.kept, "kept-edits")
    warning = F.concat("child_id", F.lit(" would stand under itself below "), "parent_id")
    refused = write_table(cycle_closing_edits(kept).withColumn("reason", warning), f"{out}/refused")
    accepted = kept.join(refused, ["seq", "child_id", "parent_id"], "left_anti")
    resolved = resolve_lineage(materialize(node_table(accepted), "nodes"))
    return write_table(resolved.select("id", "lineage", "depth", "status"), f"{out}/lineage")


def late_edit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children whose current parent was set by an edit that arrived late and
    overrode one made after it."""
    return analysis.late_edit_conflicts(edit_source.read_edge_log_raw(spark, table_path(tables_dir, "edge_edits")))


def publish_hierarchy_tables(spark: SparkSession, tables_dir: str,
                             names: tuple[str, str, str, str] = PUBLISHED_NAMES) -> DataFrame:
    """Publish the parent transitions, child transitions, child sets and
    lineage under ``names``: ``output, n_rows``.

    Any session with the same shared folder reads them with
    :func:`arbory.sources.named.read_named`. Rejected records are written too.
    """
    log = EditLog(spark, tables_dir)
    write_table(edit_source.edge_rejects(log.records), log.output("rejects"))
    moves = publish_named(transitions.parent_transitions(log.kept), names[0])
    events = publish_named(transitions.child_transitions(moves), names[1])
    publish_named(children.child_sets(children.memberships(events)), names[2])
    publish_named(log.lineage, names[3])
    found = [read_named(spark, n).agg(F.lit(n).alias("output"), F.count(F.lit(1)).alias("n_rows")) for n in names]
    return reduce(DataFrame.unionByName, found)


def lineage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's path as one slash-separated string."""
    lin = EditLog(spark, tables_dir).lineage
    return lin.select("id", lineage_path("lineage").alias("path"), "depth", "status")


def leaf_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes without current children."""
    log = EditLog(spark, tables_dir)
    return analysis.leaf_nodes(log.nodes, log.lineage)


def widest_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 parents by current direct children."""
    return analysis.widest_parents(EditLog(spark, tables_dir).nodes)


def deepest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 nodes by depth."""
    return analysis.deepest_nodes(EditLog(spark, tables_dir).lineage)


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undefined nodes grouped by where their chain breaks."""
    log = EditLog(spark, tables_dir)
    return analysis.orphan_report(log.nodes, log.lineage)


def subtree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descendant count of every resolved node."""
    return analysis.subtree_sizes(EditLog(spark, tables_dir).lineage)


def subtree_of_node(spark: SparkSession, tables_dir: str, node: str = DEFAULT_SUBTREE_NODE) -> DataFrame:
    """Every descendant of one node with its relative path."""
    return analysis.subtree_of_node(EditLog(spark, tables_dir).lineage, node)


def ancestor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transitive closure, written as the closure table."""
    log = EditLog(spark, tables_dir)
    return write_table(analysis.ancestor_pairs(log.lineage), log.output("ancestor_pairs"))


def top_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of each top-level category's tree."""
    return analysis.top_level_rollup(EditLog(spark, tables_dir).lineage)


def node_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes per status and depth."""
    return analysis.node_depth_histogram(EditLog(spark, tables_dir).lineage)


def confusable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct node ids that differ only by case, padding or Unicode form."""
    nodes = EditLog(spark, tables_dir).nodes
    return (nodes.select("id", normalize_id("id").alias("norm_id"))
            .groupBy("norm_id").agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .filter(F.size("ids") >= 2)
            .select("norm_id", "ids", F.size("ids").cast("bigint").alias("n_ids")))


# Reference SQL (DuckDB dialect) over a view ``edge_edits``; each states what
# the job of the same name returns.
KEPT_RECORDS_SQL = """
recs AS (SELECT DISTINCT seq, child_id, parent_id FROM edge_edits),
kept AS (
  SELECT seq, child_id, coalesce(parent_id, '__root__') AS parent_id FROM recs
  WHERE child_id IS NOT NULL AND child_id <> '' AND child_id NOT IN ('__root__', '__undef__')
    AND parent_id IS DISTINCT FROM '__undef__')"""

EDGE_REJECTS_SQL = """
WITH recs AS (SELECT DISTINCT seq, child_id, parent_id FROM edge_edits)
SELECT seq, child_id, parent_id,
       CASE WHEN child_id IS NULL THEN 'null_child'
            WHEN child_id = '' THEN 'empty_child'
            WHEN child_id IN ('__root__', '__undef__') THEN 'reserved_child'
            WHEN parent_id = '__undef__' THEN 'undef_parent' END AS reason
FROM recs
WHERE child_id IS NULL OR child_id = '' OR child_id IN ('__root__', '__undef__') OR parent_id = '__undef__'
"""

PARENT_TRANSITIONS_SQL = f"""
WITH {KEPT_RECORDS_SQL},
prev AS (
  SELECT seq, child_id, parent_id,
         lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq, parent_id) AS old_parent_id
  FROM kept WHERE child_id <> parent_id)
SELECT seq, child_id, old_parent_id, parent_id AS new_parent_id
FROM prev WHERE old_parent_id IS DISTINCT FROM parent_id
"""

CHILD_TRANSITIONS_SQL = f"""
WITH t AS ({PARENT_TRANSITIONS_SQL})
SELECT seq, old_parent_id AS parent_id, child_id, false AS is_add FROM t WHERE old_parent_id IS NOT NULL
UNION ALL
SELECT seq, new_parent_id AS parent_id, child_id, true AS is_add FROM t
"""

CHILD_SETS_SQL = f"""
WITH ev AS ({CHILD_TRANSITIONS_SQL}),
last AS (
  SELECT parent_id, child_id, is_add,
         row_number() OVER (PARTITION BY parent_id, child_id ORDER BY seq DESC, is_add DESC) AS rn
  FROM ev),
sets AS (
  SELECT parent_id, coalesce(list_sort(list(child_id) FILTER (WHERE is_add)), []) AS children
  FROM last WHERE rn = 1 GROUP BY parent_id)
SELECT parent_id, children, CAST(len(children) AS BIGINT) AS n_children FROM sets
"""

BUILD_LINEAGE_SQL = f"""
WITH RECURSIVE {KEPT_RECORDS_SQL},
cur AS (
  SELECT child_id, parent_id FROM (
    SELECT child_id, parent_id,
           row_number() OVER (PARTITION BY child_id ORDER BY seq DESC, parent_id DESC) AS rn
    FROM kept) WHERE rn = 1),
nodes AS (SELECT child_id AS id FROM kept UNION SELECT parent_id FROM kept WHERE parent_id <> '__root__'),
walk(id, lineage) AS (
  SELECT n.id, CASE WHEN c.parent_id = '__root__' THEN CAST([] AS VARCHAR[]) ELSE ['__undef__'] END
  FROM nodes n LEFT JOIN cur c ON c.child_id = n.id
  WHERE c.child_id IS NULL OR c.parent_id IN ('__root__', c.child_id)
  UNION ALL
  SELECT c.child_id, list_append(w.lineage, w.id)
  FROM walk w JOIN cur c ON c.parent_id = w.id AND c.child_id <> c.parent_id)
SELECT n.id, w.lineage, CAST(len(w.lineage) AS INTEGER) AS depth,
       CASE WHEN w.lineage IS NULL THEN 'cycle'
            WHEN len(w.lineage) > 0 AND w.lineage[1] = '__undef__' THEN 'undefined'
            ELSE 'rooted' END AS status
FROM nodes n LEFT JOIN walk w ON w.id = n.id
"""

LINEAGE_PATHS_SQL = f"""
WITH lin AS ({BUILD_LINEAGE_SQL})
SELECT id, array_to_string(lineage, '/') AS path, depth, status FROM lin
"""

LINEAGE_IGNORING_NULL_PARENTS_SQL = BUILD_LINEAGE_SQL.replace(
    "FROM edge_edits)", "FROM edge_edits WHERE parent_id IS NOT NULL)")

LATE_EDIT_CONFLICTS_SQL = """
WITH kept AS (
  SELECT DISTINCT seq, child_id, coalesce(parent_id, '__root__') AS parent_id, edited_at FROM edge_edits
  WHERE child_id IS NOT NULL AND child_id NOT IN ('', '__root__', '__undef__')
    AND parent_id IS DISTINCT FROM '__undef__'),
cur AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY child_id ORDER BY seq DESC) = 1),
newest AS (
  SELECT * FROM kept WHERE edited_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY child_id ORDER BY edited_at DESC, seq DESC) = 1)
SELECT c.child_id, c.parent_id AS current_parent_id, c.seq AS current_seq,
       n.parent_id AS newest_parent_id, n.seq AS newest_seq
FROM cur c JOIN newest n USING (child_id)
WHERE c.edited_at IS NOT NULL AND c.parent_id <> n.parent_id
"""

NODE_DEPTH_HISTOGRAM_SQL = f"""
WITH lin AS ({BUILD_LINEAGE_SQL})
SELECT status, depth, CAST(count(*) AS BIGINT) AS n_nodes FROM lin GROUP BY status, depth
"""

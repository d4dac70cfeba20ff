"""A stored hierarchy that is kept current edit by edit, at the cost of what the edits touch.

Nodes are looked up by id. Their paths are stored a second time in path order, where everything below a
node is one range: all paths that start with its own. A batch of edits therefore reads the nodes that it
names, the subtrees that it moves and the parents these hang from, and writes only rows that change. Nodes on
or below a cycle are ordered by the cycle that they reach, so only cycles that a batch touches are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbory.constants import CYCLE, ROOT
from arbory.operators.changelog import table_changes
from arbory.operators.incremental import LINEAGE_COLS
from arbory.operators.lineage import node_keys, nodes_from_keys, resolve_lineage, stored_node_keys
from arbory.session import materialize
from arbory.streaming.state import KeyedTable, LayeredStore

NODES = KeyedTable("id string, parent_id string, seq bigint, lineage array<string>, depth int, status string, cycle_id string, on_cycle boolean", "id")
PATHS = KeyedTable("id string, path string", "id", ordered_by="path")
#: More moved subtrees than this are found by the ancestors in every stored path instead of by ranges.
MOST_RANGES = 200

# Between the ids of a path, and before the id of a cycle. Ids may hold them too: then a range has rows too many, which are sorted out.
_STEP, _CYCLE_MARK = "\x1f", "\x1e"


def path_key(lineage: str, node: str, cycle_id: str) -> Column:
    """Where a node stands in path order."""
    return F.when(F.col(lineage).isNull(), F.concat(F.lit(_CYCLE_MARK), cycle_id, F.lit(_STEP), node)).otherwise(
        F.concat(F.array_join(F.array_append(lineage, F.col(node)), _STEP), F.lit(_STEP)))


def _subtree_key() -> Column:
    """What the paths of a node's whole subtree start with; for a cycle node, those of all nodes that reach its cycle."""
    return F.when(F.col("status") == F.lit(CYCLE), F.concat(F.lit(_CYCLE_MARK), "cycle_id", F.lit(_STEP))).otherwise(path_key("lineage", "id", "cycle_id"))


def _below(store: LayeredStore, nodes: str, paths: str, touched: DataFrame) -> DataFrame:
    """Ids in the subtrees of ``touched`` stored nodes."""
    beginnings = [r[0] for r in touched.select(_subtree_key()).distinct().limit(MOST_RANGES + 1).collect()]
    if len(beginnings) <= MOST_RANGES:
        return store.starting_with(paths, beginnings).select("id")
    everything = store.read(nodes)
    above = F.when(F.col("status") == F.lit(CYCLE), F.array(F.struct(F.lit(True).alias("cycle"), F.col("cycle_id").alias("of")))).otherwise(
        F.transform("lineage", lambda a: F.struct(F.lit(False).alias("cycle"), a.alias("of"))))
    wanted = touched.select((F.col("status") == F.lit(CYCLE)).alias("cycle"), F.when(F.col("status") == F.lit(CYCLE), F.col("cycle_id")).otherwise(F.col("id")).alias("of"))
    return everything.select("id", F.explode(above).alias("a")).select("id", "a.*").join(wanted.distinct(), ["cycle", "of"], "left_semi").select("id")


def apply_edits(store: LayeredStore, kept: DataFrame, nodes: str = "nodes", paths: str = "paths") -> DataFrame:
    """Apply kept edits to the stored hierarchy, and return the nodes whose lineage or status is new: ``id, lineage,
    depth, status``.

    ``nodes`` and ``paths`` name the store's two tables. The highest ``(seq, parent_id)`` of a child wins whatever the order of
    arrival, and every parent ever named is a node, so the tables always equal those of a build over all edits.
    """
    columns = [c.split(" ")[0] for c in NODES.schema.split(", ")]
    named = materialize(nodes_from_keys(node_keys(kept)), "named")
    if not store.has_rows(nodes):
        first = materialize(resolve_lineage(named).join(named.select("id", "parent_id", "seq"), "id").select(columns), "first")
        _put(store, nodes, paths, first)
        return first.select(LINEAGE_COLS)
    stored = materialize(store.look_up(nodes, named.select("id")), "stored")
    merged = materialize(nodes_from_keys(stored_node_keys(stored).unionByName(stored_node_keys(named))), "merged")
    before = stored.select(F.col("id").alias("b_id"), F.col("parent_id").alias("b_parent"), F.col("seq").alias("b_seq"))
    moved = materialize(merged.join(before, F.col("id") == F.col("b_id"), "left")
                        .filter(F.col("b_id").isNull() | ~F.col("parent_id").eqNullSafe(F.col("b_parent"))).select("id"), "moved")
    # A node that moves below a cycle, or out of one, may change any node that reaches this cycle.
    touched = stored.join(moved, "id", "left_semi").unionByName(stored.filter(F.col("status") == F.lit(CYCLE)))
    candidates = _below(store, nodes, paths, touched) if not moved.isEmpty() else moved
    affected = materialize(moved.unionByName(candidates).distinct(), "affected")
    old = materialize(store.look_up(nodes, affected).unionByName(stored).dropDuplicates(["id"]), "old")
    current = old.select("id", "parent_id", "seq").join(merged.select("id"), "id", "left_anti").unionByName(merged)
    pending = materialize(current.join(affected, "id", "left_semi"), "pending")
    parents = materialize(pending.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.lit(ROOT)))
                          .select(F.col("parent_id").alias("id")).distinct().join(affected, "id", "left_anti"), "parents")
    known = materialize(store.look_up(nodes, parents).filter(F.col("lineage").isNotNull()).select("id", "lineage"), "known")
    resolved = materialize(resolve_lineage(pending, known=known), "resolved")
    # Nodes that only have a newer edit keep their lineage.
    restated = old.drop("parent_id", "seq").join(merged.join(affected, "id", "left_anti"), "id")
    rows = resolved.join(pending.select("id", "parent_id", "seq"), "id").select(columns).unionByName(restated.select(columns))
    changed = materialize(table_changes(rows, old, "id", columns[1:], change_col=None), "changed")
    changes = table_changes(changed.select(LINEAGE_COLS), old, "id", ["lineage", "status"], change_col=None)
    _put(store, nodes, paths, changed)
    return changes


def _put(store: LayeredStore, nodes: str, paths: str, rows: DataFrame) -> None:
    store.put(nodes, rows)
    store.put(paths, rows.select("id", path_key("lineage", "id", "cycle_id").alias("path")))

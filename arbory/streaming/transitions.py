"""Streaming parent transitions and child sets, alone or together with lineages.

The state holds, for every child, the parent and seq of its latest applied record that names another node. A record at
or below that seq is stale and emits nothing. A micro-batch looks up the children that it
names, finds their moves with a window over old and new records, and rebuilds only the child sets that the moves touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbory.operators.changelog import latest_by_key
from arbory.operators.transitions import child_transitions
from arbory.session import materialize
from arbory.sources.edits import kept_edges
from arbory.streaming.lineage import edit_stream, edits_of_records, run_batches
from arbory.streaming.maintained import NODES, PATHS, apply_edits
from arbory.streaming.state import KeyedTable, LayeredStore

#: A child's latest record and the old parent of its last move.
LATEST = KeyedTable("child_id string, parent_id string, seq bigint, old_parent_id string", "child_id")
CHILD_SETS = KeyedTable("parent_id string, children array<string>, n_children bigint", "parent_id")
#: Names of the live outputs: parent transitions, child transitions, child sets and lineages.
OUTPUT_NAMES = ("child-parent-transition", "parent-child-transition", "children", "destination")


def apply_moves(store: LayeredStore, kept: DataFrame, latest: str = "latest") -> DataFrame:
    """The real moves among kept edits: ``seq, child_id, old_parent_id, new_parent_id``. The table ``latest`` is brought up to date."""
    records = materialize(kept.filter(F.col("child_id") != F.col("parent_id")).distinct(), "records")
    stored = store.look_up(latest, materialize(records.select("child_id").distinct(), "children"))
    stored = materialize(stored.select("child_id", F.col("parent_id").alias("s_parent"), F.col("seq").alias("s_seq"), F.col("old_parent_id").alias("s_old")), "stored")
    in_order = Window.partitionBy("child_id").orderBy("seq", "parent_id")
    old = F.when(F.row_number().over(in_order) == 1, F.col("s_parent")).otherwise(F.lag("parent_id").over(in_order))
    fresh = materialize(records.join(stored, "child_id", "left").filter(F.col("s_seq").isNull() | (F.col("seq") > F.col("s_seq")))
                        .withColumn("old_parent_id", old), "fresh")
    is_move = ~F.col("old_parent_id").eqNullSafe(F.col("parent_id"))
    last_move = F.max(F.when(is_move, F.struct("seq", "parent_id", "old_parent_id")))
    store.put(latest, materialize(
        fresh.groupBy("child_id").agg(F.max(F.struct("seq", "parent_id")).alias("r"), last_move.alias("m"), F.first("s_old").alias("s_old"))
        .select("child_id", "r.parent_id", "r.seq", F.when(F.col("m").isNull(), F.col("s_old")).otherwise(F.col("m.old_parent_id")).alias("old_parent_id")), "latest"))
    return fresh.filter(is_move).select("seq", "child_id", "old_parent_id", F.col("parent_id").alias("new_parent_id"))


def apply_child_events(store: LayeredStore, events: DataFrame, children: str = "child_sets") -> None:
    """Add and remove children in the sets of the table ``children`` that ``events`` name; emptied sets stay."""
    last = latest_by_key(events, ["parent_id", "child_id"], ["seq", "is_add"], [])
    named = lambda is_add: F.collect_list(F.when(F.col("is_add") == F.lit(is_add), F.col("child_id")))
    touched = materialize(last.groupBy("parent_id").agg(named(True).alias("added"), named(False).alias("removed")), "touched")
    stored = store.look_up(children, touched.select("parent_id")).select("parent_id", F.col("children").alias("before"))
    before = F.coalesce("before", F.array().cast("array<string>"))
    store.put(children, materialize(
        touched.join(stored, "parent_id", "left").withColumn("children", F.sort_array(F.array_union(F.array_except(before, "removed"), "added")))
        .select("parent_id", "children", F.size("children").cast("bigint").alias("n_children")), "child-sets"))


def run_transition_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                          max_files: int | None = None) -> LayeredStore:
    """Drain the edit files at ``source`` into the logs ``transitions`` and ``child_events`` and the child sets of the store at ``root``."""
    return follow_moves(edit_stream(spark, source, glob, max_files), root)


def follow_moves(edits: DataFrame, root: str, trigger: dict | None = None) -> LayeredStore:
    """Keep transitions and child sets current from any stream of edits (``seq, child_id, parent_id``), as
    :func:`arbory.streaming.lineage.follow_edits` does for lineages."""
    store = LayeredStore(edits.sparkSession, f"{root}/state", {"latest": LATEST, "child_sets": CHILD_SETS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.begin(batch_id):
            moves = store.log("transitions", apply_moves(store, kept_edges(batch)))
            apply_child_events(store, store.log("child_events", child_transitions(moves)))
            store.commit()

    run_batches(edits, handle, f"{root}/checkpoint", trigger)
    return store.refresh()


def current_child_sets(store: LayeredStore) -> DataFrame:
    """The child-set table of the newest committed batch."""
    return store.read("child_sets")


def follow_hierarchy(records: DataFrame, root: str, names: tuple[str, str, str, str] = OUTPUT_NAMES, trigger: dict | None = None) -> LayeredStore:
    """Keep all outputs of a hierarchy current from one stream of raw queue records: parent transitions, child transitions, child
    sets and lineages, each under its name in ``names``.

    All four change together, with each batch. Only the child transitions keep every record; the others hold one row
    per key. Unreadable records are quarantined. Offsets order the records of a child, which must all be in one partition.
    The job resumes where it stopped; ``trigger`` is that of :func:`arbory.streaming.lineage.follow_edits`.
    """
    store = live_store(records.sparkSession, root, names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.begin(batch_id):
            kept = materialize(edits_of_records(store, batch), "kept")
            moves = materialize(apply_moves(store, kept, names[0]), "moves")
            apply_child_events(store, store.log(names[1], child_transitions(moves)), names[2])
            apply_edits(store, kept, nodes=names[3])
            store.commit()

    run_batches(records, handle, f"{root}/checkpoint", trigger)
    return store.refresh()


def live_store(spark: SparkSession, root: str, names: tuple[str, str, str, str] = OUTPUT_NAMES) -> LayeredStore:
    """The state of :func:`follow_hierarchy`, for a reader of its outputs in any session."""
    return LayeredStore(spark, f"{root}/state", {names[0]: LATEST, names[2]: CHILD_SETS, names[3]: NODES, "paths": PATHS})


def live_records(store: LayeredStore, names: tuple[str, str, str, str] = OUTPUT_NAMES) -> DataFrame:
    """What the outputs hold now, as ``output, key, value``.

    Values are the old and new parent of a child's last move; a child and ``add`` or ``remove``; a parent's children; a
    node's lineage, null on or below a cycle.
    """
    moves, events, children, lineage = store.read(names[0]), store.read_log(names[1]), store.read(names[2]), store.read(names[3])
    found = [(moves, "child_id", F.array("old_parent_id", "parent_id")),
             (events, "parent_id", F.array("child_id", F.when(F.col("is_add"), "add").otherwise("remove"))),
             (children, "parent_id", F.col("children")), (lineage, "id", F.col("lineage"))]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(n).alias("output"), F.col(key).alias("key"), value.alias("value"))
                                          for n, (rows, key, value) in zip(names, found)])

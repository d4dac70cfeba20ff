"""Ancestor paths (lineages) from the current parent of every node.

Rules, for a node ``n`` whose current parent is ``p``:

* ``p`` is the root sentinel: lineage ``[]``;
* ``p`` is ``n`` itself, or ``n`` has no kept record (a placeholder that is
  only named as a parent): ``[__undef__]``;
* otherwise ``lineage(p)`` followed by ``p``;
* a node on or below a parent cycle gets a null lineage and status 'cycle'.

Resolution uses pointer doubling: every unresolved node keeps a jump pointer
and the path segment up to it. Each round joins the pointer to its target's
state and concatenates the target's segment, so the jump distance doubles and
a chain of depth ``d`` resolves in about ``log2(d)`` rounds. A repeated id in
the walk means the chain has reached a cycle; the walk then names the cycle's
members. Every round is written to the checkpoint folder so the plan never
grows: the state is one table bucketed by id, resolved rows in one
partition and each round's frontier in its own, so a round shuffles only
the unresolved frontier.

No chain leads through a childless node. In a large hierarchy, most nodes are
childless, or are so once their childless children are set aside. Such layers
wait until all others are resolved; then one join gives each its parent's lineage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbory.constants import ROOT, SEED_MISSING, SEED_ROOT, SEED_SELF, UNDEFINED
from arbory.functions.columns import lineage_depth, lineage_status
from arbory.operators.joins import hot_keys, lookup_join
from arbory.session import materialize, scratch_path

# States of a row during resolution.
_DONE = "done"
_CYCLE = "cycle"

# A chain of 2**64 nodes cannot exist; reaching this many rounds means a bug.
MAX_ROUNDS = 64
# Largest frontier broadcast to the join with the settled nodes.
BROADCAST_ROWS = 200_000
BROADCAST_ELEMENTS = 2_000_000
# Childless nodes are set aside while more nodes than this are left, and while that drops at least this share of them.
LARGE_HIERARCHY = 250_000
WORTH_WAITING = 0.3
# Rows for which a state table gets another bucket.
BUCKET_ROWS = 50_000


def node_keys(kept: DataFrame) -> DataFrame:
    """``id, k`` rows whose per-id maximum gives the node table: a kept
    record ranks above a mere mention, then by ``(seq, parent_id)``.

    One scan yields both the child row and the parent mention of every
    record. Copies of a record give equal keys, so the log need not be
    de-duplicated first.
    """
    seq_type = kept.schema["seq"].dataType
    as_child = F.struct(F.col("child_id").alias("id"),
                        F.struct(F.lit(1).alias("has_record"), F.col("seq"), F.col("parent_id")).alias("k"))
    as_parent = F.when(F.col("parent_id") != F.lit(ROOT), F.struct(
        F.col("parent_id").alias("id"),
        F.struct(F.lit(0).alias("has_record"), F.lit(None).cast(seq_type).alias("seq"),
                 F.lit(None).cast("string").alias("parent_id")).alias("k")))
    return (kept.select(F.explode(F.array(as_child, as_parent)).alias("r"))
            .filter(F.col("r").isNotNull()).select("r.id", "r.k"))


def stored_node_keys(nodes: DataFrame) -> DataFrame:
    """``id, k`` rows of an existing node table, mergeable with
    :func:`node_keys` of newer records."""
    return nodes.select("id", F.struct(
        F.when(F.col("parent_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("has_record"),
        F.col("seq"), F.col("parent_id")).alias("k"))


def nodes_from_keys(keys: DataFrame) -> DataFrame:
    """Collapse ``id, k`` rows to ``id, parent_id, seq``."""
    return (keys.groupBy("id").agg(F.max("k").alias("k"))
            .select("id", F.col("k.parent_id").alias("parent_id"), F.col("k.seq").alias("seq")))


def node_table(kept: DataFrame) -> DataFrame:
    """Every node with its current parent.

    Nodes are all kept children plus every parent other than the root named
    in a kept record. A placeholder (no kept record of its own) has a null
    ``parent_id``. One aggregation over the union does both: the child side
    wins over a mention, then the highest ``(seq, parent_id)``. Mentions of a
    hot catch-all parent collapse in the partial aggregation before the
    shuffle. Output: ``id, parent_id, seq``.
    """
    return nodes_from_keys(node_keys(kept))


def seed_kind(id_col: Column, parent: Column) -> Column:
    """'root', 'self' or 'missing' for nodes whose lineage needs no
    recursion, null for the rest."""
    return (F.when(parent.isNull(), F.lit(SEED_MISSING))
            .when(parent == F.lit(ROOT), F.lit(SEED_ROOT))
            .when(parent == id_col, F.lit(SEED_SELF)))


def seed_lineage(kind: Column) -> Column:
    """``[]`` for a root seed, ``[__undef__]`` for self and missing seeds."""
    return (F.when(kind == F.lit(SEED_ROOT), F.array().cast("array<string>"))
            .when(kind.isNotNull(), F.array(F.lit(UNDEFINED))))


def lineage_seeds(nodes: DataFrame) -> DataFrame:
    """The seeds of a node table: ``id, lineage, seed``."""
    kind = seed_kind(F.col("id"), F.col("parent_id"))
    return (nodes.withColumn("seed", kind).filter(F.col("seed").isNotNull())
            .select("id", seed_lineage(F.col("seed")).alias("lineage"), "seed"))


# The walk of a node from its top down to the node. Every node has one parent,
# so a walk has closed a cycle exactly when its top occurs in it again; the
# elements before that second occurrence are the members of the cycle.
_WALK = "concat(new_path, array(id))"
_CYCLE_LENGTH = f"array_position(slice({_WALK}, 2, size(new_path)), new_path[0])"
WALK_REPEATS = f"{_CYCLE_LENGTH} > 0"
CYCLE_MEMBERS = f"slice({_WALK}, 1, cast({_CYCLE_LENGTH} as int))"
ON_CYCLE = f"array_contains({CYCLE_MEMBERS}, id)"


def _target_cols(df: DataFrame, settled: bool) -> DataFrame:
    """A state table renamed for the lookup side of a round."""
    none_s = F.lit(None).cast("string")
    return df.select(F.col("id").alias("t_id"),
                     (none_s if settled else F.col("ptr")).alias("t_ptr"),
                     F.col("path").alias("t_path"),
                     (F.col("state") if settled else none_s).alias("t_state"),
                     (F.col("cycle_id") if settled else none_s).alias("t_cycle_id"))


_STATE_SCHEMA = ("id string, ptr string, path array<string>, state string, cycle_id string, "
                 "on_cycle boolean, part string")
# Partition of the state table holding resolved rows; frontier rows of round
# r live in partition "p<r>".
_SETTLED = "s"


def state_buckets(spark, n_rows: int) -> int:
    """As many buckets as a state table that starts with ``n_rows`` rows needs."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n_rows // BUCKET_ROWS)


class _StateTable:
    """The rows of one resolution, written once per round to a Parquet table
    bucketed by id under the checkpoint folder and partitioned by ``part``:
    resolved rows in one partition, each round's frontier in its own.
    Joining a frontier to either shuffles only the frontier; the stored rows
    stay where they are."""

    def __init__(self, spark, buckets: int, schema: str = _STATE_SCHEMA):
        self.spark = spark
        self.buckets = buckets
        self.schema = schema
        self.path = scratch_path(spark, "lineage-state")
        self.name = "arbory_lineage_state_" + uuid.uuid4().hex

    def append(self, df: DataFrame) -> None:
        # Hash-partitioning by id into the bucket count first makes every
        # task write exactly one bucket, one file per partition and round.
        (df.select(*[c.split(" ")[0] for c in self.schema.split(", ")])
         .repartition(self.buckets, "id")
         .write.mode("append").format("parquet").partitionBy("part").bucketBy(self.buckets, "id")
         .option("path", self.path).saveAsTable(self.name))

    def part(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(F.col("part") == F.lit(name))

    def result(self) -> DataFrame:
        """The resolved rows as a plain table; the catalog entry is dropped
        (the files stay: the table was created external)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return (self.spark.read.schema(self.schema).parquet(self.path)
                .filter(F.col("part") == F.lit(_SETTLED)))


def join_frontier(pending: DataFrame, sides: list[DataFrame], condition: Column | None = None) -> DataFrame | None:
    """The frontier (``ptr``, ``path``) joined to the rows of every side that its pointers name (``t_id``); None once it is empty.

    A small frontier is broadcast so the other sides are only scanned; the check bounds both rows and path elements.
    """
    size = pending.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("path")).alias("e")).first()
    if size["n"] == 0:
        return None
    if size["n"] <= BROADCAST_ROWS and (size["e"] or 0) <= BROADCAST_ELEMENTS:
        on = F.col("ptr") == F.col("t_id")
        on = on if condition is None else on & condition
        parts = [F.broadcast(pending).join(t, on, "inner") for t in sides]
    else:
        hot = hot_keys(pending, "ptr")
        parts = [lookup_join(pending, t, "ptr", "t_id", condition, hot=hot) for t in sides]
    return reduce(DataFrame.unionByName, parts)


def _resolve_by_doubling(nodes: DataFrame, n_nodes: int, known: DataFrame | None) -> DataFrame:
    """``id, lineage, cycle_id, on_cycle`` of every node; see :func:`resolve_lineage`."""
    spark = nodes.sparkSession
    kind = seed_kind(F.col("id"), F.col("parent_id"))
    none_s, none_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    state = _StateTable(spark, state_buckets(spark, n_nodes))
    state.append(nodes.select(
        "id", F.when(kind.isNull(), F.col("parent_id")).alias("ptr"),
        F.coalesce(seed_lineage(kind), F.array("parent_id")).alias("path"),
        F.when(kind.isNotNull(), F.lit(_DONE)).alias("state"), none_s.alias("cycle_id"),
        none_b.alias("on_cycle"),
        F.when(kind.isNotNull(), F.lit(_SETTLED)).otherwise(F.lit("p0")).alias("part")))
    lookups = [] if known is None else [
        known.select("id", F.col("lineage").alias("path"), F.lit(_DONE).alias("state"), none_s.alias("cycle_id"))]
    for r in range(MAX_ROUNDS):
        pending = state.part(f"p{r}").select("id", "ptr", "path")
        sides = [_target_cols(state.part(_SETTLED), True), _target_cols(pending, False)]
        joined = join_frontier(pending, sides + [_target_cols(k, True) for k in lookups])
        if joined is None:
            break
        step = (joined
                .withColumn("new_path", F.concat("t_path", "path"))
                .withColumn("walk_repeats", F.expr(WALK_REPEATS))
                .select(
                    "id",
                    F.when(F.col("t_state").isNull() & ~F.col("walk_repeats"),
                           F.col("t_ptr")).alias("ptr"),
                    F.when(F.col("t_state") == F.lit(_CYCLE), F.lit(None))
                    .when(F.col("t_state").isNull() & F.col("walk_repeats"), F.lit(None))
                    .otherwise(F.col("new_path")).alias("path"),
                    F.when(F.col("t_state") == F.lit(_DONE), F.lit(_DONE))
                    .when(F.col("t_state") == F.lit(_CYCLE), F.lit(_CYCLE))
                    .when(F.col("walk_repeats"), F.lit(_CYCLE)).alias("state"),
                    F.when(F.col("t_state") == F.lit(_CYCLE), F.col("t_cycle_id"))
                    .when(F.col("t_state").isNull() & F.col("walk_repeats"),
                          F.array_min(F.expr(CYCLE_MEMBERS))).alias("cycle_id"),
                    F.when(F.col("t_state") == F.lit(_CYCLE), F.lit(False))
                    .when(F.col("t_state").isNull() & F.col("walk_repeats"),
                          F.expr(ON_CYCLE)).alias("on_cycle")))
        state.append(step.withColumn(
            "part", F.when(F.col("state").isNull(), F.lit(f"p{r + 1}")).otherwise(F.lit(_SETTLED))))
    else:
        raise RuntimeError("lineage resolution did not converge")
    lineage = F.when(F.col("state") == F.lit(_DONE), F.col("path"))
    return state.result().select("id", lineage.alias("lineage"), "cycle_id", "on_cycle")


def _childless_layers(nodes: DataFrame) -> tuple[DataFrame, int, list[DataFrame]]:
    """The nodes to resolve first, their number, and the layers of childless nodes set aside from a large hierarchy, in that order."""
    layers = []
    n = nodes.count()
    while n > LARGE_HIERARCHY:
        named = nodes.select(F.col("parent_id").alias("named")).distinct()
        marked = materialize(nodes.join(named, F.col("id") == F.col("named"), "left")
                             .select("id", "parent_id", F.col("named").isNotNull().alias("has_children")), "node-layers")
        layers.append(marked.filter("not has_children"))
        nodes = marked.filter("has_children").select("id", "parent_id")
        before, n = n, nodes.count()
        if n > before * (1 - WORTH_WAITING):
            break
    return nodes, n, layers


def _below(nodes: DataFrame, resolved: DataFrame) -> DataFrame:
    """``id, lineage, cycle_id, on_cycle`` of nodes whose parents are all in ``resolved``, which has the same columns."""
    kind = seed_kind(F.col("id"), F.col("parent_id"))
    none_s, none_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    seeds = nodes.filter(kind.isNotNull()).select(
        "id", seed_lineage(kind).alias("lineage"), none_s.alias("cycle_id"), none_b.alias("on_cycle"))
    parents = resolved.select(F.col("id").alias("p_id"), F.col("lineage").alias("p_lineage"), "cycle_id")
    joined = lookup_join(nodes.filter(kind.isNull()).select("id", "parent_id"), parents, "parent_id", "p_id")
    return seeds.unionByName(joined.select(
        "id", F.when(F.col("p_lineage").isNotNull(), F.concat("p_lineage", F.array("parent_id"))).alias("lineage"),
        "cycle_id", F.when(F.col("cycle_id").isNotNull(), F.lit(False)).alias("on_cycle")))


def resolve_lineage(nodes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Resolve every node of a node table (``id, parent_id``) to its lineage.

    ``known`` (``id, lineage``, all non-null) holds nodes outside ``nodes``
    whose lineage is already settled; chains may end in them. They are used
    as targets only and are not part of the output. ``nodes`` are read more
    than once, so pass a written table.

    Output: ``id, lineage, depth, status, cycle_id, on_cycle``. ``cycle_id``
    and ``on_cycle`` are set for 'cycle' nodes only: the smallest id of the
    cycle the node's chain reaches, and whether the node lies on it.
    """
    first, n, layers = _childless_layers(nodes.select("id", "parent_id"))
    resolved = _resolve_by_doubling(first, n, known)
    for layer in reversed(layers):
        targets = resolved if known is None else resolved.unionByName(known.select("id", "lineage"), allowMissingColumns=True)
        resolved = resolved.unionByName(materialize(_below(layer, targets), "childless"))
    return resolved.select("id", "lineage", lineage_depth("lineage").alias("depth"),
                           lineage_status("lineage").alias("status"), "cycle_id", "on_cycle")


def build_lineage(kept: DataFrame) -> DataFrame:
    """Lineage of every node of a kept edge log (``seq, child_id,
    parent_id``): ``id, lineage, depth, status, cycle_id, on_cycle``."""
    return resolve_lineage(materialize(node_table(kept), "nodes"))


def extend_lineage(nodes: DataFrame, lineage: DataFrame) -> DataFrame:
    """One propagation step: each child whose current parent ``p`` is a
    real node with a non-null lineage gets ``lineage(p)`` followed by ``p``.

    ``nodes``: ``id, parent_id``; ``lineage``: ``id, lineage``.
    Output: ``id, parent_id, lineage``.
    """
    parents = lineage.filter(F.col("lineage").isNotNull()).select(
        F.col("id").alias("p_id"), F.col("lineage").alias("p_lineage"))
    children = nodes.filter(F.col("parent_id").isNotNull()
                            & (F.col("parent_id") != F.lit(ROOT))
                            & (F.col("parent_id") != F.col("id")))
    return (lookup_join(children, parents, "parent_id", "p_id")
            .select("id", "parent_id", F.array_append("p_lineage", F.col("parent_id")).alias("lineage")))

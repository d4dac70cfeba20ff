"""Reports over a resolved hierarchy: shape, leaves, wide parents, deep
chains, subtree sizes, the transitive closure and data-quality findings.

Inputs are the node table (``id, parent_id, seq``; null parent for a
placeholder) and the lineage table (``id, lineage, depth, status``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbory.constants import ROOT, ROOTED, UNDEF_STATUS, UNDEFINED
from arbory.operators.joins import lookup_join
from arbory.sources.edits import default_parent_to_root, reject_reason


def _current_children(nodes: DataFrame) -> DataFrame:
    """``id, parent_id`` of kept children with a real parent (not the root,
    not themselves)."""
    return nodes.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.lit(ROOT))
                        & (F.col("parent_id") != F.col("id"))).select("id", "parent_id")


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end,
    so no task ever holds more than ``k`` rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaf_nodes(nodes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Nodes that are the current parent of no kept child other than
    themselves: ``id, depth, status``."""
    parents = _current_children(nodes).select(F.col("parent_id").alias("p")).distinct()
    return (lineage.join(parents, F.col("id") == F.col("p"), "left_anti")
            .select("id", "depth", "status"))


def widest_parents(nodes: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` non-root parents by current direct children:
    ``rank, parent_id, n_children``; ties by parent id."""
    counts = _current_children(nodes).groupBy("parent_id").agg(F.count(F.lit(1)).alias("n_children"))
    return top_k(counts, [F.col("n_children").desc(), F.col("parent_id").asc()], k).select(
        "rank", "parent_id", "n_children")


def deepest_nodes(lineage: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` non-cycle nodes by depth: ``rank, id, depth, status``."""
    ok = lineage.filter(F.col("lineage").isNotNull())
    return top_k(ok, [F.col("depth").desc(), F.col("id").asc()], k).select("rank", "id", "depth", "status")


def ancestor_pairs(lineage: DataFrame) -> DataFrame:
    """The transitive closure: ``ancestor_id, descendant_id, distance``
    (1 for the direct parent); the unknown-ancestry sentinel is no node."""
    return (lineage.filter(F.col("lineage").isNotNull())
            .select(F.col("id").alias("descendant_id"), F.size("lineage").alias("n"),
                    F.posexplode("lineage").alias("pos", "ancestor_id"))
            .filter(F.col("ancestor_id") != F.lit(UNDEFINED))
            .select("ancestor_id", "descendant_id", (F.col("n") - F.col("pos")).cast("int").alias("distance")))


def subtree_sizes(lineage: DataFrame) -> DataFrame:
    """Descendant count of every node with a non-null lineage:
    ``id, n_descendants`` (0 for leaves). Counting exploded ancestors
    combines map-side, so a top-level category with most of the tree is
    summed by every task."""
    counts = (lineage.filter(F.col("lineage").isNotNull())
              .select(F.explode("lineage").alias("a"))
              .filter(F.col("a") != F.lit(UNDEFINED))
              .groupBy("a").agg(F.count(F.lit(1)).alias("n")))
    return (lineage.filter(F.col("lineage").isNotNull())
            .join(counts, F.col("id") == F.col("a"), "left")
            .select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_descendants")))


def subtree_of_node(lineage: DataFrame, node: str) -> DataFrame:
    """Every descendant of ``node``: ``id, distance, relative_path`` where
    the path holds the ancestors below ``node``."""
    pos = F.array_position("lineage", F.lit(node))
    return (lineage.filter(F.col("lineage").isNotNull() & F.array_contains("lineage", F.lit(node)))
            .withColumn("pos", pos)
            .select("id", (F.size("lineage") - F.col("pos") + 1).cast("int").alias("distance"),
                    F.slice("lineage", (F.col("pos") + 1).cast("int"),
                            (F.size("lineage") - F.col("pos")).cast("int")).alias("relative_path")))


def top_level_rollup(lineage: DataFrame) -> DataFrame:
    """Per rooted top-level node: ``top_id, n_nodes`` (itself plus every
    rooted node below it) and ``max_depth``."""
    rooted = lineage.filter(F.col("status") == F.lit(ROOTED))
    tops = rooted.filter(F.size("lineage") == 0).select(F.col("id").alias("top_id"))
    below = (rooted.filter(F.size("lineage") > 0)
             .groupBy(F.get("lineage", 0).alias("t"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("d")))
    return (tops.join(below, F.col("top_id") == F.col("t"), "left")
            .select("top_id", (F.coalesce("n", F.lit(0)) + 1).cast("bigint").alias("n_nodes"),
                    F.coalesce("d", F.lit(0)).cast("int").alias("max_depth")))


def node_depth_histogram(lineage: DataFrame) -> DataFrame:
    """Nodes per (status, depth): ``status, depth, n_nodes``."""
    return lineage.groupBy("status", "depth").agg(F.count(F.lit(1)).alias("n_nodes"))


def orphan_report(nodes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Undefined nodes grouped by the topmost known node where their chain
    breaks: ``break_id, reason, n_nodes``."""
    und = lineage.filter(F.col("status") == F.lit(UNDEF_STATUS)).select(
        F.when(F.size("lineage") > 1, F.get("lineage", 1)).otherwise(F.col("id")).alias("break_id"))
    counts = und.groupBy("break_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    kinds = nodes.select(F.col("id").alias("n_id"),
                         F.when(F.col("parent_id").isNull(), F.lit("missing_parent"))
                         .when(F.col("parent_id") == F.col("id"), F.lit("self_parent")).alias("reason"))
    return (counts.join(kinds, F.col("break_id") == F.col("n_id"), "left")
            .select("break_id", "reason", "n_nodes"))


def missing_parents(kept: DataFrame, nodes: DataFrame) -> DataFrame:
    """Placeholders: ids named as a parent with no kept record of their
    own: ``id, lineage, n_children`` (distinct children whose current
    record names it)."""
    placeholders = nodes.filter(F.col("parent_id").isNull()).select("id")
    counts = (nodes.filter(F.col("parent_id").isNotNull())
              .groupBy(F.col("parent_id").alias("p")).agg(F.count(F.lit(1)).alias("n")))
    return (placeholders.join(counts, F.col("id") == F.col("p"), "left")
            .select("id", F.array(F.lit(UNDEFINED)).alias("lineage"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_children")))


def first_records(kept: DataFrame) -> DataFrame:
    """``id, declared_seq``: the smallest seq of each child's kept records."""
    return kept.groupBy(F.col("child_id").alias("id")).agg(F.min("seq").alias("declared_seq"))


def late_parent_arrivals(kept: DataFrame) -> DataFrame:
    """Ids named as a parent before their own first record:
    ``id, first_named_seq, declared_seq, n_waiting``.

    Mentions are first reduced to one row per (parent, child), so a
    catch-all parent's mentions are combined before any join.
    """
    mentions = (kept.filter(F.col("parent_id") != F.lit(ROOT))
                .groupBy("parent_id", "child_id").agg(F.min("seq").alias("first_seq")))
    declared = first_records(kept)
    j = lookup_join(mentions, declared, "parent_id", "id", how="left")
    early = j.filter(F.col("declared_seq").isNull() | (F.col("first_seq") < F.col("declared_seq")))
    return (early.groupBy("parent_id")
            .agg(F.min("first_seq").alias("first_named_seq"), F.first("declared_seq").alias("declared_seq"),
                 F.count(F.lit(1)).alias("n_waiting"))
            .select(F.col("parent_id").alias("id"), "first_named_seq", "declared_seq",
                    F.col("n_waiting").cast("bigint")))


def missing_parent_history(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Child events naming a non-root parent that had no kept record with a
    smaller seq at that point: ``seq, parent_id, child_id, is_add``."""
    declared = first_records(kept)
    return (lookup_join(events.filter(F.col("parent_id") != F.lit(ROOT)), declared, "parent_id", "id", how="left")
            .filter(F.col("declared_seq").isNull() | (F.col("declared_seq") >= F.col("seq")))
            .select("seq", "parent_id", "child_id", "is_add"))


def late_edit_conflicts(records: DataFrame) -> DataFrame:
    """Children whose current record was edited before one that it overrode
    and names another parent: ``child_id, current_parent_id, current_seq,
    newest_parent_id, newest_seq``.

    ``records``: ``seq, child_id, parent_id, edited_at``, copies allowed. Both
    records of a child are maxima of one aggregation. A child whose current
    record has no edit time has no row.
    """
    kept = default_parent_to_root(records.filter(reject_reason(F.col("child_id"), F.col("parent_id")).isNull()))
    newest = F.when(F.col("edited_at").isNotNull(), F.struct("edited_at", "seq", "parent_id"))
    return (kept.groupBy("child_id")
            .agg(F.max(F.struct("seq", "parent_id", "edited_at")).alias("c"), F.max(newest).alias("n"))
            .filter(F.col("c.edited_at").isNotNull() & (F.col("c.parent_id") != F.col("n.parent_id")))
            .select("child_id", F.col("c.parent_id").alias("current_parent_id"), F.col("c.seq").alias("current_seq"),
                    F.col("n.parent_id").alias("newest_parent_id"), F.col("n.seq").alias("newest_seq")))


def value_rollup(lineage: DataFrame, amounts: DataFrame) -> DataFrame:
    """Credit amounts to the ids they belong to and to all their ancestors:
    ``id, n, value``, one row per node, zero where nothing lies below.

    ``lineage``: ``id, lineage``; ``amounts``: ``id, value``, any number of rows
    per id, a null value counting as 0. Amounts are summed per id before they
    meet the paths. An id without a lineage row counts for itself alone; on or
    below a cycle nothing is credited. Amounts without an id are left out.
    """
    per_id = (amounts.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("a_id"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("value", F.lit(0.0))).alias("value")))
    on_cycle = F.col("id").isNotNull() & F.col("lineage").isNull()
    own = F.array(F.coalesce("id", "a_id"))
    credited = F.when(F.col("n").isNotNull() & F.col("lineage").isNotNull(), F.concat(own, "lineage")).otherwise(own)
    return (lineage.select("id", "lineage").join(per_id, F.col("id") == F.col("a_id"), "full")
            .select(F.explode(credited).alias("to"), F.when(~on_cycle, F.col("n")).alias("n"),
                    F.when(~on_cycle, F.col("value")).alias("value"))
            .filter(F.col("to") != F.lit(UNDEFINED))
            .groupBy(F.col("to").alias("id"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))


def inherited_values(lineage: DataFrame, values: DataFrame) -> DataFrame:
    """Each node's own value, or else that of the nearest node above it that has one: ``id, value, source_id``.

    ``lineage``: ``id, lineage``; ``values``: ``id, value``, at most one row per id. A node on or below a cycle has only its
    own. Both columns are null where there is no value.
    """
    above = F.array_append(F.coalesce("lineage", F.array().cast("array<string>")), F.col("id"))
    values = values.select(F.col("id").alias("source_id"), "value")
    routes = lineage.select("id", F.posexplode(above).alias("place", "at"))
    found = (lookup_join(routes, values, "at", "source_id").groupBy(F.col("id").alias("of"))
             .agg(F.max(F.struct("place", "value", "source_id")).alias("nearest")))
    return (lineage.join(found, F.col("id") == F.col("of"), "left")
            .select("id", F.col("nearest.value").alias("value"), F.col("nearest.source_id").alias("source_id")))


def distinct_members(lineage: DataFrame, members: DataFrame) -> DataFrame:
    """``id, n``: how many distinct members each node has, its own and those of all nodes below it.

    ``lineage``: ``id, lineage``; ``members``: ``id, member``, repeats allowed. Members of unknown ids and null members count
    for nobody, those of a node on or below a cycle for it alone.

    In the order of their routes from the top, a member's nodes below any one node are neighbours. So each adds one to all
    above it, less one where its route runs along that of the neighbour before. These are summed per node before they go up
    the paths, so pairs of members and ancestors are never made. A member has at most one row per node.
    """
    own = members.dropna().distinct().withColumnRenamed("id", "m_id")
    up = F.array_append(F.coalesce("lineage", F.array().cast("array<string>")), F.col("id"))
    before = F.lag("route").over(Window.partitionBy("member").orderBy("route"))
    routes = (own.join(lineage, F.col("m_id") == F.col("id")).select("member", up.alias("route"))
              .withColumn("shared", F.array_intersect("route", before)))
    last = lambda route: F.try_element_at(route, F.lit(-1))
    steps = F.array(F.struct(last("route").alias("at"), F.lit(1).alias("by")), F.struct(last("shared").alias("at"), F.lit(-1).alias("by")))
    per_node = routes.select(F.inline(steps)).filter(F.col("at").isNotNull()).groupBy("at").agg(F.sum("by").alias("by"))
    reached = (lineage.join(per_node, F.col("id") == F.col("at")).select(F.explode(up).alias("of"), "by")
               .groupBy("of").agg(F.sum("by").alias("n")))
    return lineage.join(reached, F.col("id") == F.col("of"), "left").select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))

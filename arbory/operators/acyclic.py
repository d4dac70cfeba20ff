"""Judge each edit by the hierarchy it meets: would it put a node under itself?

An edit is refused if its new parent already stands below the child, going by the
edits accepted before it. So a verdict depends on earlier verdicts, which a log in
many partitions can't follow record by record. Two facts make it a few joins:

* Every edge that takes part in a cycle leads on to another such edge, at both ends.
  Dropping edges that don't leaves a small core of the log; all else is accepted.
* Given any guess of the refused edits, the versions of the core's lineages judge all
  edits at once. The earliest wrong guess is always put right, and with it all edits
  that hang on it. Once a guess confirms itself, it is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.constants import ROOT
from arbory.operators.joins import lookup_join
from arbory.operators.versions import node_intervals, resolve_versions
from arbory.session import materialize

#: Trimming goes on while it drops at least this share of the edges.
WORTH_TRIMMING = 0.1


def cyclic_core(kept: DataFrame) -> DataFrame:
    """``child_id, parent_id``: distinct edges, among them all that could ever be part of a cycle."""
    edges = materialize(kept.filter((F.col("parent_id") != F.lit(ROOT)) & (F.col("parent_id") != F.col("child_id")))
                        .select("child_id", "parent_id").distinct(), "core-edges")
    n = edges.count()
    while n:
        named = edges.select(F.col("parent_id").alias("named")).distinct()
        moved = edges.select(F.col("child_id").alias("moved")).distinct()
        edges = materialize(edges.join(named, F.col("child_id") == F.col("named"), "left_semi")
                            .join(moved, F.col("parent_id") == F.col("moved"), "left_semi"), "core-edges")
        before, n = n, edges.count()
        if n > before * (1 - WORTH_TRIMMING):
            break
    return edges


def core_edits(kept: DataFrame) -> DataFrame:
    """``seq, child_id, parent_id``: the edits of all nodes that could ever be on a cycle. They have the same cycles as the whole log."""
    core = cyclic_core(kept)
    inner = core.select(F.col("child_id").alias("c"), F.col("parent_id").alias("p"))
    # An edge outside the core never leads back, so it ends a chain like the root does.
    edits = (kept.join(inner.select(F.col("c").alias("moved")).distinct(), F.col("child_id") == F.col("moved"), "left_semi")
             .join(inner, (F.col("child_id") == F.col("c")) & (F.col("parent_id") == F.col("p")), "left")
             .select("seq", "child_id", F.coalesce("p", F.lit(ROOT)).alias("parent_id")))
    return materialize(edits, "core-edits")


def _still_refused(refused: DataFrame, versions: DataFrame) -> DataFrame:
    """The refused edits whose new parent stood below the child just before them."""
    held = (F.col("t_from") < F.col("seq")) & (F.col("t_to").isNull() | (F.col("t_to") >= F.col("seq")))
    # A parent on or below a cycle shows that an earlier verdict is still wrong; this one waits for it.
    below = F.col("lineage").isNull() | F.array_contains("lineage", F.col("child_id"))
    return lookup_join(refused, versions.select("id", "t_from", "t_to", "lineage"), "parent_id", "id", held).filter(below)


def cycle_closing_edits(kept: DataFrame) -> DataFrame:
    """``seq, child_id, parent_id`` of the edits that would close a cycle.

    ``kept`` holds distinct edits with those columns, none null, and one edit per
    ``seq``. Edits are judged in the order of ``seq``. A refused edit changes nothing:
    its child keeps the parent it had, and later edits are judged without it. An edit
    that makes a node its own parent is never refused.
    """
    columns = ["seq", "child_id", "parent_id"]
    edits = core_edits(kept)
    refused = edits.limit(0)
    # Each pass settles at least one more edit.
    for _ in range(edits.count() + 1):
        accepted = edits.join(refused.select("seq"), "seq", "left_anti")
        versions = materialize(resolve_versions(node_intervals(accepted)), "core-versions")
        closing = versions.filter("on_cycle").select(F.col("id").alias("on"), F.col("t_from").alias("since"))
        closing = accepted.join(closing, (F.col("child_id") == F.col("on")) & (F.col("seq") == F.col("since")), "left_semi")
        judged = materialize(closing.select(*columns, F.lit(True).alias("new"))
                             .unionByName(_still_refused(refused, versions).select(*columns, F.lit(False).alias("new"))), "refused-edits")
        n_new, n_same, n_before = judged.filter("new").count(), judged.filter("not new").count(), refused.count()
        refused = judged.select(*columns)
        if n_new == 0 and n_same == n_before:
            return refused
    raise ValueError("edits that close a cycle share their seq with another edit")

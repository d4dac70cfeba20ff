"""Histories that take little room: sets kept per range of the log, and versions of only the nodes that a question needs."""

from arbory.operators.acyclic import core_edits

EDGES = "seq bigint, child_id string, parent_id string"


def test_only_edits_of_possible_cycles_are_resolved(spark):
    kept = spark.createDataFrame([(1, "a", "b"), (2, "b", "a"), (3, "b", "top"), (4, "leaf", "a")], EDGES)
    assert sorted(tuple(r) for r in core_edits(kept).collect()) == [(1, "a", "b"), (2, "b", "a"), (3, "b", "__root__")]

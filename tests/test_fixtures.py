"""Small hand-built logs pinning the lineage rules and their edge cases."""

import pytest

from arbory.operators.lineage import build_lineage
from arbory.sources.edits import edge_rejects, kept_edges
from tests import model

R, U = model.ROOT, model.UNDEF

CASES = {
    "chain": ([("a", R), ("b", "a"), ("c", "b")],
              {"a": [], "b": ["a"], "c": ["a", "b"]}),
    "missing_parent": ([("c", "b"), ("b", "a")],
                       {"a": [U], "b": [U, "a"], "c": [U, "a", "b"]}),
    "late_parent": ([("c", "b"), ("b", "a"), ("a", R)],
                    {"a": [], "b": ["a"], "c": ["a", "b"]}),
    "subtree_move": ([("a", R), ("x", R), ("b", "a"), ("c", "b"), ("b", "x")],
                     {"a": [], "x": [], "b": ["x"], "c": ["x", "b"]}),
    "repeated_edge": ([("a", R), ("b", "a"), ("b", "a")], {"a": [], "b": ["a"]}),
    "self_parent": ([("a", R), ("b", "a"), ("c", "b"), ("b", "b")],
                    {"a": [], "b": [U], "c": [U, "b"]}),
    "old_parent_restated": ([("a", R), ("b", "a"), ("b", "b"), ("b", "a")], {"a": [], "b": ["a"]}),
    "sibling_of_self_parent": ([("a", R), ("b", "a"), ("b", "b"), ("d", "a")],
                               {"a": [], "b": [U], "d": ["a"]}),
    "cycle": ([("a", R), ("b", "a"), ("c", "b"), ("a", "c")], {"a": None, "b": None, "c": None}),
    "cycle_broken": ([("a", R), ("b", "a"), ("c", "b"), ("a", "c"), ("a", R)],
                     {"a": [], "b": ["a"], "c": ["a", "b"]}),
    "abandoned_placeholder": ([("b", "g"), ("b", R)], {"b": [], "g": [U]}),
    "reserved_parent": ([("a", U)], {}),
    "null_parent": ([("a", None)], {"a": []}),
}


def _edges(spark, pairs):
    return spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(pairs)],
                                 "seq bigint, child_id string, parent_id string")


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_case(spark, name):
    pairs, expected = CASES[name]
    got = {r.id: r.lineage for r in build_lineage(kept_edges(_edges(spark, pairs))).collect()}
    assert got == expected


def test_cycle_members_and_tail(spark):
    # b and c form a cycle; a and d hang below it.
    pairs = [("a", "b"), ("b", "c"), ("c", "b"), ("d", "a")]
    rows = {r.id: (r.status, r.cycle_id, r.on_cycle)
            for r in build_lineage(kept_edges(_edges(spark, pairs))).collect()}
    assert rows == {"a": ("cycle", "b", False), "b": ("cycle", "b", True),
                    "c": ("cycle", "b", True), "d": ("cycle", "b", False)}


def test_chain_deeper_than_a_hundred(spark):
    pairs = [("n0", R)] + [(f"n{i}", f"n{i - 1}") for i in range(1, 300)]
    rows = {r.id: r.depth for r in build_lineage(kept_edges(_edges(spark, pairs))).collect()}
    assert rows["n299"] == 299 and len(rows) == 300


def test_reserved_parent_is_rejected(spark):
    rej = edge_rejects(_edges(spark, [("a", U), (R, "a"), ("", "a"), (None, "a"), ("a", "a")])).collect()
    assert sorted(r.reason for r in rej) == ["empty_child", "null_child", "reserved_child", "undef_parent"]


def test_lookup_join_hot_keys_match_plain_join(spark):
    from arbory.operators.joins import lookup_join
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                 "l_id int, l_key string")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "r_key string, v int")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, left.join(right, left["l_key"] == right["r_key"], how).collect()),
                       key=repr)
        split = sorted(map(tuple, lookup_join(left, right, "l_key", "r_key", how=how, hot_rows=50).collect()),
                       key=repr)
        assert split == plain


def test_resolution_with_hot_parent(spark, monkeypatch):
    from arbory.operators import joins, lineage
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(lineage, "BROADCAST_ROWS", 0)
    pairs = [("hub", R)] + [(f"c{i}", "hub") for i in range(200)] + [(f"g{i}", f"c{i}") for i in range(50)]
    got = {r.id: r.lineage for r in build_lineage(kept_edges(_edges(spark, pairs))).collect()}
    assert got["g7"] == ["hub", "c7"] and got["c150"] == ["hub"] and len(got) == 251


def test_resolution_leaves_no_catalog_tables(spark):
    before = {t.name for t in spark.catalog.listTables()}
    build_lineage(kept_edges(_edges(spark, [("a", R), ("b", "a")]))).collect()
    assert {t.name for t in spark.catalog.listTables()} == before

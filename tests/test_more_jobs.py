"""More edit-log jobs compared with the plain-Python model on the odd
tables."""

import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from arbory.functions.text import WHITE_SPACE
from arbory.operators.analysis import distinct_members
from arbory.plans import hierarchy
from tests import model

R, U = model.ROOT, model.UNDEF


@pytest.fixture(scope="module")
def records(odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "edge_edits.parquet")).to_pylist()
    return {(r["seq"], r["child_id"], r["parent_id"]) for r in rows}


@pytest.fixture(scope="module")
def kept(records):
    return model.kept(records)


@pytest.fixture(scope="module")
def lin(kept):
    return model.lineage(kept)


def test_simple_views(spark, odd_dir, records, kept):
    cur = model.current(kept)
    got = {r.id: r.lineage for r in hierarchy.root_lineage(spark, odd_dir).collect()}
    assert got == {c: [] for c, p in cur.items() if p == R}
    got = {r.id: r.lineage for r in hierarchy.self_parent_lineage(spark, odd_dir).collect()}
    assert got == {c: [U] for c, p in cur.items() if p == c}
    got = sorted(tuple(r) for r in hierarchy.split_self_parents(spark, odd_dir).collect())
    assert got == sorted((s, c, p, c == p) for s, c, p in kept)
    got = sorted(tuple(r) for r in hierarchy.default_parent_to_root(spark, odd_dir).collect())
    assert got == sorted((s, c, R if p is None else p) for s, c, p in records)
    latest = {}
    for s, c, p in sorted(records, key=lambda r: r[0]):
        if c is not None:
            latest[c] = (p, s)
    got = {r.child_id: (r.parent_id, r.seq) for r in hierarchy.latest_parent_per_child(spark, odd_dir).collect()}
    assert got == latest


def test_orphans_rollup_and_closure(spark, odd_dir, kept, lin):
    cur = model.current(kept)
    brk = Counter((v[0][1] if len(v[0]) > 1 else k) for k, v in lin.items() if v[1] == "undefined")
    want = {b: ("missing_parent" if b not in cur else "self_parent" if cur[b] == b else None, n)
            for b, n in brk.items()}
    got = {r.break_id: (r.reason, r.n_nodes) for r in hierarchy.orphan_report(spark, odd_dir).collect()}
    assert got == want
    tops = {k for k, (lv, st) in lin.items() if st == "rooted" and lv == []}
    want = {}
    for t in tops:
        below = [len(lv) for k, (lv, st) in lin.items() if st == "rooted" and lv and lv[0] == t]
        want[t] = (1 + len(below), max(below, default=0))
    got = {r.top_id: (r.n_nodes, r.max_depth) for r in hierarchy.top_level_rollup(spark, odd_dir).collect()}
    assert got == want
    pairs = {(a, d, len(lv) - i) for d, (lv, _) in lin.items() if lv for i, a in enumerate(lv) if a != U}
    got = {tuple(r) for r in hierarchy.ancestor_pairs(spark, odd_dir).collect()}
    assert got == pairs
    node = "dept-01"
    want = {d: (len(lv) - lv.index(node), lv[lv.index(node) + 1:]) for d, (lv, _) in lin.items()
            if lv and node in lv}
    got = {r.id: (r.distance, r.relative_path) for r in hierarchy.subtree_of_node(spark, odd_dir, node).collect()}
    assert got == want


def test_propagation_step_and_transitions(spark, odd_dir, kept, lin):
    cur = model.current(kept)
    want = {c: (p, lin[p][0] + [p]) for c, p in cur.items()
            if p not in (R, c) and lin[p][0] is not None}
    got = {r.id: (r.parent_id, r.lineage) for r in hierarchy.extend_lineage(spark, odd_dir).collect()}
    assert got == want
    sets = model.child_sets(kept)
    want = {p: (lin[p][0], c) for p, c in sets.items() if p in lin and lin[p][0] is not None}
    got = {r.id: (r.lineage, r.children) for r in hierarchy.lineage_transitions(spark, odd_dir).collect()}
    assert got == want
    want = {(p, c, cur[c]) for p, cs in sets.items() for c in cs if cur[c] != p}
    got = {tuple(r) for r in hierarchy.stale_child_set_members(spark, odd_dir).collect()}
    assert got == want


def test_late_and_missing_parents(spark, odd_dir, kept):
    declared = {}
    for s, c, _ in kept:
        declared[c] = min(s, declared.get(c, s))
    named = {}
    for s, c, p in kept:
        if p != R:
            named.setdefault(p, []).append((s, c))
    want = {}
    for p, items in named.items():
        d = declared.get(p)
        early = [(s, c) for s, c in items if d is None or s < d]
        if early:
            want[p] = (min(s for s, _ in items), d, len({c for _, c in early}))
    got = {r.id: (r.first_named_seq, r.declared_seq, r.n_waiting)
           for r in hierarchy.late_parent_arrivals(spark, odd_dir).collect()}
    assert got == want
    want = sorted((s, p, c, a) for s, p, c, a in model.child_events(kept)
                  if p != R and (declared.get(p) is None or declared[p] >= s))
    got = sorted(tuple(r) for r in hierarchy.missing_parent_history(spark, odd_dir).collect())
    assert got == want


def _norm(s):
    return unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower()


def test_confusable_ids(spark, odd_dir, kept):
    groups = {}
    for n in model.nodes(kept):
        groups.setdefault(_norm(n), set()).add(n)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.norm_id: r.ids for r in hierarchy.confusable_ids(spark, odd_dir).collect()}
    assert got == want


def test_distinct_members_without_pairs_of_members_and_ancestors(spark):
    paths = [("a", []), ("b", ["a"]), ("c", ["a", "b"]), ("d", ["a"]), ("g", ["__undef__"]), ("h", ["__undef__", "g"]), ("x", None), ("none", [])]
    bought = [("c", 1), ("c", 1), ("b", 1), ("d", 1), ("d", 2), ("h", 2), ("g", 3), ("x", 3), ("c", None), ("unknown", 4)]
    found = distinct_members(spark.createDataFrame(paths, "id string, lineage array<string>"), spark.createDataFrame(bought, "id string, member long"))
    assert {r["id"]: r["n"] for r in found.collect()} == {"a": 2, "b": 1, "c": 1, "d": 2, "g": 2, "h": 1, "x": 1, "none": 0}
    assert not re.search(r"Aggregate \[member#\d+L?, of#\d+", found._jdf.queryExecution().optimizedPlan().toString())

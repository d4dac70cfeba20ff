"""Jobs over the edit log compared with the plain-Python model on the odd
tables (nulls, copies, reserved and padded ids, cycles, deep chains)."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from arbory.operators import lineage
from arbory.plans import hierarchy
from tests import model


@pytest.fixture(scope="module")
def records(odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "edge_edits.parquet")).to_pylist()
    return {(r["seq"], r["child_id"], r["parent_id"]) for r in rows}


@pytest.fixture(scope="module")
def kept(records):
    return model.kept(records)


@pytest.fixture(scope="module")
def expected_lineage(kept):
    return model.lineage(kept)


def test_build_lineage(spark, odd_dir, expected_lineage):
    got = {r.id: (r.lineage, r.status, r.depth) for r in hierarchy.build_lineage(spark, odd_dir).collect()}
    want = {k: (lin, st, None if lin is None else len(lin)) for k, (lin, st) in expected_lineage.items()}
    assert got == want


def test_cycle_report_law(spark, odd_dir, expected_lineage):
    rows = hierarchy.cycle_report(spark, odd_dir).collect()
    assert {r.id for r in rows} == {k for k, (_, st) in expected_lineage.items() if st == "cycle"}
    by_cycle = {}
    for r in rows:
        if r.on_cycle:
            by_cycle.setdefault(r.cycle_id, []).append(r.id)
    for cid, members in by_cycle.items():
        assert min(members) == cid


def test_edge_rejects(spark, odd_dir, records):
    want = {(s, c, p, model.reject(c, p)) for s, c, p in records if model.reject(c, p)}
    got = {tuple(r) for r in hierarchy.edge_rejects(spark, odd_dir).collect()}
    assert got == want


def test_read_edge_log_counts_distinct_seq(spark, odd_dir, records):
    assert hierarchy.read_edge_log(spark, odd_dir).count() == len({s for s, _, _ in records})


def test_parent_and_child_transitions(spark, odd_dir, kept):
    got = sorted(tuple(r) for r in hierarchy.parent_transitions(spark, odd_dir).collect())
    assert got == sorted(model.parent_transitions(kept))
    got_ev = Counter(tuple(r) for r in hierarchy.child_transitions(spark, odd_dir).collect())
    assert got_ev == Counter(model.child_events(kept))


def test_child_sets(spark, odd_dir, kept):
    got = {r.parent_id: (r.children, r.n_children) for r in hierarchy.child_sets(spark, odd_dir).collect()}
    assert got == {p: (c, len(c)) for p, c in model.child_sets(kept).items()}


def test_child_set_size_history(spark, odd_dir, kept):
    members, sizes, want = {}, Counter(), {}
    for s, p, c, add in sorted(model.child_events(kept), key=lambda e: (e[0], e[3])):
        was = members.get((p, c), False)
        sizes[p] += (1 if add and not was else -1 if (not add and was) else 0)
        members[(p, c)] = add
        want[(s, add)] = (p, c, sizes[p])
    got = {(r.seq, r.is_add): (r.parent_id, r.child_id, r.n_children)
           for r in hierarchy.child_set_size_history(spark, odd_dir).collect()}
    assert got == want


def test_child_set_history(spark, odd_dir, kept):
    parent = max(Counter(p for _, p, _, _ in model.child_events(kept)).items(), key=lambda x: (x[1], x[0]))[0]
    members, want = {}, []
    for s, p, c, add in sorted(model.child_events(kept), key=lambda e: (e[0], e[3])):
        if p != parent:
            continue
        members[c] = add
        want.append((s, c, add, sorted(k for k, m in members.items() if m)))
    got = sorted(tuple(r) for r in hierarchy.child_set_history(spark, odd_dir, parent).collect())
    assert got == sorted(want)


def test_noop_edits_and_move_counts(spark, odd_dir, kept):
    last, noops = {}, []
    for s, c, p in kept:
        if c == p:
            continue
        if last.get(c) == p:
            noops.append((s, c, p))
        last[c] = p
    assert sorted(tuple(r) for r in hierarchy.noop_edits(spark, odd_dir).collect()) == sorted(noops)
    trans = model.parent_transitions(kept)
    recs = Counter(c for _, c, _ in kept)
    moves = {c: (recs[c], sum(1 for t in trans if t[1] == c), sum(1 for t in trans if t[1] == c and t[2]))
             for c in recs}
    got = {r.child_id: (r.n_records, r.n_transitions, r.n_moves)
           for r in hierarchy.move_counts(spark, odd_dir).collect()}
    assert got == moves


def test_reports(spark, odd_dir, kept, expected_lineage):
    cur = model.current(kept)
    kids = Counter(p for c, p in cur.items() if p not in (model.ROOT, c))
    leaves = {n for n in expected_lineage if kids[n] == 0}
    assert {r.id for r in hierarchy.leaf_nodes(spark, odd_dir).collect()} == leaves
    widest = sorted(kids.items(), key=lambda x: (-x[1], x[0]))[:20]
    got = [(r.rank, r.parent_id, r.n_children) for r in hierarchy.widest_parents(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(widest)]
    deep = sorted(((k, len(v[0])) for k, v in expected_lineage.items() if v[0] is not None),
                  key=lambda x: (-x[1], x[0]))[:20]
    got = [(r.rank, r.id, r.depth) for r in hierarchy.deepest_nodes(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, k, d) for i, (k, d) in enumerate(deep)]
    desc = Counter(a for lin, _ in expected_lineage.values() if lin for a in lin if a != model.UNDEF)
    got = {r.id: r.n_descendants for r in hierarchy.subtree_sizes(spark, odd_dir).collect()}
    assert got == {k: desc[k] for k, (lin, _) in expected_lineage.items() if lin is not None}


def test_seeds_and_placeholders(spark, odd_dir, kept):
    cur = model.current(kept)
    seeds = {}
    for n in model.nodes(kept):
        p = cur.get(n)
        seeds[n] = "missing" if p is None else "root" if p == model.ROOT else "self" if p == n else None
    got = {r.id: r.seed for r in hierarchy.lineage_seeds(spark, odd_dir).collect()}
    assert got == {k: v for k, v in seeds.items() if v}
    named = Counter(p for c, p in cur.items())
    got = {r.id: r.n_children for r in hierarchy.missing_parents(spark, odd_dir).collect()}
    assert got == {k: named[k] for k, v in seeds.items() if v == "missing"}

"""Edits that would put a node under itself, against a replay one by one."""

import os
import random

import pyarrow.parquet as pq

from arbory.operators.acyclic import cycle_closing_edits
from arbory.plans import hierarchy
from tests import model

EDITS = "seq long, child_id string, parent_id string"


def replay(kept):
    """The refused edits of a log in the order of seq."""
    parent, refused = {}, set()
    for seq, child, new in kept:
        x = new
        while x != child and parent.get(x) not in (None, x):
            x = parent[x]
        if x == child != new:
            refused.add((seq, child, new))
        else:
            parent[child] = new
    return refused


def test_random_logs(spark):
    """Small separate hierarchies with many moves: verdicts hang on verdicts before them."""
    rng = random.Random(8)
    log = []
    for seq in range(1500):
        tree, n = rng.randrange(30), rng.choice((3, 5, 8))
        child = f"{tree}-{rng.randrange(n)}"
        log.append((seq, child, model.ROOT if rng.random() < 0.15 else f"{tree}-{rng.randrange(n)}"))
    want = replay(log)
    assert len(want) > 100
    assert {tuple(r) for r in cycle_closing_edits(spark.createDataFrame(log, EDITS)).collect()} == want


def test_a_refused_edit_changes_nothing_later(spark):
    root = model.ROOT
    log = [(1, "a", root), (2, "b", "a"), (3, "a", "b"),  # refused
           (4, "c", "b"), (5, "b", "c"),                  # refused: b stays under a
           (6, "c", root), (7, "b", "c"),                 # c has left, so b may follow it
           (8, "d", "d"), (9, "e", "d"), (10, "d", "e")]  # refused
    got = cycle_closing_edits(spark.createDataFrame(log, EDITS))
    assert sorted(r.seq for r in got.collect()) == [3, 5, 10]
    assert cycle_closing_edits(spark.createDataFrame(log[:2], EDITS)).count() == 0
    assert cycle_closing_edits(spark.createDataFrame([], EDITS)).count() == 0


def test_lineage_is_never_cyclic(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "edge_edits.parquet")).to_pylist()
    kept = model.kept({(r["seq"], r["child_id"], r["parent_id"]) for r in rows})
    refused = replay(kept)
    want = model.lineage([r for r in kept if r not in refused])
    got = {r.id: (r.lineage, r.status) for r in hierarchy.lineage_refusing_cycles(spark, odd_dir).collect()}
    assert refused and got == want and "cycle" not in {status for _, status in got.values()}

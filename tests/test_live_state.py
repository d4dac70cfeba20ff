"""Layered state of streaming jobs, and the job that keeps all outputs current."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arbory.sources.edits import kept_edges
from arbory.streaming import maintained, state
from arbory.streaming.lineage import current_lineage, lineage_store, record_stream
from arbory.streaming.maintained import apply_edits
from arbory.streaming.state import KeyedTable, LayeredStore
from arbory.streaming.transitions import follow_hierarchy, live_records, live_store
from arbory.session import materialize
from tests import model
from tests.test_streams import split_files, stage

TABLE = {"t": KeyedTable("k string, v int", "k")}


def put(spark, store, batch_id, rows):
    assert store.begin(batch_id)
    store.put("t", materialize(spark.createDataFrame(rows, "k string, v int"), "rows"))


@pytest.mark.parametrize("small", [0, 100_000])
def test_layers_hold_the_newest_rows(spark, scratch, monkeypatch, small):
    monkeypatch.setattr(state, "SMALL_LAYER", small)
    store, rng, want = LayeredStore(spark, scratch, TABLE), random.Random(1), {}
    assert store.read("t").count() == 0
    for batch_id in range(6):
        new = {f"k{rng.randrange(60)}": batch_id for _ in range(40 if batch_id < 1 else 5)}
        put(spark, store, batch_id, list(new.items()))
        if batch_id == 3:
            # This attempt is lost before it is committed.
            store = LayeredStore(spark, scratch, TABLE)
            assert {r.k: r.v for r in store.read("t").collect()} == want
            put(spark, store, batch_id, list(new.items()))
        want |= new
        store.commit()
        assert {r.k: r.v for r in LayeredStore(spark, scratch, TABLE).read("t").collect()} == want
    assert not store.begin(5) and len(store.layers) < 6
    keys = materialize(spark.createDataFrame([("k1",), ("k7",), ("none",)], "k string"), "keys")
    assert {r.k: r.v for r in store.look_up("t", keys).collect()} == {k: v for k, v in want.items() if k in ("k1", "k7")}


@pytest.mark.parametrize("most_ranges", [0, 200])
def test_random_edits_equal_a_build(spark, scratch, monkeypatch, most_ranges):
    monkeypatch.setattr(maintained, "MOST_RANGES", most_ranges)
    rng, store, log = random.Random(2), lineage_store(spark, scratch), []
    ids = ["a", "b\x1fc", "b", "c", "d\x1e", "e", "f", "g", "h", "i", "j", "k"]
    for batch_id in range(5):
        new = [(100 * batch_id + i, rng.choice(ids), rng.choice([*ids, "__root__", "__root__"])) for i in range(12 if batch_id < 1 else 3)]
        assert store.begin(batch_id)
        before = {r.id: (r.lineage, r.status) for r in current_lineage(store).collect()}
        changes = materialize(apply_edits(store, kept_edges(spark.createDataFrame(new, "seq long, child_id string, parent_id string"))), "changes")
        store.commit()
        log += new
        want = model.lineage(model.kept(log))
        assert {r.id: (r.lineage, r.status) for r in current_lineage(store).collect()} == want
        assert {r.id: (r.lineage, r.status) for r in changes.collect()} == {k: v for k, v in want.items() if before.get(k) != v}


def test_a_small_batch_writes_little(spark, scratch):
    store = lineage_store(spark, scratch)
    store.begin(0)
    tree = spark.range(1, 20_000).select(F.col("id").alias("seq"), F.concat(F.lit("n"), "id").alias("child_id"),
                                         F.when(F.col("id") < 10, "__root__").otherwise(F.concat(F.lit("n"), (F.col("id") / 9).cast("int"))).alias("parent_id"))
    apply_edits(store, tree)
    store.commit()
    large = set(store.layers)
    plan = store.starting_with("paths", ["n1\x1f"])._jdf.queryExecution().toString()
    assert "StringStartsWith(path,n1" in plan
    for batch_id in (1, 2):
        store.begin(batch_id)
        changes = apply_edits(store, spark.createDataFrame([(30_000 + batch_id, "n2000", f"n{batch_id}")], "seq long, child_id string, parent_id string"))
        assert changes.count() == 10
        store.commit()
    assert large < set(store.layers) and sum(n for *_, n in set(store.layers) - large) < 50


def test_all_outputs_stay_current_across_a_restart(spark, small_dir, scratch):
    path = os.path.join(small_dir, "edge_records.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "offset", 2)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    for upto in (1, 2):
        stage(names, src, upto)
        follow_hierarchy(record_stream(spark, src, max_files=1), root)
    edits = set()
    for r in pq.read_table(path).to_pylist():
        try:
            edits.add((r["offset"], r["key"].decode(), r["value"] and r["value"].decode()))
        except (AttributeError, UnicodeDecodeError):
            continue
    kept = model.kept(edits)
    got = {}
    for r in live_records(live_store(spark, root)).collect():
        got.setdefault(r.output, []).append((r.key, r.value))
    last = {child: [old, new] for _, child, old, new in model.parent_transitions(kept)}
    assert sorted(got["child-parent-transition"]) == sorted(last.items())
    events = sorted((parent, [child, "add" if is_add else "remove"]) for _, parent, child, is_add in model.child_events(kept))
    assert sorted(got["parent-child-transition"]) == events
    assert sorted(got["children"]) == sorted(model.child_sets(kept).items())
    assert dict(got["destination"]) == {k: v for k, (v, _) in model.lineage(kept).items()} and len(got["destination"]) == len(model.lineage(kept))

"""Streaming jobs: any batch split, and a stop and restart in between,
end in the batch result."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from arbory.streaming.lineage import current_lineage, run_edit_stream, run_record_stream
from arbory.streaming.tail import run_tail
from arbory.streaming.transitions import current_child_sets, run_transition_stream
from tests import model


def split_files(spark, path, out, order_col, n):
    """Write a table as ``n`` Parquet files of consecutive ``order_col``
    ranges; returns the file names in order."""
    df = spark.read.parquet(path)
    bounds = df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.0)
    names, lo = [], None
    for i, hi in enumerate(bounds + [None]):
        part = df
        if lo is not None:
            part = part.filter(F.col(order_col) > lo)
        if hi is not None:
            part = part.filter(F.col(order_col) <= hi)
        name = os.path.join(out, f"part-{i:03d}")
        part.coalesce(1).write.parquet(name)
        names.append(name)
        lo = hi
    return names


def stage(names, folder, upto):
    """Expose the first ``upto`` split folders' files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names[:upto]):
        for f in os.listdir(name):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i:03d}-{f}")):
                os.link(os.path.join(name, f), os.path.join(folder, f"{i:03d}-{f}"))


def test_stream_lineage_equals_batch_across_restart(spark, small_dir, scratch):
    path = os.path.join(small_dir, "edge_edits.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "seq", 5)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    stage(names, src, 2)
    run_edit_stream(spark, src, root, max_files=1)
    stage(names, src, 5)
    store = run_edit_stream(spark, src, root, max_files=1)
    assert store.batch_id == 4
    rows = pq.read_table(path).to_pylist()
    want = model.lineage(model.kept({(r["seq"], r["child_id"], r["parent_id"]) for r in rows}))
    got = {r.id: (r.lineage, r.status) for r in current_lineage(store).collect()}
    assert got == want
    changes = store.read_log("changes").collect()
    last = {}
    for r in sorted(changes, key=lambda r: r.batch_id):
        last[r.id] = (r.lineage, r.status)
    assert last == want


def test_stream_lineage_replay_is_harmless(spark, small_dir, scratch):
    # The same files arriving again under new names are redeliveries.
    path = os.path.join(small_dir, "edge_edits.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "seq", 2)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    stage(names, src, 2)
    run_edit_stream(spark, src, root, max_files=1)
    again = os.path.join(src, "again")
    os.makedirs(again)
    for f in os.listdir(names[0]):
        if f.endswith(".parquet"):
            os.link(os.path.join(names[0], f), os.path.join(src, f"zz-{f}"))
    store = run_edit_stream(spark, src, root, max_files=1)
    rows = pq.read_table(path).to_pylist()
    want = model.lineage(model.kept({(r["seq"], r["child_id"], r["parent_id"]) for r in rows}))
    assert {r.id: (r.lineage, r.status) for r in current_lineage(store).collect()} == want
    assert store.read_log("changes", after=store.batch_id - 1).count() == 0


def test_stream_transitions_and_child_sets(spark, small_dir, scratch):
    path = os.path.join(small_dir, "edge_edits.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "seq", 4)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    stage(names, src, 1)
    run_transition_stream(spark, src, root, max_files=1)
    stage(names, src, 4)
    store = run_transition_stream(spark, src, root, max_files=1)
    rows = pq.read_table(path).to_pylist()
    kept = model.kept({(r["seq"], r["child_id"], r["parent_id"]) for r in rows})
    got = sorted(tuple(r) for r in store.read_log("transitions").drop("batch_id").collect())
    assert got == sorted(model.parent_transitions(kept))
    got = {r.parent_id: r.children for r in current_child_sets(store).collect()}
    assert got == model.child_sets(kept)


def test_stream_records(spark, small_dir, scratch):
    path = os.path.join(small_dir, "edge_records.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "offset", 3)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    stage(names, src, 3)
    store = run_record_stream(spark, src, root, max_files=1)
    rows = pq.read_table(path).to_pylist()
    edits = set()
    for r in rows:
        try:
            key = r["key"].decode("utf-8") if r["key"] is not None else None
            val = r["value"].decode("utf-8") if r["value"] is not None else None
        except UnicodeDecodeError:
            continue
        if key is not None:
            edits.add((r["offset"], key, val))
    want = model.lineage(model.kept(edits))
    assert {r.id: (r.lineage, r.status) for r in current_lineage(store).collect()} == want


def test_tail_delivers_every_record_once(spark, small_dir, scratch):
    path = os.path.join(small_dir, "lineage_log.parquet")
    names = split_files(spark, path, os.path.join(scratch, "split"), "seq", 3)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    stage(names, src, 1)
    run_tail(spark, src, root, max_files=1)
    stage(names, src, 3)
    out = run_tail(spark, src, root, max_files=1)
    rows = pq.read_table(path).to_pylist()
    assert sorted((r.seq, r.id, r.lineage) for r in out.collect()) == sorted(
        (r["seq"], r["id"], r["lineage"]) for r in rows)

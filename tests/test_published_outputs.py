"""Outputs that other jobs read, reports with amounts, and repairs."""

import json
import os

import pytest

from arbory.operators.analysis import value_rollup
from arbory.operators.repair import repair_lineage
from arbory.plans import hierarchy, ingest, streams
from arbory.sources.named import publish_named, read_named


def test_names_stand_for_the_last_table(spark):
    publish_named(spark.range(3), "Some-name")
    publish_named(spark.range(5), "some-name")
    assert publish_named(spark.range(7), "Some-name").count() == 7
    assert read_named(spark, "Some-name").count() == 7
    assert read_named(spark, "some-name").count() == 5
    publish_named(spark.range(0), "Some-name")
    assert read_named(spark, "Some-name").count() == 0
    with pytest.raises(KeyError):
        read_named(spark, "SOME-NAME")


def test_publish_hierarchy_tables(spark, odd_dir):
    names = ("moves", "events", "sets", "paths")
    got = {r.output: r.n_rows for r in hierarchy.publish_hierarchy_tables(spark, odd_dir, names).collect()}
    jobs = (hierarchy.parent_transitions, hierarchy.child_transitions, hierarchy.child_sets, hierarchy.build_lineage)
    assert list(got) == list(names)
    for name, job in zip(names, jobs):
        want = job(spark, odd_dir)
        assert got[name] == want.count()
        assert read_named(spark, name).select(*want.columns).exceptAll(want).isEmpty()


def test_published_records_decode_to_the_batch_lineage(spark, odd_dir, scratch):
    job = os.path.join(scratch, "job")
    for _ in range(2):  # The second run resumes and finds nothing new.
        rows = streams.publish_lineage_records(spark, odd_dir, job).collect()
        got = {bytes(r.key).decode(): None if r.value is None else json.loads(bytes(r.value)) for r in rows}
        assert len(got) == len(rows)
        assert got == {r.id: r.lineage for r in ingest.lineage_from_records(spark, odd_dir).collect()}


def test_value_rollup(spark):
    lineage = spark.createDataFrame([("a", []), ("b", ["a"]), ("c", ["a", "b"]), ("d", []), ("x", None),
                                     ("u", ["__undef__"])], "id string, lineage array<string>")
    amounts = spark.createDataFrame([("c", 1.0), ("c", None), ("b", 4.0), ("x", 8.0), ("u", 16.0), ("new", 32.0),
                                     (None, 64.0)], "id string, value double")
    got = {r.id: (r.n, r.value) for r in value_rollup(lineage, amounts).collect()}
    assert got == {"a": (3, 5.0), "b": (3, 5.0), "c": (2, 1.0), "d": (0, 0.0), "x": (0, 0.0), "u": (1, 16.0),
                   "new": (1, 32.0)}
    none = value_rollup(lineage.limit(0), amounts.limit(0))
    assert none.count() == 0


def test_repair_keeps_ids_that_equal_sentinels(spark):
    stored = spark.createDataFrame(
        [("a", []), ("b", ["old", "a"]), ("c", ["b"]), ("r", ["__root__"]), ("s", ["a", "s"]), ("n", [None]),
         ("u", ["a", "__undef__"]), ("g", ["a", "ghost"]), ("p", ["q"]), ("q", ["p"]), ("below", ["a", "q"]),
         ("__undef__", ["a"])], "id string, lineage array<string>")
    got = {r.id: (r.new_lineage, r.status) for r in repair_lineage(stored).collect()}
    unknown = (["__undef__"], "undefined")
    assert got == {"a": ([], "rooted"), "b": (["a"], "rooted"), "c": (["a", "b"], "rooted"),
                   "r": (["__undef__", "__root__"], "undefined"), "s": unknown, "n": unknown, "u": unknown,
                   "g": (["__undef__", "ghost"], "undefined"), "p": (None, "cycle"), "q": (None, "cycle"),
                   "below": (None, "cycle"), "__undef__": (["a"], "rooted")}

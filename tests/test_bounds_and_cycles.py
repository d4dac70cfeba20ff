"""Exact default bounds, long cycles, and tables stored as folders."""

import math
import os

import pytest
from pyspark.sql import functions as F
from arbory.operators.lineage import resolve_lineage
from arbory.plans import hierarchy, streams
from arbory.sources.lines import ingest_edge_lines, rejected_edge_lines


def test_members_of_a_long_cycle_and_what_hangs_below(spark):
    n = 150
    rows = [(f"c{i:03d}", f"c{(i + 1) % n:03d}") for i in range(n)] + [("x", "c007"), ("y", "x"), ("two", "one"), ("one", "two")]
    got = {r["id"]: (r["status"], r["cycle_id"], r["on_cycle"]) for r in resolve_lineage(spark.createDataFrame(rows, "id string, parent_id string")).collect()}
    assert got.pop("x") == got.pop("y") == ("cycle", "c000", False)
    assert got.pop("one") == got.pop("two") == ("cycle", "one", True)
    assert set(got.values()) == {("cycle", "c000", True)} and len(got) == n


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_other_line_ends_belong_to_tokens(spark, end):
    lines = spark.createDataFrame([(1, f"a b {end}", None), (2, f"a b{end}", None)], "line_no long, line string, entered_at timestamp")
    assert [(r["line_no"], r["reason"]) for r in rejected_edge_lines(lines).collect()] == [(1, "odd_tokens")]
    assert [r["parent_id"] for r in ingest_edge_lines(lines).collect()] == [f"b{end}"]


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables with each one stored as a folder of several files."""
    out = tmp_path_factory.mktemp("folders")
    for name in ("edge_edits", "lineage_log"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_and_single_files(spark, small_dir, folder_tables):
    want = _rows(hierarchy.build_lineage(spark, small_dir).select("id", "lineage", "depth", "status"))
    assert _rows(streams.stream_lineage(spark, folder_tables)) == _rows(streams.stream_lineage(spark, small_dir)) == want
    sets = _rows(hierarchy.child_sets(spark, small_dir).select("parent_id", F.sort_array("children"), "n_children"))
    assert _rows(streams.stream_child_sets(spark, folder_tables).select("parent_id", F.sort_array("children"), "n_children")) == sets
    log = spark.read.parquet(os.path.join(small_dir, "lineage_log.parquet")).select("seq", "id", "lineage")
    assert _rows(streams.tail_lineage(spark, folder_tables)) == _rows(log)


def test_a_stream_resumes_in_its_job_folder(spark, folder_tables, scratch):
    job = os.path.join(scratch, "job")
    first = streams.tail_lineage(spark, folder_tables, job).count()
    assert streams.tail_lineage(spark, folder_tables, job).count() == first

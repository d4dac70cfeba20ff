"""Streaming jobs over the input tables: each streams one table, drains the
stream with an available-now trigger and returns the maintained table.

A table is one Parquet file or a folder of them. ``job_dir`` holds a job's
progress and state: called again with the same folder, a job goes on where it
stopped. Without one, a job starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbory.operators.changelog import latest_by_key
from arbory.plans.common import table_path
from arbory.session import is_folder, scratch_path
from arbory.streaming.lineage import current_lineage, follow_records, record_stream, run_edit_stream, run_record_stream
from arbory.streaming.tail import run_tail
from arbory.streaming.transitions import OUTPUT_NAMES, current_child_sets, follow_hierarchy, live_records, run_transition_stream


def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """What to stream for a table: its folder, or the folder its file lies in
    and the file's name."""
    path = table_path(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def stream_lineage(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep the lineage table current from the edit log read as a stream."""
    source, name = _source(spark, tables_dir, "edge_edits")
    store = run_edit_stream(spark, source, job_dir or scratch_path(spark, "stream_lineage"), name)
    return current_lineage(store)


def stream_lineage_from_records(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep lineage current from the raw topic read as a stream."""
    source, name = _source(spark, tables_dir, "edge_records")
    store = run_record_stream(spark, source, job_dir or scratch_path(spark, "stream_lineage_from_records"), name)
    return current_lineage(store)


def publish_lineage_records(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                            destination: str = "destination") -> DataFrame:
    """Publish every changed lineage as a queue record while raw edit records
    stream in; returns each node's last published record: ``key, value``.

    The records are appended to the table ``destination`` in the job's state.
    """
    source, name = _source(spark, tables_dir, "edge_records")
    store = follow_records(record_stream(spark, source, name), job_dir or scratch_path(spark, "publish_lineage_records"),
                           destination)
    return latest_by_key(store.read_log(destination), ["key"], ["batch_id"], ["value"]).select("key", "value")


def stream_parent_transitions(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Real moves emitted as edits stream in."""
    source, name = _source(spark, tables_dir, "edge_edits")
    store = run_transition_stream(spark, source, job_dir or scratch_path(spark, "stream_parent_transitions"), name)
    return store.read_log("transitions").drop("batch_id")


def stream_child_sets(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every parent's child set kept current as edits stream in."""
    source, name = _source(spark, tables_dir, "edge_edits")
    store = run_transition_stream(spark, source, job_dir or scratch_path(spark, "stream_child_sets"), name)
    return current_child_sets(store)


def run_live_hierarchy(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                       names: tuple[str, str, str, str] = OUTPUT_NAMES) -> DataFrame:
    """Raw edit records in; transitions, child events, child sets and lineages out, all kept current by one job.
    Returns what a reader finds under the four ``names``: ``output, key, value``."""
    source, name = _source(spark, tables_dir, "edge_records")
    store = follow_hierarchy(record_stream(spark, source, name), job_dir or scratch_path(spark, "run_live_hierarchy"), names)
    return live_records(store, names)


def tail_lineage(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every record of the lineage changelog delivered once."""
    source, name = _source(spark, tables_dir, "lineage_log")
    return run_tail(spark, source, job_dir or scratch_path(spark, "tail_lineage"), name)

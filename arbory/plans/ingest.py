"""Jobs that turn typed lines and raw queue records into edits and
lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.operators.lineage import build_lineage
from arbory.plans.common import table_path, write_table
from arbory.session import scratch_path
from arbory.sources import lines as line_source
from arbory.sources import records as record_source
from arbory.sources.edits import edge_rejects, kept_edges


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_source.read_edge_lines(spark, table_path(tables_dir, "edge_lines"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_source.read_edge_records(spark, table_path(tables_dir, "edge_records"))


def ingest_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines to ordered edges; refused lines go to a rejects table."""
    lines = _lines(spark, tables_dir)
    out = scratch_path(spark, "ingest_edge_lines")
    write_table(line_source.rejected_edge_lines(lines), f"{out}/rejects")
    return write_table(line_source.ingest_edge_lines(lines), f"{out}/edges")


def rejected_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that give no edges, with the reason; written as a table."""
    rej = line_source.rejected_edge_lines(_lines(spark, tables_dir))
    return write_table(rej, scratch_path(spark, "rejected_edge_lines"))


def lineage_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole text job: typed lines to the lineage of every node they
    mention. Writes refused lines, rejected pairs and the lineage table."""
    lines = _lines(spark, tables_dir)
    out = scratch_path(spark, "lineage_from_lines")
    write_table(line_source.rejected_edge_lines(lines), f"{out}/rejected_lines")
    pairs = write_table(line_source.ingest_edge_lines(lines), f"{out}/edges")
    edges = line_source.lines_as_edges(pairs)
    write_table(edge_rejects(edges).select(F.col("seq.line_no").alias("line_no"),
                                           F.col("seq.pair_no").alias("pair_no"),
                                           "child_id", "parent_id", "reason"), f"{out}/rejected_pairs")
    lineage = build_lineage(kept_edges(edges)).select("id", "lineage", "depth", "status")
    return write_table(lineage, f"{out}/lineage")


def edge_records_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that cannot become edits, with the reason; written as
    the quarantine table."""
    q = record_source.quarantine(_records(spark, tables_dir))
    return write_table(q, scratch_path(spark, "edge_records_quarantine"))


def ingest_edge_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records to edits: copies dropped, unreadable records
    quarantined."""
    recs = _records(spark, tables_dir)
    out = scratch_path(spark, "ingest_edge_records")
    write_table(record_source.quarantine(recs), f"{out}/quarantine")
    return write_table(record_source.decode_records(recs), f"{out}/edits")


def latest_parent_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted view of the source topic, written as a table."""
    edits = record_source.decode_records(_records(spark, tables_dir))
    return write_table(record_source.latest_parent_per_key(edits), scratch_path(spark, "latest_parent_per_key"))


def lineage_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole queue job: raw topic records to the lineage of every node.
    Writes the quarantine and the lineage table."""
    recs = _records(spark, tables_dir)
    out = scratch_path(spark, "lineage_from_records")
    write_table(record_source.quarantine(recs), f"{out}/quarantine")
    edges = record_source.records_as_edges(record_source.decode_records(recs))
    lineage = build_lineage(kept_edges(edges)).select("id", "lineage", "depth", "status")
    return write_table(lineage, f"{out}/lineage")

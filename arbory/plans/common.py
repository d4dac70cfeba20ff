"""Shared plumbing of the jobs: table paths, written outputs and a lazily
resolved view of one edit log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.operators.lineage import node_table, resolve_lineage
from arbory.session import materialize, scratch_path
from arbory.sources.edits import kept_edges, read_edge_log, read_edge_log_raw


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing the folder) and return the
    written table; reading back also cuts the plan lineage."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


class EditLog:
    """One edit log and what is derived from it, computed on first use.

    ``bound`` limits the log to records with ``seq <= bound``. With
    ``null_parent='ignore'``, records without a parent are left out; by default
    ('root') they make their child top-level.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, bound: int | None = None, null_parent: str = "root"):
        if null_parent not in ("root", "ignore"):
            raise ValueError(f"null_parent is 'root' or 'ignore', not {null_parent!r}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.bound = bound
        self.null_parent = null_parent

    def _selected(self, recs: DataFrame) -> DataFrame:
        if self.bound is not None:
            recs = recs.filter(F.col("seq") <= F.lit(self.bound))
        return recs.filter(F.col("parent_id").isNotNull()) if self.null_parent == "ignore" else recs

    @cached_property
    def records(self) -> DataFrame:
        """Distinct records, unvalidated."""
        return self._selected(read_edge_log(self.spark, table_path(self.tables_dir, "edge_edits")))

    @cached_property
    def kept(self) -> DataFrame:
        """Kept records: ``seq, child_id, parent_id`` (null parent = root)."""
        return kept_edges(self.records)

    @cached_property
    def kept_copies(self) -> DataFrame:
        """Kept records with their copies, for what copies cannot change: one shuffle less."""
        return kept_edges(self._selected(read_edge_log_raw(self.spark, table_path(self.tables_dir, "edge_edits"))))

    @cached_property
    def nodes(self) -> DataFrame:
        """Node table ``id, parent_id, seq``, written once. Built from the
        validated log without de-duplication: copies cannot change a
        per-child maximum, so one shuffle is saved."""
        return materialize(node_table(self.kept_copies), "nodes")

    @cached_property
    def resolved(self) -> DataFrame:
        """``id, lineage, depth, status, cycle_id, on_cycle``."""
        return resolve_lineage(self.nodes)

    @property
    def lineage(self) -> DataFrame:
        """``id, lineage, depth, status``."""
        return self.resolved.select("id", "lineage", "depth", "status")

    def output(self, name: str) -> str:
        """A fresh output folder for this job."""
        return scratch_path(self.spark, name)

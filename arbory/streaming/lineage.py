"""Streaming lineage maintenance.

Edits are read as a stream, and every micro-batch is applied to a stored hierarchy
(:mod:`arbory.streaming.maintained`) at the cost of what it changes. Each batch also publishes its changed rows and
its rejected records. A record at or below its child's stored seq moves nothing, though
the parent it names still becomes a node, so the drained result equals the
batch build whatever the batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.operators.incremental import LINEAGE_COLS
from arbory.schemas import EDGE_EDITS, EDGE_RECORDS
from arbory.sources import records as record_source
from arbory.sources.edits import edge_rejects, kept_edges
from arbory.streaming.maintained import NODES, PATHS, apply_edits
from arbory.streaming.state import LayeredStore


def lineage_records(lineage: DataFrame) -> DataFrame:
    """Lineages as queue records ``key, value``: the id in UTF-8, and its
    lineage as a JSON array, null for a node on or below a cycle."""
    return lineage.select(F.col("id").cast("binary").alias("key"), F.to_json("lineage").cast("binary").alias("value"))


def lineage_store(spark: SparkSession, root: str) -> LayeredStore:
    """The state of a lineage stream."""
    return LayeredStore(spark, f"{root}/state", {"nodes": NODES, "paths": PATHS})


def current_lineage(store: LayeredStore) -> DataFrame:
    """The lineage table of the newest committed batch."""
    return store.read("nodes").select(*LINEAGE_COLS)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None) -> None:
    """Run until the stream is drained, or until stopped where ``trigger``
    says so, as in ``{"processingTime": "10 seconds"}``."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()


def file_stream(spark: SparkSession, schema, source: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``source`` as a stream;
    ``glob`` limits which file names are read."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def edit_stream(spark: SparkSession, source: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """The edit log read as a stream of Parquet files."""
    return file_stream(spark, EDGE_EDITS, source, glob, max_files)


def run_edit_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                    max_files: int | None = None) -> LayeredStore:
    """Drain the edit files at ``source`` into the store at ``root``."""
    return follow_edits(edit_stream(spark, source, glob, max_files), root)


def follow_edits(edits: DataFrame, root: str, trigger: dict | None = None) -> LayeredStore:
    """Keep the lineage store at ``root`` current from any stream of edits
    (``seq, child_id, parent_id``).

    Progress lives in ``root/checkpoint``; calling again resumes after the
    last committed batch. ``trigger`` is that of ``DataStreamWriter``; by
    default the call ends once the stream is drained.
    """
    store = lineage_store(edits.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not store.begin(batch_id):
            return
        records = batch.dropDuplicates(["seq"])
        store.log("rejects", edge_rejects(records))
        store.log("changes", apply_edits(store, kept_edges(records)))
        store.commit()

    run_batches(edits, handle, f"{root}/checkpoint", trigger)
    return store.refresh()


def record_stream(spark: SparkSession, source: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Raw queue records read as a stream of Parquet files."""
    return file_stream(spark, EDGE_RECORDS, source, glob, max_files)


def edits_of_records(store: LayeredStore, batch: DataFrame) -> DataFrame:
    """Kept edits of a batch of raw queue records, in order of their offsets; unreadable records go to the log ``quarantine``."""
    fresh = batch.dropDuplicates(["topic", "partition", "offset"])
    store.log("quarantine", record_source.quarantine(fresh))
    return kept_edges(record_source.records_as_edges(record_source.decode_records(fresh)))


def run_record_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                      max_files: int | None = None) -> LayeredStore:
    """Drain the record files at ``source`` into the store at ``root``."""
    return follow_records(record_stream(spark, source, glob, max_files), root)


def follow_records(records: DataFrame, root: str, publish_to: str | None = None,
                   trigger: dict | None = None) -> LayeredStore:
    """Like :func:`follow_edits` for any stream of raw queue records, such as
    one read from a message queue: unreadable records are quarantined per
    batch, the rest applied by offset. Each batch's changed nodes are appended
    to the store's log ``publish_to`` as queue records."""
    store = lineage_store(records.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not store.begin(batch_id):
            return
        changes = store.log("changes", apply_edits(store, edits_of_records(store, batch)))
        if publish_to:
            store.log(publish_to, lineage_records(changes))
        store.commit()

    run_batches(records, handle, f"{root}/checkpoint", trigger)
    return store.refresh()

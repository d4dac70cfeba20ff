"""Follow a published lineage changelog as a stream.

The file sink commits each micro-batch atomically with the read position in
the checkpoint, so after a stop and restart every record is delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbory.schemas import LINEAGE_LOG
from arbory.streaming.lineage import file_stream


def run_tail(spark: SparkSession, source: str, root: str, glob: str | None = None,
             max_files: int | None = None) -> DataFrame:
    """Copy every record of the changelog files in ``source`` into the
    table at ``root/out`` (``seq, id, lineage``) and return that table."""
    q = (file_stream(spark, LINEAGE_LOG, source, glob, max_files).select("seq", "id", "lineage")
         .writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")

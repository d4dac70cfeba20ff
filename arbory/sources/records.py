"""Raw message-queue records: ``key, value, topic, partition, offset, ...``.

A record's key is the UTF-8 child id and its value the UTF-8 parent id (null
is a tombstone). (topic, partition, offset) names a record; redelivered
copies are identical. All records of one key share a partition, so offsets
order a child's edits; offsets are not compared across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.operators.changelog import latest_by_key
from arbory.schemas import EDGE_RECORDS


def read_edge_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw records with their fixed schema, one row per record name."""
    return spark.read.schema(EDGE_RECORDS).parquet(path).dropDuplicates(["topic", "partition", "offset"])


def _valid_utf8(b: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, no
    surrogates)."""
    return F.call_function("is_valid_utf8", b.cast("string"))


def quarantine_reason(key: Column, value: Column) -> Column:
    """'null_key', 'bad_key' or 'bad_value' (not valid UTF-8), or null for a
    readable record; a null value is a valid tombstone."""
    return (F.when(key.isNull(), F.lit("null_key"))
            .when(~_valid_utf8(key), F.lit("bad_key"))
            .when(value.isNotNull() & ~_valid_utf8(value), F.lit("bad_value")))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot become edits: ``partition, offset, key, value,
    reason`` with the bytes unchanged."""
    return (records.withColumn("reason", quarantine_reason(F.col("key"), F.col("value")))
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "reason"))


def decode_records(records: DataFrame) -> DataFrame:
    """Readable records as edits: ``partition, offset, child_id,
    parent_id``; nothing is trimmed, a tombstone gives a null parent."""
    return (records.filter(quarantine_reason(F.col("key"), F.col("value")).isNull())
            .select("partition", "offset", F.col("key").cast("string").alias("child_id"),
                    F.col("value").cast("string").alias("parent_id")))


def latest_parent_per_key(edits: DataFrame) -> DataFrame:
    """The compacted topic: per child the highest-offset edit,
    ``child_id, parent_id, partition, offset``."""
    return latest_by_key(edits, ["child_id"], ["offset"], ["parent_id", "partition"]).select(
        "child_id", "parent_id", "partition", "offset")


def records_as_edges(edits: DataFrame) -> DataFrame:
    """Decoded edits in edge-log shape, ``seq`` being the offset (which
    orders the edits of one child)."""
    return edits.select(F.col("offset").alias("seq"), "child_id", "parent_id")

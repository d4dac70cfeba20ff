"""Append-only changelogs written and read by the jobs.

Child events are an append-only log keyed by parent: reading it never
collapses records per key. Keyed changelogs can also be written in the
shape of message-queue records, a UTF-8 key and a JSON value, for any
key/value sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHILD_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("child_id", T.StringType()),
    T.StructField("is_add", T.BooleanType()),
])


def read_child_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Scan a child-event log as an append-only table (every record)."""
    return spark.read.schema(CHILD_EVENTS).parquet(path)


def stream_child_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Follow a folder of child-event files as a stream."""
    return spark.readStream.schema(CHILD_EVENTS).parquet(path)


def as_key_value(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rows as ``key, value`` binary columns: the UTF-8 key and the other
    columns as a JSON object, or a null value (a tombstone) when every
    value column is null."""
    vals = list(values)
    all_null = None
    for v in vals:
        e = F.col(v).isNull()
        all_null = e if all_null is None else all_null & e
    value = F.when(~all_null, F.to_json(F.struct(*vals)))
    return df.select(F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value"))


def write_changelog(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one batch of a changelog to its own ``batch_id`` folder,
    replacing an earlier attempt of the same batch; returns the folder."""
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return folder

"""Tables published under a name, for other jobs and later sessions.

Each publication is a Parquet folder of its own. A small register, to which
every publication adds one row, says which folder a name stands for now, so
readers see the whole old table or the whole new one. Older folders stay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.session import checkpoint_root, scratch_path

_REGISTER = "name string, path string, published_ns bigint"


def _register_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/arbory/register"


def publish_named(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name``, in place of what the name stood for, and
    return the written table. Case and punctuation of names count."""
    spark = df.sparkSession
    path = scratch_path(spark, "named")
    df.write.parquet(path)
    (spark.createDataFrame([(name, path, time.time_ns())], _REGISTER).coalesce(1)
     .write.mode("append").parquet(_register_path(spark)))
    return spark.read.parquet(path)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The table last published under ``name``."""
    row = (spark.read.schema(_REGISTER).parquet(_register_path(spark)).filter(F.col("name") == F.lit(name))
           .agg(F.max(F.struct("published_ns", "path")).alias("last")).first())
    if row["last"] is None:
        raise KeyError(f"nothing is published under {name!r}")
    return spark.read.parquet(row["last"]["path"])

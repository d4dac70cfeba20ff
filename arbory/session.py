"""Session settings and the shared working folder.

Iterative jobs cut their plan lineage by writing intermediate tables under the
folder the cluster names in ``spark.checkpoint.dir``; it must be a shared file
system on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings arbory relies on: adaptive execution re-plans joins at run time and
# splits skewed shuffle partitions; UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def builder(master: str | None = None, app_name: str = "arbory") -> SparkSession.Builder:
    """A session builder with arbory's recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the one named by ``spark.checkpoint.dir``. Where that is unset, as on
    a single machine, it is a folder beside the session's tables, under
    ``spark.sql.warehouse.dir``.
    """
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/arbory/{name}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the checkpoint root and return
    the table read back.

    This cuts the plan lineage like ``checkpoint()``, but computes the plan
    only once and gives the optimizer real file sizes for join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

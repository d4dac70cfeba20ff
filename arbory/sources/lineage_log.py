"""A published lineage changelog: ``seq, id, lineage, published_at``.

The same id appears many times; a null lineage is a tombstone. Reading it
as a table means the highest-seq record per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbory.constants import UNDEFINED
from arbory.functions.columns import format_lineage_line
from arbory.operators.changelog import latest_by_key
from arbory.schemas import LINEAGE_LOG
from arbory.session import materialize


def read_lineage_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a lineage changelog with its fixed schema."""
    return spark.read.schema(LINEAGE_LOG).parquet(path)


def lineage_latest(log: DataFrame, bound: int | None = None) -> DataFrame:
    """The highest-seq record per id, up to ``seq <= bound`` when given:
    ``id, lineage, seq``; tombstones kept as a null lineage."""
    if bound is not None:
        log = log.filter(F.col("seq") <= F.lit(bound))
    return latest_by_key(log, ["id"], ["seq"], ["lineage"]).select("id", "lineage", "seq")


def live_lineage(log: DataFrame) -> DataFrame:
    """Latest records that are not tombstones: ``id, lineage, seq``."""
    return lineage_latest(log).filter(F.col("lineage").isNotNull())


def lineage_history(log: DataFrame) -> DataFrame:
    """Every record rendered as a console line, in publication order:
    ``seq, line``."""
    return log.select("seq", format_lineage_line("id", "lineage").alias("line")).orderBy("seq")


def format_lineage(log: DataFrame) -> DataFrame:
    """Each id's latest record rendered as a console line: ``id, line``."""
    return lineage_latest(log).select("id", format_lineage_line("id", "lineage").alias("line"))


def cycle_guard(log: DataFrame) -> DataFrame:
    """Latest lineages that contain their own id; such ids pass nothing to
    their children. ``id, lineage, seq, reason``."""
    return (live_lineage(log).filter(F.array_contains("lineage", F.col("id")))
            .withColumn("reason", F.lit("lineage contains its own id")))


def stored_parent(lineage_col: str = "lineage"):
    """The parent an id's stored lineage implies: its last element, unless
    the lineage is empty or that element is the unknown sentinel."""
    last = F.element_at(F.col(lineage_col), -1)
    return F.when((F.size(lineage_col) > 0) & (last != F.lit(UNDEFINED)), last)


def consistency_audit(log: DataFrame) -> DataFrame:
    """Ids whose stored lineage disagrees with their stored parent's
    lineage followed by the parent:
    ``id, lineage, parent_id, parent_lineage``."""
    # Written first, so that Spark shuffles both sides of the join and can split a parent of very many ids.
    live = materialize(live_lineage(log), "live-lineage")
    kids = live.select("id", "lineage", stored_parent().alias("parent_id")).filter(F.col("parent_id").isNotNull())
    parents = live.select(F.col("id").alias("p_id"), F.col("lineage").alias("parent_lineage"))
    return (kids.join(parents, F.col("parent_id") == F.col("p_id"), "inner")
            .filter(~F.col("lineage").eqNullSafe(F.array_append("parent_lineage", F.col("parent_id"))))
            .select("id", "lineage", "parent_id", "parent_lineage"))


def child_sets_from_log(log: DataFrame) -> DataFrame:
    """Each stored parent's direct children rebuilt from the lineage table
    alone: ``parent_id, children, n_children``."""
    kids = live_lineage(log).select("id", stored_parent().alias("parent_id")).filter(F.col("parent_id").isNotNull())
    return (kids.groupBy("parent_id").agg(F.sort_array(F.collect_set("id")).alias("children"))
            .select("parent_id", "children", F.size("children").cast("bigint").alias("n_children")))


def redundant_publications(log: DataFrame) -> DataFrame:
    """Per id: records, records repeating the previous value (null-safe)
    and distinct values (null counted as one):
    ``id, n_records, n_redundant, n_distinct_values``."""
    w = Window.partitionBy("id").orderBy("seq")
    prev = F.lag("lineage").over(w)
    first = F.row_number().over(w) == 1
    flagged = log.select("id", "lineage",
                         (~first & F.col("lineage").eqNullSafe(prev)).alias("redundant"))
    return (flagged.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("redundant").cast("long")).alias("n_redundant"),
                 (F.count_distinct("lineage")
                  + F.max(F.col("lineage").isNull().cast("long"))).alias("n_distinct_values"))
            .select("id", F.col("n_records").cast("bigint"), F.col("n_redundant").cast("bigint"),
                    F.col("n_distinct_values").cast("bigint")))

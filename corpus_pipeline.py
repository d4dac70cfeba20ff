"""Prepares a training corpus: from a table of raw documents to files of token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes it as
Parquet to the shared folder and hands what it reads back to the next stage. All stages but
the last return the columns of the documents table. Rows without an id are treated like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.llm import decontamination, language_id, mixing, simhash, token_files
from arbory.plans.common import table_path
from arbory.session import materialize, scratch_path

# The stages join documents to lists of keys that grow with them, so both sides are always shuffled.

#: Texts of known languages score 0.38 or more; a lower score means none of them fits.
LEAST_LANGUAGE_SCORE = 0.2


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of the whole row: never null, and the same only for equal rows."""
    return docs.withColumn("row_key", F.xxhash64(*[x for c in docs.columns for x in (F.col(c), F.col(c).isNull())]))


def by_key(rows: DataFrame) -> DataFrame:
    """Keyed rows as the operators take them, with the key for an id."""
    return rows.drop("doc_id").withColumnRenamed("row_key", "doc_id")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in one of the labelled languages; those without a letter or like none of them go."""
    rows = keyed(docs)
    found = language_id.predict_language(by_key(rows), language_id.train_profiles(docs))
    known = found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return rows.join(known.select(F.col("doc_id").alias("row_key")).hint("merge"), "row_key", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    rows = keyed(docs)
    groups = simhash.simhash_groups(by_key(rows), shingle_words=3, max_bits=2).withColumnRenamed("doc_id", "row_key")
    ids = rows.select("row_key", "doc_id").distinct()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = groups.join(ids.hint("merge"), "row_key").groupBy("component_id").agg(best.alias("best")).select("best.row_key")
    return (rows.dropDuplicates(["row_key"]).join(materialize(kept, "kept").hint("merge"), "row_key", "left_semi")
            .select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a test item."""
    rows = keyed(docs)
    found = decontamination.contaminated(by_key(rows), spark.read.parquet(table_path(tables_dir, "benchmark")))
    leaks = materialize(found.select(F.col("doc_id").alias("row_key")).distinct(), "leaks")
    return rows.join(leaks.hint("merge"), "row_key", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; equal rows come out as often as all of them are taken."""
    rows = keyed(docs)
    taken = mixing.mix_sources(materialize(mixing.measured(by_key(rows)), "sizes")).filter("taken > 0")
    times = (taken.groupBy(F.col("doc_id").alias("row_key"))
             .agg(F.sum((F.col("taken") / F.col("size")).cast("int")).cast("int").alias("times")))
    return (rows.dropDuplicates(["row_key"]).join(times.hint("merge"), "row_key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the corpus as token ids, and returns the index read back from the files."""
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark.read.parquet(path)).drop("ids")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", source_mix),
    ("token files", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages, from the documents table of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

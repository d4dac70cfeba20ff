"""The operators applied to the tables of a folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.llm import (decontamination, language_id, line_dedup, mixing, packing, page_text, secret_scan, simhash,
                        substring_dedup, token_alignment, token_files, vector_groups)
from arbory.plans.common import table_path
from arbory.session import materialize, scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages with others, with the later copies cut out."""
    return substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain test items, with the share of the item found."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sized = materialize(mixing.measured(_table(spark, tables_dir, "documents")), "sizes")
    return mixing.mix_sources(sized, weights=(5, 2, 1), total_share=1.5, most_epochs=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_id.train_profiles(docs.filter(~held_out))
    return language_id.predict_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, a digest of those spans and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train_ratio(secret_scan.samples_from(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vector_groups.vector_groups(_table(spark, tables_dir, "embeddings"), least_cosine=0.9)


def token_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as a token file, and gives each one's place, size and checksum as read back.

    ``tokenizer_dir`` holds the tokenizers' files; it defaults to the environment's TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark.read.parquet(path)).drop("ids")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids: the place, size and checksum of every piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    blocks = token_alignment.aligned_blocks(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                            os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.transform("groups", lambda g: F.when(g == "", g).otherwise(F.sha2(g, 256)))
    blocks = materialize(blocks.withColumn("groups", digest), "aligned-blocks")
    counts = materialize(token_alignment.pair_counts(blocks), "pair-counts")
    return token_alignment.document_links(blocks, counts).withColumnRenamed("groups", "groups_sha256")

"""Typed edit lines: ``child parent child parent ...`` per line.

Tokens are separated by runs of space, tab, line feed, vertical tab, form
feed and carriage return; leading and trailing runs are ignored. Every other
character, no-break and ideographic spaces included, belongs to a token.
A line gives no edges when it is blank, has an odd number of tokens or is a
console command.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbory.schemas import EDGE_LINES

# The separator characters: space, tab, LF, VT, FF, CR.
_SEP = "[ \\t\\n\\x0B\\f\\r]+"
# Console commands typed between edits.
COMMAND_WORDS = ("quit", "dump")


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan typed lines with their fixed schema."""
    return spark.read.schema(EDGE_LINES).parquet(path)


def tokens(line: Column) -> Column:
    """The tokens of a line as an array; ``[]`` for a blank line."""
    trimmed = F.regexp_replace(line, f"^{_SEP}|{_SEP}\\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, _SEP))


def line_reject_reason(toks: Column) -> Column:
    """'blank', 'command' or 'odd_tokens', or null for a line of edges."""
    n = F.size(toks)
    first = F.lower(F.get(toks, 0))
    command = ((n == 1) & first.isin(*COMMAND_WORDS)) | ((n == 2) & (first == F.lit("dump")))
    return (F.when(n == 0, F.lit("blank"))
            .when(command, F.lit("command"))
            .when(n % 2 != 0, F.lit("odd_tokens")))


def _tokenized(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("tokens", tokens(F.col("line")))
            .withColumn("reason", line_reject_reason(F.col("tokens"))))


def rejected_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no edge: ``line_no, line, n_tokens, reason``."""
    return (_tokenized(lines).filter(F.col("reason").isNotNull())
            .select("line_no", "line", F.size("tokens").cast("int").alias("n_tokens"), "reason"))


def ingest_edge_lines(lines: DataFrame) -> DataFrame:
    """Ordered edges of the accepted lines:
    ``line_no, pair_no, child_id, parent_id``, tokens kept exactly."""
    ok = _tokenized(lines).filter(F.col("reason").isNull())
    pairs = ok.select("line_no", "tokens",
                      F.explode(F.sequence(F.lit(0), (F.size("tokens") / 2 - 1).cast("int"))).alias("pair_no"))
    return pairs.select("line_no", F.col("pair_no").cast("int").alias("pair_no"),
                        F.get("tokens", F.col("pair_no") * 2).alias("child_id"),
                        F.get("tokens", F.col("pair_no") * 2 + 1).alias("parent_id"))


def lines_as_edges(pairs: DataFrame) -> DataFrame:
    """Pairs in edge-log shape; ``seq`` is the ``(line_no, pair_no)``
    struct, so later pairs win."""
    return pairs.select(F.struct("line_no", "pair_no").alias("seq"), "child_id", "parent_id")

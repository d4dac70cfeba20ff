"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, give
each remaining long token a log-likelihood ratio. Tokens that the first model explains
much better are reported as ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fixed patterns, and the least length of what each must catch.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 12

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"(?<![\w+/=-])[A-Za-z0-9_-]{8,15}(?![\w+/=-])")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Place of a byte in the alphabet; the last place is for all others.
PLACE = np.full(256, len(ALPHABET))
PLACE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the fixed patterns find, in order; kinds by their place in ``KINDS``."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    return sorted(found)


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, from ``samples(token, is_random)``.

    Pairs are counted by Spark over all samples; the counts, at most two for each pair of the
    alphabet, reach the driver. Where a character was seldom seen, what follows it is judged by
    how frequent each character is at all.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET) + 1), np.int64)
            for token, is_random in zip(b["token"], b["is_random"]):
                at = PLACE[np.frombuffer(token.encode(), np.uint8)]
                np.add.at(counts[int(is_random)], (at[:-1], at[1:]), 1)
            kind, one, two = np.nonzero(counts)
            yield pd.DataFrame({"kind": kind, "one": one, "two": two, "n": counts[kind, one, two]})

    rows = (samples.select("token", "is_random").dropna().mapInPandas(run, "kind int, one int, two int, n long")
            .groupBy("kind", "one", "two").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET) + 1))
    for r in rows:
        counts[r["kind"], r["one"], r["two"]] += r["n"]
    at_all = counts.sum(axis=1, keepdims=True) + 1
    at_all /= at_all.sum(axis=2, keepdims=True)
    logs = np.log((counts + 10 * at_all) / (counts.sum(axis=2, keepdims=True) + 10))
    return logs[1] - logs[0]


def samples_from(docs: DataFrame, most_docs: int = 5000) -> DataFrame:
    """``token, is_random``: labelled samples from at most ``most_docs`` documents.

    What the fixed patterns catch is random, and so are hashes written in base 64, one for
    each document; other words of 8 to 15 characters are ordinary. Longer ones are what is to be judged.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for text, made in zip(b["text"], b["made"]):
                spans = fixed_spans(text)
                caught = [text[i:j].split("=")[-1].split(":")[-1].strip(" \"'") for i, _, j in spans] + [made]
                for i, _, j in reversed(spans):
                    text = text[:i] + " " + text[j:]
                plain = [w for w in ORDINARY.findall(text) if not w.isdigit()]
                yield pd.DataFrame({"token": caught + plain, "is_random": [True] * len(caught) + [False] * len(plain)})

    rows = docs.select("doc_id", "text").dropna()
    # Ids are chosen first, so that no task gathers texts.
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    some = rows.join(F.broadcast(chosen), "doc_id")
    made = F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256)))
    return some.select("text", made.alias("made")).mapInPandas(run, "token string, is_random boolean")


def scan(docs: DataFrame, ratio: np.ndarray, least_ratio: float = 1.0) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``: ``kind, start, end`` in code points, in order.

    A token of 16 or more characters that no fixed pattern touches is ``random`` when its mean
    log-likelihood ratio for each pair of characters is at least ``least_ratio``. A null
    text has no spans. Other columns are ignored.
    """
    def random_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        found, after, covered = [], 0, 0
        for m in TOKEN.finditer(text):
            i, j = m.span()
            # ``covered`` is the last end of the known spans that start before this token ends.
            while after < len(known) and known[after][0] < j:
                covered = max(covered, known[after][2])
                after += 1
            if i < covered:
                continue
            at = PLACE[np.frombuffer(m[0].encode(), np.uint8)]
            if ratio[at[:-1], at[1:]].mean() >= least_ratio:
                found.append((i, 3, j))
        return found

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def found(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            known = fixed_spans(text or "")
            out.append([{"kind": KINDS[k], "start": i, "end": j} for i, k, j in sorted(known + random_spans(text or "", known))])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", found("text").alias("spans"))

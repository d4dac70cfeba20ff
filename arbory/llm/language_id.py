"""Identify a text's language by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-grams of a language in order. A text is
compared with each profile by the out-of-place distance: how far each of the text's own
most frequent n-grams is from its place in the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 300
UNKNOWN = "und"
#: Takes the place of all that is between words; no letter has this code.
GAP = 1
CHARS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """Codes of all 1- to 3-grams of the lower-case words, each word between gaps; 21 bits hold a character."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    is_letter = _letters()[chars]
    if not is_letter.any():
        return np.empty(0, np.int64)
    chars = np.concatenate(([GAP], np.where(is_letter, chars, GAP), [GAP]))
    chars = chars[np.concatenate(([True], (chars[1:] != GAP) | (chars[:-1] != GAP)))]
    two = chars[:-1] << 21 | chars[1:]
    inside = chars[1:-1] != GAP
    return np.concatenate((chars[chars != GAP], two, (two[:-1] << 21 | chars[2:])[inside]))


def _pieces(text: str) -> Iterator[str]:
    """Parts of a long text, cut at blanks."""
    start = 0
    while start < len(text):
        stop = text.find(" ", start + CHARS_AT_ONCE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts, and how often each occurs."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for text in texts:
        for piece in _pieces(text):
            new, n = np.unique(ngrams(piece), return_counts=True)
            if len(grams):
                new, at = np.unique(np.concatenate((grams, new)), return_inverse=True)
                n = np.bincount(at, np.concatenate((counts, n)), len(new)).astype(np.int64)
            grams, counts = new, n
    return grams, counts


def train_profiles(labelled: DataFrame, places: int = PLACES) -> dict[str, list[int]]:
    """The ``places`` most frequent n-grams of each language, from all of ``labelled(text, lang)``.

    Rows with a null text or language are left out. Ties go to the smaller code. Only the
    finished profiles reach the driver.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                joined, size = [], 0
                for text in [*texts, None]:
                    if text is None or size + len(text) > CHARS_AT_ONCE:
                        grams, n = counted([" ".join(joined)])
                        yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})
                        joined, size = [], 0
                    if text is not None:
                        joined.append(text)
                        size += len(text)

    rows = labelled.select("text", "lang").dropna().mapInPandas(run, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).filter(F.col("place") <= places)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class Profiles:
    """Profiles laid out for comparison with many texts."""

    def __init__(self, profiles: dict[str, list[int]], places: int = PLACES):
        self.places, self.langs = places, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], np.int64))
        self.place = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.place[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus the mean distance, as a share of the greatest."""
        grams, n = counted([text or ""])
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-n, kind="stable")[:self.places]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        at[self.grams[at] != own] = len(self.grams)
        place = self.place[at]
        away = np.where(place < 0, self.places, np.abs(place - np.arange(len(own))[:, None])).mean(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / self.places)


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], places: int = PLACES) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    Texts that are null or have no letter get ``und`` and a score of zero, as do all
    texts when there is no profile. Other columns are ignored.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Profiles(profiles, places)
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")

"""Group words with their spelling variants: those that differ by one inserted, deleted or replaced character.

The words are read as a finite automaton, which is composed with a transducer that makes one edit
and with the automaton again; every path through the whole is a pair of near words. An edit leaves one half of a
word as it was, so words are first dealt by that half: all words of a partition start (or, read
backwards, end) in the same state of the automaton, and only what follows it is composed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.session import materialize

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
#: The longest stretch of characters that is composed at once.
MOST_STATES = 12
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every word of ``docs(doc_id, text)``, as often as it occurs.

    Words are runs of Latin letters, of which only A to Z are lower-cased. A null text has none.
    """
    word = F.col("word")
    low = (F.when(F.octet_length(word) == F.length(word), F.lower(word))
           .otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return found.select("doc_id", low.alias("word"))


def acceptor(endings: list[str]) -> dict:
    """The smallest automaton for distinct endings of one length: a state maps each character to the next state."""
    start: dict = {}
    made = [start]
    for ending in endings:
        state = start
        for c in ending:
            if c not in state:
                state[c] = {}
                made.append(state[c])
            state = state[c]
    # States that lead to the same ones are merged, from the last to the first.
    merged: dict[tuple, dict] = {}
    instead: dict[int, dict] = {}
    for state in reversed(made):
        for c, after in state.items():
            state[c] = instead[id(after)]
        instead[id(state)] = merged.setdefault(tuple(sorted((c, id(after)) for c, after in state.items())), state)
    return start


def one_edit(shorter: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of ``shorter`` strings that differ in one character, and of a ``shorter`` with a ``longer`` one that has one
    more. All of ``shorter`` have the same length, all of ``longer`` are longer by one. Each pair comes once."""
    known: dict[tuple[int, int], list[str]] = {}

    def common(s: dict, o: dict) -> list[str]:
        """What both states accept."""
        if not s:
            return [""]
        key = (id(s), id(o))
        if key not in known:
            known[key] = [c + rest for c, after in s.items() if c in o for rest in common(after, o[c])]
        return known[key]

    paths = [(acceptor(shorter), acceptor(longer), "")]
    while paths:
        state, other, read = paths.pop()
        arcs = list(state.items())
        for i, (c, after) in enumerate(arcs):
            for d, instead in arcs[:i]:
                for rest in common(after, instead):
                    yield read + c + rest, read + d + rest
            paths.append((after, other.get(c, {}), read + c))
        for c, after in other.items():
            for rest in common(state, after):
                # In a row of equal characters, the last counts as the inserted one.
                if not rest.startswith(c):
                    yield read + rest, read + c + rest


def near_pairs(shorter: list[str], longer: list[str], head: int, tail: int, unlike: int = 0) -> Iterator[tuple[str, str]]:
    """The pairs of :func:`one_edit` among words that share their first ``head`` and last ``tail`` characters, but not the first ``unlike``.

    A long stretch between them is halved: one of its halves is shared as well.
    """
    if not shorter or len(shorter) + len(longer) < 2:
        return
    size = len(shorter[0])
    if size - head - tail <= MOST_STATES:
        start, end = shorter[0][:head], shorter[0][size - tail:]
        for a, b in one_edit([w[head:size - tail] for w in shorter], [w[head:size + 1 - tail] for w in longer]):
            a, b = start + a + end, start + b + end
            if not unlike or a[:unlike] != b[:unlike]:
                yield a, b
        return
    middle = (head + size - tail) // 2
    for place in (slice(0, middle), slice(middle - size, None)):
        sharing: dict[str, tuple[list[str], list[str]]] = defaultdict(lambda: ([], []))
        for kind, some in enumerate((shorter, longer)):
            for w in some:
                sharing[w[place]][kind].append(w)
        for short, long in sharing.values():
            yield from near_pairs(short, long, *((middle, tail, unlike) if place.start == 0 else (head, size - middle, middle)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` for every word of ``vocabulary(word, n)`` that has near words: how many, and the most
    frequent of them; of equally frequent ones, the first in code-point order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("size", "from_start", "half", "word", "n"))))
        out: list[tuple] = []
        for (size, from_start, half), group in groupby(rows, key=lambda r: r[:3]):
            count = {word: n for *_, word, n in group}
            shorter = [w for w in count if len(w) == size]
            if len(count) < 2 or not shorter:
                continue
            near: dict[str, list] = {}
            longer = [w for w in count if len(w) > size]
            shared = len(half)
            for a, b in near_pairs(shorter, longer, *((shared, 0, 0) if from_start else (0, shared, size - shared))):
                for one, other in ((a, b), (b, a)):
                    best = (-count[other], other)
                    if one not in near:
                        near[one] = [1, best]
                    else:
                        near[one][0] += 1
                        near[one][1] = min(near[one][1], best)
            out += [(w, k, -n, best) for w, (k, (n, best)) in near.items()]
            if len(out) >= 50_000:
                yield table(out)
                out = []
        if out:
            yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)], schema=FOUND)

    def half(size, from_start: bool):
        first = F.floor(size / 2).cast("int")
        kept = F.substring("word", F.lit(1), first) if from_start else F.right("word", size - first)
        return F.struct(size.alias("size"), F.lit(from_start).alias("from_start"), kept.alias("half"))

    length = F.length("word")
    halves = F.array(*[half(length - less, side) for less in (0, 1) for side in (True, False)])
    dealt = (vocabulary.select("word", "n", F.explode(halves).alias("h")).select("h.*", "word", "n")
             .repartition("size", "from_start", "half").sortWithinPartitions("size", "from_start", "half"))
    found = dealt.mapInArrow(run, "word string, n_near long, best_n long, best string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("top"))
            .select("word", "n_near", (-F.col("top.n")).alias("best_n"), F.col("top.best").alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``forms(word, form)``: the last one reached from form to form.

    Forms must not lead back to a word. Each round follows twice as many forms as the one before it.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = now.select(F.col("word").alias("w"), F.col("root").alias("further"))
        now = materialize(now.join(after.hint("merge"), F.col("root") == F.col("w"), "left")
                          .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if now.filter("moved").isEmpty():
            return now.select("word", "root")


def variants(found: DataFrame, least_chars: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``found(word)`` with at least ``least_chars`` characters and
    ``least_count`` occurrences.

    A word's form is the most frequent of its near words, if it occurs at least ``times`` as often as the word
    itself, and null otherwise; ``times`` must be above 1. ``root`` is the last word that forms lead to. Null words are
    left out; an empty table gives an empty result.
    """
    vocabulary = materialize(found.filter(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                             .filter(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).withColumnRenamed("word", "w")
    is_form = F.col("best_n") >= times * F.col("n")
    rows = materialize(vocabulary.join(near.hint("merge"), F.col("word") == F.col("w"), "left")
                       .select("word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(is_form, F.col("best_n")).alias("form_n")), "variants")
    last = roots(rows.filter("form is not null")).withColumnRenamed("word", "w")
    return (rows.join(last.hint("merge"), F.col("word") == F.col("w"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

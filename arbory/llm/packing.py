"""Pack tokenized documents into training sequences of several lengths.

Every document is routed to the shortest context that holds it. The longest documents open
windows first; what is left of a window is filled with the longest pieces of shorter contexts
that fit, and its last gap with the start of a longer piece. So no window needs padding. The
windows are then dealt to step groups, each with about as many tokens and as much attention
work as any other.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.llm.words import WordMemory, portions

# Separators that Python takes for white space and tokenizers don't.
CONTROL = re.compile("[\x1c-\x1f]")
#: Ids that are packed together.
GROUP_IDS = 1 << 22
#: Ids of one step group.
STEP_IDS = 1 << 18
PACKED = pa.schema([("sequence_id", pa.int64()), ("step_id", pa.int64()), ("context", pa.int32()), ("offset", pa.int64()), ("doc_id", pa.int64()),
                    ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

Piece = tuple[int, int, int]  # length, document, start in it


def pack_pieces(sizes: list[int], largest: int = 4096, smallest: int = 256) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows whose sizes are powers of two from ``smallest`` to ``largest``, and pieces shorter than ``smallest``
    that fill none. Every id of every document is in exactly one piece."""
    pieces = sorted((n, d, 0) for d, n in enumerate(sizes) if n)
    windows = []
    while pieces:
        length, doc, start = pieces.pop()
        if length > largest:
            windows.append([(largest, doc, start)])
            insort(pieces, (length - largest, doc, start + largest))
            continue
        window, gap = [(length, doc, start)], max(smallest, 1 << (length - 1).bit_length()) - length
        while gap and pieces:
            fits = bisect_right(pieces, (gap, len(sizes), 0))
            n, doc, start = pieces.pop(fits - 1 if fits else -1)
            window.append((min(n, gap), doc, start))
            if n > gap:
                insort(pieces, (n - gap, doc, start + gap))
            gap -= min(n, gap)
        if gap:
            # Nothing is left to fill this window: cut it down to full ones.
            full, rest = cut_down(window, smallest)
            return windows + full, rest
        windows.append(window)
    return windows, []


def cut_down(window: list[Piece], smallest: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of falling powers of two down to ``smallest``, and the rest."""
    windows, rest = [], window[::-1]
    left = sum(n for n, _, _ in window)
    while left >= smallest and left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        windows.append([])
        while gap:
            n, doc, start = rest.pop()
            windows[-1].append((min(n, gap), doc, start))
            if n > gap:
                rest.append((n - gap, doc, start + gap))
            gap -= min(n, gap)
    return windows, rest[::-1]


def deal_steps(windows: list[list[Piece]], step_ids: int = STEP_IDS) -> list[int]:
    """A step group for each window. Windows of like length and attention work are dealt in turn, back and forth."""
    size = [sum(n for n, _, _ in w) for w in windows]
    work = [sum(n * n for n, _, _ in w) for w in windows]
    steps = max(1, round(sum(size) / step_ids))
    dealt = [0] * len(windows)
    for place, i in enumerate(sorted(range(len(windows)), key=lambda i: (size[i], work[i]), reverse=True)):
        turn, at = divmod(place, steps)
        dealt[i] = steps - 1 - at if turn % 2 else at
    return dealt


def plain_words(text: str) -> list[str]:
    """Words for a tokenizer that drops white space and case, with ASCII capitals lowered where that can't change ids."""
    if CONTROL.search(text):
        return text.split(" ")
    low = text.encode().lower().decode()
    same = "<|" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)
    return (low if same else text).split()


@cache
def _encoder(path: str) -> WordMemory:
    """One for each worker, so that tasks after the first know its words."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    is_end = np.zeros(tokenizer.get_vocab_size(), bool)
    is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def cut(ids: list[int], ends: np.ndarray) -> list[bytes]:
        raw, stops = np.array(ids, "<u4").tobytes(), (4 * ends).tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops)]

    def learn(words: list[str]) -> list[bytes]:
        # A word of letters is never split, so its last id is the only one that ends a word.
        letters = [w for w in words if w.isalpha()]
        ids = tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(is_end[np.array(ids, np.int64)]) + 1
        found = dict(zip(letters, cut(ids, ends))) if len(ends) == len(letters) else {}
        others = [w for w in words if w not in found]
        one_by_one = tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(one_by_one.word_ids, np.int64), np.arange(len(others)), "right")
        found.update(zip(others, cut(one_by_one.ids, ends)))
        return [found[w] for w in words]

    return WordMemory(learn, plain_words, most_chars=12_000_000)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, largest: int = 4096, smallest: int = 256) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` as pieces of sequences, one row each.

    ``ids`` holds the piece's little-endian unsigned 32-bit ids, ``start`` counts those of its document
    before it, ``offset`` those before it in its sequence. ``doc_tokens`` is the document's size with ``end_id``,
    which follows each text; a null or empty text has no other id. Sequences are full: each has a
    power of two of ids, ``context``, and only what is left at the end of a task can be shorter than ``smallest``.

    The tokenizer must drop white space, and its file must be readable on every machine. Repeated rows
    are packed as often as they occur, null ids stay, other columns are ignored. Documents are packed where they
    are read, so nothing is shuffled.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_path), TaskContext.get().partitionId() << 32
        # Documents, or what is left of them: doc_id, doc_tokens, start, ids.
        held: list[tuple[int | None, int, int, bytes]] = []

        def packed(smallest: int) -> pa.RecordBatch:
            nonlocal held, number
            windows, rest = pack_pieces([len(ids) // 4 for *_, ids in held], largest, smallest)
            rows = []
            for i, (window, step) in enumerate(zip(windows, deal_steps(windows))):
                context, offset = sum(n for n, _, _ in window), 0
                for n, d, at in window:
                    doc_id, tokens, start, ids = held[d]
                    rows.append((number + i, number + step, context, offset, doc_id, start + at, n, tokens, ids[4 * at:4 * (at + n)]))
                    offset += n
            held = [(*held[d][:2], held[d][2] + at, held[d][3][4 * at:4 * (at + n)]) for n, d, at in rest]
            number += len(windows)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)] if rows else
                                              [pa.array([], f.type) for f in PACKED], schema=PACKED)

        size = 0
        for b in batches:
            doc_ids = b.column("doc_id").to_pylist()
            for first, texts in portions(b.column("text").to_pylist()):
                for doc_id, words in zip(doc_ids[first:], encoder.found(texts)):
                    ids = b"".join(words) + end
                    held.append((doc_id, len(ids) // 4, 0, ids))
                    size += len(ids) // 4
                if size >= GROUP_IDS:
                    yield packed(smallest)
                    size = 0
        if held:
            yield packed(1)

    kinds = "sequence_id long, step_id long, context int, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, kinds)

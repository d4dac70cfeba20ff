"""Align the tokens of two tokenizers, and count which of their tokens stand for the same text.

Both cut the same bytes. Where tokens of both end at one byte, they are cut into groups; inside a
group, two tokens are linked when their bytes overlap. Documents are worked on in blocks. A block holds
each linked pair of ids once, with the number of its documents that have it, so the corpus-wide counts
are sums over blocks, and only a block's own pairs travel back to its documents.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbory.llm.words import WordMemory, portions

#: Links of the documents of one block.
BLOCK_LINKS = 1 << 20
BLOCKS = ("block long, doc_ids array<long>, sizes array<array<long>>, groups array<string>, pairs array<long>, "
          "holding array<long>, found binary, times binary")


def align(a: Sequence[int], a_ends: list[int], b: Sequence[int], b_ends: list[int]) -> Iterator[tuple[int, Sequence[int], Sequence[int], list[tuple[int, int]]]]:
    """Groups of ids that cover the same bytes: where the group ends, its ids of both kinds and their links.

    ``a_ends`` and ``b_ends`` say where each token ends; the last ends must be equal.
    """
    a_at, b_at = dict(zip(a_ends, range(1, len(a) + 1))), dict(zip(b_ends, range(1, len(b) + 1)))
    i = j = 0
    for end in sorted(a_at.keys() & b_at.keys()):
        a_stop, b_stop = a_at[end], b_at[end]
        x, y = a[i:a_stop], b[j:b_stop]
        if a_stop == i + 1 and b_stop == j + 1:
            links = [(a[i], b[j])]
            i, j = a_stop, b_stop
        else:
            links = []
        while i < a_stop:
            links.append((a[i], b[j]))
            # Inside a group no two ends are equal, so one token always goes on.
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        yield end, x, y, links


class Aligner:
    """Aligns words, each with a blank before it, with a byte-level and a sentence-piece tokenizer.

    A word gives its groups as text, its links as 64-bit numbers (the first id in the upper half) and
    its number of first ids; an empty word, or one that does not come back from its tokens, gives None.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.one, self.two = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=pieces_path)
        self.one.encode_special_tokens = True
        # The characters that byte-level vocabularies write for bytes: printable ones for themselves, others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.one_bytes = [b""] * self.one.get_vocab_size()
        for token, i in self.one.get_vocab(with_added_tokens=False).items():
            self.one_bytes[i] = bytes(byte_of.get(c, 0) for c in token)
        self.two_bytes = [bytes([int(p[3:5], 16)]) if self.two.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(map(self.two.id_to_piece, range(self.two.get_piece_size())))]
        self.one_sizes, self.two_sizes = (np.array(list(map(len, x))) for x in (self.one_bytes, self.two_bytes))

    def __call__(self, words: list[str]) -> list[tuple[str, bytes, int] | None]:
        found: dict[str, tuple[str, bytes, int]] = {}
        coded = [(w, len(w.encode()) + 1, ids) for w, ids in zip(words, self.two.encode(words, num_threads=1)) if w]
        coded = [(w, n, ids) for w, n, ids in coded if sum([len(self.two_bytes[i]) for i in ids]) == n]
        if coded:
            # All words are aligned in one go, as a text of which each word's end is an end of both kinds.
            text = " " + " ".join([w for w, _, _ in coded])
            a = self.one.encode_batch_fast([text], add_special_tokens=False)[0].ids
            b = list(chain.from_iterable([ids for _, _, ids in coded]))
            if b"".join([self.one_bytes[i] for i in a]) == b"".join([self.two_bytes[i] for i in b]) == text.encode():
                found = self.results([w for w, _, _ in coded], list(accumulate([n for _, n, _ in coded])), a, b)
            elif len(words) > 1:
                return [self([w])[0] for w in words]
        return [found.get(w) for w in words]

    def results(self, words: list[str], ends: list[int], a: list[int], b: list[int]) -> dict[str, tuple[str, bytes, int]]:
        a_ends, b_ends = np.cumsum(self.one_sizes[a]).tolist(), np.cumsum(self.two_sizes[b]).tolist()
        found, word, groups, linked, n_a = {}, 0, [], [], 0
        for end, x, y, links in align(a, a_ends, b, b_ends):
            if len(links) == 1:
                groups.append(f"{x[0]}|{y[0]}")
                linked.append(x[0] << 32 | y[0])
            else:
                groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
                linked += [i << 32 | j for i, j in links]
            n_a += len(x)
            if end == ends[word]:
                found[words[word]] = ";".join(groups), array("q", linked).tobytes(), n_a
                word, groups, linked, n_a = word + 1, [], [], 0
        return found


@cache
def _aligner(byte_level_path: str, pieces_path: str) -> WordMemory:
    """One for each worker, so that tasks after the first know its words."""
    return WordMemory(Aligner(byte_level_path, pieces_path), most_chars=5_000_000)


def aligned_blocks(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Blocks of the documents of ``docs(doc_id, text)``, in the form that the functions below take.

    ``groups`` holds the groups of each document as text: ``a1,a2|b1;a3|b2,b3``, with the ids of both tokenizers in
    order. The first tokenizer reads a blank before each text, which the second adds itself. A text that is null or empty,
    or that either of them does not give back unchanged, has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, block = _aligner(byte_level_path, pieces_path), TaskContext.get().partitionId() << 32
        doc_ids, groups, sizes, links = [], [], [], []

        def finished() -> pa.RecordBatch:
            counted = [np.unique(x, return_counts=True) for x in links]
            pairs, found, holding = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True, return_counts=True)
            row = (block, doc_ids, [[*s, len(x), len(y)] for s, x, (y, _) in zip(sizes, links, counted)], groups, pairs, holding,
                   found.astype("<u4").tobytes(), np.concatenate([n for _, n in counted]).astype("<u4").tobytes())
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string()), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split(" ")[0] for c in BLOCKS.split(", ")])

        held = 0
        for b in batches:
            ids = b.column("doc_id").to_pylist()
            for first, texts in portions(b.column("text").to_pylist()):
                for doc_id, text, words in zip(ids[first:], texts, memory.found(texts)):
                    whole = text and None not in words
                    group, link, n_a = zip(*words) if whole else ((), (), ())
                    doc_ids.append(doc_id)
                    groups.append(";".join(group))
                    links.append(np.frombuffer(b"".join(link), np.int64))
                    # A group of m and n ids has m + n - 1 links.
                    n_groups = groups[-1].count("|")
                    sizes.append([sum(n_a), len(links[-1]) + n_groups - sum(n_a), n_groups])
                    held += len(links[-1])
                    if held >= BLOCK_LINKS:
                        yield finished()
                        block, doc_ids, groups, sizes, links, held = block + 1, [], [], [], [], 0
        if doc_ids:
            yield finished()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, a, b, n_docs, is_best`` for every pair of linked ids in the corpus: the number of documents that hold it,
    and whether no other pair of the first id has more."""
    pairs = (blocks.select(F.explode(F.arrays_zip("pairs", "holding")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
             .agg(F.sum("p.holding").alias("n_docs"))
             .withColumn("a", F.shiftright("pair", 32)).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    most = pairs.groupBy(F.col("a").alias("a_id")).agg(F.max("n_docs").alias("most"))
    return pairs.join(most, F.col("a") == F.col("a_id")).select("pair", "a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def document_links(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum`` for every document of written ``blocks``, and its ``groups``
    or whatever their list was replaced with.

    ``n_best`` counts the links whose pair is a best one, ``count_sum`` adds up the ``n_docs`` of all links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                one = lambda name: b.column(name)[r]
                sizes = np.array(one("sizes").as_py(), np.int64).reshape(-1, 5)
                found, times = (np.frombuffer(one(c).as_py(), "<u4").astype(np.int64) for c in ("found", "times"))
                n_docs = np.zeros(int(found.max(initial=-1)) + 1, np.int64)
                best = np.zeros(len(n_docs), np.int64)
                rated = one("rated").values
                if rated is not None:
                    place = rated.field("place").to_numpy()
                    n_docs[place], best[place] = rated.field("n_docs").to_numpy(), rated.field("is_best").to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes[:, 4])
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[np.concatenate(([0], ends))])
                columns = [one("doc_ids").values, *[pa.array(sizes[:, i]) for i in range(4)], pa.array(total(best[found] * times)),
                           pa.array(total(n_docs[found] * times)), one("groups").values]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    rated = (blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "linked"))
             .join(counts.select("pair", "n_docs", "is_best"), F.col("linked") == F.col("pair"))
             .groupBy("of").agg(F.collect_list(F.struct("place", "n_docs", "is_best")).alias("rated")))
    return (blocks.join(rated, F.col("block") == F.col("of"), "left").select("doc_ids", "sizes", "groups", "found", "times", "rated")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))

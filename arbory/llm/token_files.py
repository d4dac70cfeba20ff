"""Write a corpus as token ids and read it back.

A token file is a folder of Parquet files with one row for each run of whole documents:

* ``shard``, ``first``: the run's place, as the shards in order and the ids before it in its shard;
* ``doc_ids``, ``sizes``: its documents and how many ids each has, the end id included;
* ``ids``: the coded ids, in the format of ``id_coder.pack``.

Documents are in ascending order of ``doc_id`` over the shards.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbory.llm.id_coder import pack, unpack
from arbory.llm.words import portions

FILE_COLUMNS = "shard int, first long, doc_ids array<long>, sizes array<long>, ids binary"
FILE_FIELDS = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
#: A run ends with the document that brings it to this many ids.
RUN_IDS = 1 << 22
#: Documents and characters that are split into words at once.
ROWS_AT_ONCE = 256
CHARS_AT_ONCE = 1 << 18
#: Words whose ids each worker remembers.
REMEMBERED_WORDS = 200_000

# White space that can't be cut word by word: more than one blank in a row, or any kind but blank and line feed.
UNEVEN = re.compile(r"  |[^\S \n]")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins what is before a single blank with what follows, so a text's
    ids are those of its words, each with the blank before it. Texts with other white space, or
    with one of the tokenizer's added tokens, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = "ByteLevel" in str(self.tokenizer.pre_tokenizer) and self.tokenizer.normalizer is None
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        tab = self._encode("\t")
        self.by_word &= len(tab) == 1
        self.tab = tab[0] if self.by_word else None

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encodes new words in one go, with tabs between them: a tab is always a token of its own
        unless a line feed comes before it."""
        alone = [w for w in words if w.endswith("\n") or not w]
        together = list(words.difference(alone))
        ids = self._encode("\t".join(together))
        ends = 4 * np.append(np.flatnonzero(ids == self.tab), len(ids))
        raw, start = ids.tobytes(), 0
        for word, end in zip(together, ends.tolist(), strict=bool(together)):
            self.known[word] = raw[start:end]
            start = end + 4
        self.known.update((w, self._encode(w).tobytes()) for w in alone)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split: list[list[str] | None] = []
        for text in texts:
            if not self.by_word or UNEVEN.search(text) or any(t in text for t in self.added):
                split.append(None)
            else:
                first, *words = text.split(" ")
                split.append([first, *[" " + w for w in words]])
        words = set().union(*filter(None, split))
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        self._learn(new)
        return [self._encode(t).tobytes() if w is None else b"".join(map(self.known.__getitem__, w)) for t, w in zip(texts, split)]


@cache
def _encoder(path: str) -> WordEncoder:
    """One for each worker, so that tasks after the first know its words."""
    return WordEncoder(path)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of a few documents at a time; a null text is an empty one."""
    for whole in batches:
        # A batch may hold many texts, so they become Python strings bit by bit.
        for b in (whole.slice(i, ROWS_AT_ONCE) for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            doc_ids = b.column("doc_id").to_pylist()
            for first, texts in portions(b.column("text").to_pylist(), CHARS_AT_ONCE):
                yield doc_ids[first:first + len(texts)], texts


def _run_of_documents(shard: int, first: int, doc_ids: list[int | None], coded: list[bytes]) -> pa.RecordBatch:
    """One row of a token file."""
    row = shard, first, doc_ids, [len(c) // 4 for c in coded], pack(np.frombuffer(b"".join(coded), "<u4"))
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, FILE_FIELDS)], schema=FILE_FIELDS)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encodes every text of ``docs(doc_id, text)`` and writes a token file to ``path``.

    ``end_id`` follows each document; a null or empty text has no other id. Repeated rows are
    written as often as they occur. Other columns are ignored. The tokenizer's file must be
    readable at ``tokenizer_path`` on every machine.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, coded, held = [], [], 0
        for some_ids, texts in _portions(batches):
            doc_ids += some_ids
            new = [ids + end for ids in encoder.encode(texts)]
            coded += new
            held += sum(map(len, new)) // 4
            if held >= RUN_IDS:
                yield _run_of_documents(shard, first, doc_ids, coded)
                first, doc_ids, coded, held = first + held, [], [], 0
        if doc_ids:
            yield _run_of_documents(shard, first, doc_ids, coded)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    ordered.mapInArrow(run, FILE_COLUMNS).write.parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in a token file.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian
    unsigned 32-bit numbers. Damaged blocks raise an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, doc_ids, sizes, packed in zip(*(b.column(c) for c in ("start", "doc_ids", "sizes", "ids"))):
                sizes = sizes.values.to_numpy()
                raw, ends = unpack(packed.as_py()).astype("<u4").tobytes(), np.cumsum(sizes)
                ids = [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s)
    shards = files.groupBy("shard").agg(F.sum(size).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each shard, so always small.
    offsets = F.broadcast(shards.select("shard", F.coalesce(before, F.lit(0)).alias("offset")))
    return (files.join(offsets, "shard").select((F.col("offset") + F.col("first")).alias("start"), "doc_ids", "sizes", "ids")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))

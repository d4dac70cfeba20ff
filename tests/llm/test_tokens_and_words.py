"""Packing, token alignment, spelling variants and exact ids, on small made-up rows."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arbory.llm import spelling
from arbory.llm.language_id import predict_language
from arbory.llm.packing import deal_steps, pack_documents, pack_pieces
from arbory.llm.page_text import extract_text
from arbory.llm.secret_scan import samples_from, scan, train_ratio
from arbory.llm.simhash import simhash_groups
from arbory.llm.spelling import near_pairs, variants
from arbory.llm.token_alignment import align, aligned_blocks, document_links, pair_counts
from arbory.llm.token_files import ROWS_AT_ONCE, _portions, read_token_files, write_token_files
from arbory.llm.vector_groups import vector_groups
from arbory.session import materialize

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_LEVEL, BYTE_LEVEL, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = ["Hello world, it's a small test.", None, "", " ", "a  b\n c\n", "tab\there  ", "x\n\n y", " lead", "é ñ <|endoftext|> end <s>", "J̌ J̌ \x1c x",
             "no▁break ▁", "Hello world, it's a small test.", "word " * 3000, "x" * 5000, "日本語のテキスト 😀!", " odd space\x85"]


def texts(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, block int, word string, sequence_id int")


def test_pieces_fill_their_windows():
    rng = random.Random(1)
    for _ in range(100):
        sizes = [rng.choice([1, 3, 50, 700, 4096, 9000, rng.randrange(5000)]) for _ in range(rng.randrange(40))]
        smallest = rng.choice([1, 256])
        windows, rest = pack_pieces(sizes, smallest=smallest)
        assert all(sum(n for n, _, _ in w) in {1 << k for k in range(13)} for w in windows) and sum(n for n, _, _ in rest) < smallest
        covered = defaultdict(int)
        for doc, start, n in sorted((d, s, n) for w in [*windows, rest] for n, d, s in w):
            assert covered[doc] == start and n > 0
            covered[doc] += n
        assert [covered[d] for d in range(len(sizes))] == sizes


def test_step_groups_are_balanced():
    rng = random.Random(2)
    windows, _ = pack_pieces([rng.randrange(1, 6000) for _ in range(2000)])
    ids, work = Counter(), Counter()
    for window, step in zip(windows, deal_steps(windows)):
        ids[step] += sum(n for n, _, _ in window)
        work[step] += sum(n * n for n, _, _ in window)
    assert len(ids) > 10 and max(ids.values()) < 1.1 * min(ids.values()) and max(work.values()) < 1.2 * min(work.values())


def test_packed_documents_hold_what_the_tokenizer_says(spark):
    table = texts(spark, [*enumerate(ODD_TEXTS, (1 << 60) + 1), (None, "no id")]).repartition(2)
    tokenizer, found, sequences = Tokenizer.from_file(WORD_LEVEL), defaultdict(list), defaultdict(list)
    for r in pack_documents(table, WORD_LEVEL, end_id=2).collect():
        found[r["doc_id"]].append((r["start"], r["length"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["context"]))
    for doc_id, text in [*enumerate(ODD_TEXTS, (1 << 60) + 1), (None, "no id")]:
        want = b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        assert b"".join(ids for _, _, ids, _ in sorted(found[doc_id])) == want and {4 * n for *_, n in found[doc_id]} == {len(want)}
        assert all(want[4 * start:4 * (start + n)] == ids for start, n, ids, _ in found[doc_id])
    for pieces in sequences.values():
        ends = [0]
        for offset, n, context in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] == context
    assert pack_documents(table.limit(0), WORD_LEVEL, end_id=2).count() == 0


def overlaps(a_sizes, b_sizes):
    """Places of tokens that share a byte, by trying all."""
    span = lambda sizes: [set(range(sum(sizes[:i]), sum(sizes[:i + 1]))) for i in range(len(sizes))]
    return [(i, j) for i, x in enumerate(span(a_sizes)) for j, y in enumerate(span(b_sizes)) if x & y]


def test_groups_and_links_of_random_cuts():
    rng = random.Random(3)

    def cut(n):
        ends = [0, *sorted(rng.sample(range(1, n), rng.randrange(min(n, 8)))), n]
        return [b - a for a, b in zip(ends, ends[1:])]

    for _ in range(300):
        n = rng.randrange(1, 20)
        a, b = cut(n), cut(n)
        ends = [[*accumulate(x)] for x in (a, b)]
        groups = list(align([*range(len(a))], ends[0], [*range(len(b))], ends[1]))
        assert [x for *_, links in groups for x in links] == overlaps(a, b)
        assert [i for _, x, _, _ in groups for i in x] == [*range(len(a))] and [j for _, _, y, _ in groups for j in y] == [*range(len(b))]
        assert [end for end, *_ in groups] == sorted({*ends[0]} & {*ends[1]})


def test_links_of_documents_by_trying_all_tokens(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS) if len(t or "") < 1000]
    one, two = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    links, want, holding = {}, {}, Counter()
    for i, text in rows:
        a, b = (one.encode(" " + text).ids, two.encode(text)) if text else ([], [])
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode() for t, p in ((t, two.id_to_piece(t)) for t in b)]
        if b"".join(b_bytes) != (" " + text if text else "").encode():
            a, b = [], []
        # A byte-level vocabulary writes one character for each byte.
        links[i] = [(a[x], b[y]) for x, y in overlaps([len(one.id_to_token(t)) for t in a], list(map(len, b_bytes)))] if a else []
        want[i] = len(a), len(b), len(links[i])
        holding.update(set(links[i]))
    blocks = materialize(aligned_blocks(texts(spark, rows).repartition(3), BYTE_LEVEL, PIECES), "blocks")
    counts = pair_counts(blocks)
    assert {(r["a"], r["b"]): r["n_docs"] for r in counts.collect()} == holding
    got = {r["doc_id"]: r for r in document_links(blocks, counts).collect()}
    most = lambda a: max(n for (x, _), n in holding.items() if x == a)
    for i, text in rows:
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_links"]) == want[i], text
        assert r["count_sum"] == sum(holding[x] for x in links[i]) and r["n_best"] == sum(holding[x] == most(x[0]) for x in links[i])
        assert r["n_groups"] == (r["groups"].count(";") + 1 if r["groups"] else 0)
    assert any(t and not want[i][0] for i, t in rows)
    empty = materialize(aligned_blocks(texts(spark, rows).limit(0), BYTE_LEVEL, PIECES), "blocks")
    assert document_links(empty, pair_counts(empty)).count() == 0


def near(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 or a in {b[:i] + b[i + 1:] for i in range(len(b))})


@pytest.mark.parametrize("most_states", [12, 2])
def test_near_words_by_trying_all_pairs(monkeypatch, most_states):
    monkeypatch.setattr(spelling, "MOST_STATES", most_states)
    rng = random.Random(4)
    for letters in ("ab", "abcd") * 20:
        words = {"".join(rng.choices(letters, k=rng.randrange(7, 9))) for _ in range(80)}
        shorter, longer = (sorted(w for w in words if len(w) == n) for n in (7, 8))
        got = [tuple(sorted(p)) for p in near_pairs(shorter, longer, 0, 0)]
        assert sorted(got) == sorted((a, b) for a in words for b in words if a < b and near(a, b) and (len(a), len(b)) != (8, 8))


def test_variants_of_made_up_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé", k=rng.randrange(4, 9))) for _ in range(300)] + ["y" * 3000, "y" * 3001]
    count = {w: rng.choice([1, 3, 4, 9, 20, 60]) for w in words}
    rows = [(i, " ".join(w.replace("a", "A") if i % 2 else w for w, n in count.items() if i < n) + " É12 ") for i in range(60)]
    table = texts(spark, [*rows, (None, "aaaaaaaaaa-bbbbbbbbbb"), (7, None), (8, "")])
    kept = {w: n for w, n in count.items() if len(w) > 4 and n > 2}
    want = {}
    for w in sorted(kept, key=lambda w: -kept[w]):
        others = [v for v in kept if near(w, v)]
        form = min(others, key=lambda v: (-kept[v], v), default=None)
        form = form if form and kept[form] >= 2 * kept[w] else None
        want[w] = (w, form, want[form][2] if form else w, kept[w], len(others), kept.get(form))
    got = variants(spelling.words(table))
    assert {r["word"]: tuple(r) for r in got.collect()} == want and any(r[2] not in r[:2] for r in want.values())
    assert variants(spelling.words(table.limit(0))).count() == 0


def test_large_ids_beside_a_null_one(spark, scratch):
    ids = [None, (1 << 60) + 1, (1 << 60) + 3]
    table = spark.createDataFrame([(i, "some text", "https://example.com", [1.0, 2.0]) for i in ids], "doc_id long, text string, url string, embedding array<double>").coalesce(1)
    write_token_files(table, f"{scratch}/ids", BYTE_LEVEL)
    results = [simhash_groups(table), read_token_files(spark.read.parquet(f"{scratch}/ids")), predict_language(table, {"en": [101]}),
               extract_text(table.select(F.col("doc_id").alias("page_id"), "url", F.col("text").alias("html"))),
               vector_groups(table.withColumnRenamed("doc_id", "vec_id")), scan(table, train_ratio(samples_from(table)))]
    for result in results:
        assert {r[0] for r in result.collect()} == set(ids), result.columns


def test_texts_of_a_large_batch_are_taken_bit_by_bit():
    n = 3 * ROWS_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": [f"text {i}" for i in range(n)]})
    taken = list(_portions([batch]))
    assert max(len(texts) for _, texts in taken) <= ROWS_AT_ONCE
    assert [(i, t) for ids, texts in taken for i, t in zip(ids, texts, strict=True)] == [(i, f"text {i}") for i in range(n)]

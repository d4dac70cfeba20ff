"""Token files, language, leaks, mixing, web pages and secrets on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arbory.llm import id_coder
from arbory.llm.decontamination import contaminated
from arbory.llm.language_id import predict_language, train_profiles
from arbory.llm.mixing import measured, mix_sources
from arbory.llm.page_text import main_text, minimum_cut
from arbory.llm.secret_scan import fixed_spans, samples_from, scan, train_ratio
from arbory.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [0], [2 ** 32 - 1, 0, 7], [5] * 9000, list(range(60_000)) * 2, list(range(0, 1 << 20, 77))])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (id_coder.unpack(id_coder.pack(ids)) == ids).all()


def test_a_damaged_block_is_noticed():
    packed = bytearray(id_coder.pack(np.arange(10_000) % 700))
    packed[-2000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.unpack(bytes(packed))


def test_token_files_hold_what_the_tokenizer_says(spark, scratch):
    texts = ["Hello world", None, "", "a  b\n c\n", "tab\there  ", "x\n\n y", " lead", "é ñ <|endoftext|> end", "no break", "Hello world", "a \n"]
    rows = [(7 * i % 11, t, 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    write_token_files(table, f"{scratch}/ids", TOKENIZER)
    got = read_token_files(spark.read.parquet(f"{scratch}/ids")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (doc_id, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "eit"], "cc": ["où", "eau", "ç"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    table = spark.createDataFrame(rows + [(90, None, "aa", "x"), (91, "12 !?", None, "x"), (92, "", "bb", "x")], "doc_id long, text string, lang string, gram string")
    profiles = train_profiles(table.filter("doc_id < 60 or doc_id >= 90"))
    got = {r["doc_id"]: r for r in predict_language(table, profiles).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] and 0 < got[i]["score"] <= 1 for i in range(60, 90))
    assert all(got[i][1:] == ("und", 0.0) for i in (90, 91, 92))
    assert predict_language(table.limit(1), train_profiles(table.limit(0))).first()["lang_pred"] == "und"


def test_leaks_by_exact_containment(spark):
    rng = random.Random(2)
    say = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    items = {i: say(n) for i, n in enumerate((5, 6, 9, 20, 40, 80, 300))} | {7: ["only", "three", "words"], 8: ["two", "words"], None: say(30)}
    rows = [(i, say(50) + [w.upper() + "," for w in item] + say(2000)) for i, item in items.items()]
    rows += [(20, say(50) + items[5][:55] + say(10)), (21, say(30) + items[5][:75]), (22, say(900)), (23, items[7]), (24, ["two", "other", "words"])]
    # Ids that repeat: an item cut in halves over two texts is in neither, and a repeated row changes nothing.
    rows += [(30, say(9) + items[4][:20]), (30, items[4][20:] + say(9)), (31, say(5) + items[3]), (31, say(40)), (21, rows[-4][1]), (None, say(70) + items[6])]
    shingles = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}

    def holds(text, item):
        n = min(5, len(item))
        return len(shingles([w.lower().strip(",") for w in text], n) & shingles(item, n)) >= 0.8 * len(shingles(item, n))

    want = {(d, i) for d, text in rows for i, item in items.items() if holds(text, item)}
    docs = spark.createDataFrame([(d, " ".join(t), 1, "x") for d, t in rows] + [(50, None, 1, "x"), (51, "", 1, "x")],
                                 "doc_id long, text string, hash int, item string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in [*items.items(), (4, items[4])]] + [(60, None), (61, "")], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in contaminated(docs, tests).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert want >= {(0, 0), (6, 6), (21, 5), (23, 7), (8, 8), (31, 3), (None, None), (None, 6)} and not want & {(30, 4), (24, 8)}
    assert contaminated(docs.limit(0), tests).count() == contaminated(docs, tests.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["word"] * rng.randrange(1, 40)), s, 0) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 200 + [None] * 100)]
    rows += [(5000, None, "a", 0), (5001, "", "empty", 0)]
    table = measured(spark.createDataFrame(rows, "doc_id long, text string, source string, key int"))
    got = mix_sources(table).join(table.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(table).join(table.select("doc_id", "source"), "doc_id").collect()))
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    weight = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    target, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s in sizes:
        mine = [r for r in got if r["source"] == s]
        assert all(r["source_size"] == sizes[s] and r["target"] == pytest.approx(target[s]) for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 20
    assert mix_sources(table.limit(0)).count() == 0


def test_minimum_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randrange(1, 9)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]
        cost = lambda labels: (sum(max(s, 0) if not c else max(-s, 0) for s, c in zip(scores, labels))
                               + sum(c for i, j, c in edges if labels[i] != labels[j]))
        best = min(cost([k >> i & 1 == 1 for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut(scores, edges)) == pytest.approx(best)


def test_main_text_of_a_made_up_page():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><h2>Site</h2></header>
      <nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies to make this long notice.</div>
      <article><header><h1>A title &amp; more</h1></header><p>First <b>part</b>,<br>next  line.<p>Second part with a <a href="x>y">link</a>.
      <div class="ad">Buy this now</div><form><label>Mail</label><button>Send</button></form></article>
      <section id="comments"><p>A reader says that this was a very good article indeed.</p></section><footer>&copy; all rights</footer>"""
    assert main_text(page) == "A title & more\n\nFirst part, next line.\n\nSecond part with a link."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("page", [
    '<body class="right-sidebar">{}</body>', '<article class="post comments-open">{}</article>', '<main id="share">{}</main>',
    '<div class="with-sidebar"><article>{}</article><div class="related"><article><p>Another article that is much like this one.</p></article></div></div>',
    '<main><article>{}</article><div id="comments"><article><p>A reader says that this was a very good article.</p></article></div></main>'])
def test_classes_of_the_whole_page_do_not_hide_its_text(page):
    text = "This is the only paragraph of a made-up page, and it has to stay."
    assert main_text(page.format(f"<p>{text}</p>")) == text


def test_secrets_made_up_for_this_test(spark):
    hexes = hashlib.sha256(b"made up").hexdigest()
    rows = [(1, f'été password = "{hexes[:20]}" x'), (2, "token: short api_key=alongenoughvalue"), (3, "AKIA" + "Z9" * 8 + " AKIA12"), (4, None), (5, ""),
            (6, "plain words about nothing secret, incomprehensibilities included"), (7, "see kJ8xQz3VbN7pLw2RtY5mHc9Gd4Fs in here")]
    rows += [(100 + i, "several ordinary sentences mention understandable identifiers everywhere") for i in range(50)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in scan(table, train_ratio(samples_from(table))).collect()}
    assert found[1] == [("assign", 4, 36), ("hex", 16, 36)] and found[2] == [("assign", 13, 37)] and found[3] == [("access", 0, 20)]
    assert found[7] == [("random", 4, 32)]
    assert all(found[i] == [] for i in (4, 5, 6, *range(100, 150)))
    plain = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _, text in rows:
        want = [(m.start(), 0, m.end()) for m in plain.finditer(text or "") if len(m[2]) >= 12]
        assert [s for s in fixed_spans(text or "") if s[1] == 0] == want

"""Near-duplicates, repeated text and vectors, against plain comparisons of all rows."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from arbory.llm.components import connected_components
from arbory.llm.line_dedup import remove_repeated_lines
from arbory.llm.simhash import fingerprint, near_links, simhash_groups
from arbory.llm.substring_dedup import remove_repeated_passages
from arbory.llm.vector_groups import vector_groups

DOCS = "doc_id long, text string, hash string, size int, node string"


def docs(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "n") for i, t in texts], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def groups(nodes, linked):
    """Smallest node reachable from each, by trying all pairs."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_fingerprint_by_single_bits():
    text = "The  quick\tbrown Fox É jumps"
    shingles = ["the quick brown", "quick brown fox", "brown fox É", "fox É jumps"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) & (1 << 64) - 1 == want
    assert fingerprint(b"One two", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


def test_links_join_exactly_what_is_close(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:10]:
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(4)}
    crowd = rng.getrandbits(64)  # more than a short posting holds
    values |= {crowd ^ 1 << a ^ 1 << b for a in range(0, 26, 2) for b in range(1, 26, 2)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for bits in (0, 1, 2, 3):
        links = near_links(spark.createDataFrame([(v, v) for v in values], "fp long, node long"), bits)
        got = {v: v for v in values} | {r["node"]: r["component"] for r in connected_components(links).collect()}
        assert got == groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits), bits


def test_groups_of_odd_documents(spark):
    rng = random.Random(1)
    text = words(rng, 400)
    rows = [(9, text), (3, text), (5, text + " more"), (7, words(rng, 50)), (8, None), (2, ""), (11, " \n"), (3, text)]
    got = simhash_groups(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert group[9] == 3 and group[7] == 7 and group[8] == group[2] == group[11] == 2
    assert {r["fingerprint"] for r in got if r["doc_id"] in (2, 8, 11)} == {"0" * 16}
    assert simhash_groups(docs(spark, []).limit(0)).count() == 0


def test_repeated_lines_go_but_for_the_first_copy(spark):
    rng = random.Random(2)
    shared = "\n".join(words(rng, 8) for _ in range(30))
    own = ["\n".join(words(rng, 6) for _ in range(5)) for _ in range(3)]
    rows = [(1, own[0] + "\n" + shared), (2, own[1] + "\n" + shared), (3, own[2]), (4, None), (5, ""), (6, shared), (6, shared)]
    got = remove_repeated_lines(docs(spark, rows)).collect()
    text = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and text[1] == rows[0][1] and text[3] == own[2] and text[4] is None and text[5] == ""
    assert text[2] == own[1] and text[6] == ""
    assert remove_repeated_lines(docs(spark, []).limit(0)).count() == 0


def test_short_runs_of_lines_go_whole(spark):
    rng = random.Random(6)
    line = lambda: words(rng, 6)
    rows, want = [], {}
    for n in (1, 2, 3, 4, 8):
        run = [line() for _ in range(n)]
        for copy in range(2):
            before, after = [line(), line()], [line(), line()]
            rows.append((10 * n + copy, "\n".join(before + run + after)))
            want[10 * n + copy] = ("\n".join(before + after), n) if copy and n > 1 else (rows[-1][1], 0)
    a, b, c = line(), line(), line()
    rows += [(100, f"{a}\n\n{b}\n\n\n{c}"), (101, f"x\n\n\n{a}\n\n{b}\n\n\ny"), (102, "z\nz\nz"), (103, "w\nw\nw\nw")]
    want |= {100: (rows[-4][1], 0), 101: ("x\n\n\n\n\ny", 3), 102: ("z\nz\nz", 0), 103: ("w\nw", 2)}
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_lines(docs(spark, rows)).collect()} == want


def plain_line_removal(rows):
    """The texts without repeated pairs of lines, by looking at every pair of every text."""
    pairs, first = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        lines = text.split("\n")
        filled = [i for i, x in enumerate(lines) if x.strip()]
        pairs[doc_id, text] = [(a, b, tuple(lines[a:b + 1])) for a, b in zip(filled, filled[1:])]
        for a, _, pair in pairs[doc_id, text]:
            first.setdefault(pair, []).append((doc_id, text, a))
    want = {}
    for (doc_id, text), found in pairs.items():
        gone, stay = set(), set()
        for a, b, pair in found:
            place, (d, t, start) = (doc_id, text, a), first[pair][0]
            if len(first[pair]) > 1 and place == first[pair][0]:
                stay |= set(range(a, b + 1))
            elif place != first[pair][0] and not ((d, t) == (doc_id, text) and a <= start + b - a):
                gone |= set(range(a, b + 1))
        want[doc_id, text] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone - stay)
    return want


def test_lines_that_stood_together_still_do(spark):
    rng = random.Random(9)
    runs = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(rng.randrange(2, 12))] for _ in range(12)]
    rows = [(1, "a b"), (2, "a b c"), (3, "b c"), (None, "k l m"), (4, "k l m n")]
    rows = [(i, "\n".join(t.split())) for i, t in rows]
    for i in range(10, 80):
        lines = [x for _ in range(3) for x in [*rng.choice(runs), *[rng.choice(["", " ", "xy", f"own {i}"]) for _ in range(rng.randrange(3))]]]
        rows.append((i, "\n".join(lines)))
    rows += [(90, rows[20][1]), (91, rows[20][1]), (20, rows[15][1]), rows[30], (92, "\n\n")]
    want = plain_line_removal(rows)
    got = remove_repeated_lines(docs(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(i), want[i, t]) for i, t in rows)
    pairs = lambda texts: {p for t in texts for lines in [[x for x in t.split("\n") if x.strip()]] for p in zip(lines, lines[1:])}
    left = pairs(r["text"] for r in got)
    assert {("a", "b"), ("b", "c"), ("k", "l"), ("l", "m")} <= left and all(p in left for run in runs for p in zip(run, run[1:]) if p in pairs(t for _, t in rows))
    assert sum(len(r["text"]) for r in got) < 0.5 * sum(len(t) for _, t in rows)


def test_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    passage = words(rng, 60)
    rows = [(i, words(rng, 30 + i) + " é " + passage + " " + words(rng, 20)) for i in range(20)]
    rows += [(100 + i, words(rng, 80)) for i in range(20)] + [(200, None), (201, ""), (None, passage)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs(spark, rows)).collect()}
    assert set(got) == set(range(20))
    assert got[0]["text"] == rows[0][1] and got[0]["removed_bytes"] == 0
    for i in range(1, 20):
        spans = [(s["start"], s["stop"]) for s in got[i]["passages"] if not s["stays"]]
        raw, rest, at = rows[i][1].encode(), b"", 0
        for start, stop in spans:
            assert raw[start:stop] in passage.encode() + b" "
            rest, at = rest + raw[at:start], stop
        assert got[i]["text"].encode() == rest + raw[at:] and got[i]["removed_bytes"] >= 100
    assert remove_repeated_passages(docs(spark, []).limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(7)
    passage, own = words(rng, 60), [words(rng, 80) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage}"), (5, f"{own[1]} {passage}"), (5, own[2]), (5, own[2])]
    got = remove_repeated_passages(docs(spark, rows)).collect()
    whole = " ".join(r["text"] for r in got)
    assert sorted(r["doc_id"] for r in got) == [1, 5]
    assert own[0][:300] in whole and own[1][:300] in whole and sum(passage[200:300] in r["text"] for r in got) == 1


def test_vector_groups_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 16))
    for i in range(0, 200, 5):
        x[i + 1:i + 4] = x[i] + rng.normal(scale=0.12, size=(3, 16))
    x[290] = x[291] = x[0]
    rows = [(i, [float(np.float32(v)) for v in r], 0, 0) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, rows[0][1][:8]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, node int, list int")
    got = {r["vec_id"]: r for r in vector_groups(table).collect()}
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(300)] == (close.sum(axis=1) - 1).tolist()
    group = groups(range(300), lambda a, b: close[a, b])
    assert all(got[i]["component_id"] == group[i] and got[i]["kept"] == (group[i] == i) for i in range(300))
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert vector_groups(table.limit(0)).count() == 0

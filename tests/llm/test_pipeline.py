"""Stages of the corpus preparation on small made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from arbory.llm.mixing import measured, mix_sources

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_one_row_of_repeated_ones_is_kept(spark):
    rng = random.Random(1)
    a, b, c = (words(rng, 60) for _ in range(3))
    table = documents(spark, [(4, a, "x")] * 5 + [(2, a, "x")] * 3 + [(2, a, "y"), (7, b, "x"), (None, b, "x"), (7, c, "x")])
    got = corpus_pipeline.one_of_each_group(spark, table, "")
    assert got.columns == table.columns
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == sorted([(2, a), (7, b), (7, c)])


def test_repeated_rows_are_mixed_as_often_as_planned(spark):
    rng = random.Random(2)
    rows = [(1, words(rng, 20), "x")] * 40 + [(i, words(rng, 20), s) for i, s in enumerate("xyz" * 20, 10)]
    table = documents(spark, rows)
    planned = sum(r["taken"] for r in mix_sources(measured(corpus_pipeline.by_key(corpus_pipeline.keyed(table)))).collect())
    got = Counter(r["doc_id"] for r in corpus_pipeline.source_mix(spark, table, "").collect())
    assert 20 * sum(got.values()) == planned and got[1] <= 80 and max(n for i, n in got.items() if i != 1) <= 2


def test_rows_without_an_id_are_treated_like_others(spark, scratch):
    rng = random.Random(3)
    item, clean, leaking = words(rng, 20), words(rng, 60), words(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = documents(spark, [(None, clean, "x"), (None, f"{leaking} {item}", "x"), (None, "12 !?", "x"), (5, words(rng, 60), "x")])
    texts = lambda found: {r["text"] for r in found.collect()}
    everything = texts(table)
    assert texts(corpus_pipeline.known_language(spark, table, scratch)) == everything - {"12 !?"}
    assert texts(corpus_pipeline.without_benchmark(spark, table, scratch)) == everything - {f"{leaking} {item}"}
    assert texts(corpus_pipeline.source_mix(spark, table.filter("doc_id is null and n_chars > 9"), scratch)) == {clean, f"{leaking} {item}"}

"""Typed lines, raw queue records and published lineage changelogs."""

import os

import pyarrow.parquet as pq
import pytest

from arbory.plans import ingest, published
from arbory.sources import lines as line_source
from tests import model

SEPARATORS = " \t\n\x0b\x0c\r"


def py_tokens(line):
    out, cur = [], ""
    for ch in line:
        if ch in SEPARATORS:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


def py_reason(toks):
    if not toks:
        return "blank"
    low = toks[0].lower()
    if (len(toks) == 1 and low in ("quit", "dump")) or (len(toks) == 2 and low == "dump"):
        return "command"
    if len(toks) % 2:
        return "odd_tokens"
    return None


def test_tokens_on_typed_lines(spark):
    # Made-up console input: no-break and ideographic spaces stay in tokens.
    lines = [(1, "a __root__ b a"), (2, "a b c"), (3, "a  b"), (4, ""), (5, "   "),
             (6, "x y z\r"), (7, "DUMP latest"), (8, "quit"), (9, "c　d e")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    rej = {r.line_no: (r.reason, r.n_tokens) for r in line_source.rejected_edge_lines(df).collect()}
    assert rej == {2: ("odd_tokens", 3), 4: ("blank", 0), 5: ("blank", 0), 7: ("command", 2),
                   8: ("command", 1)}
    edges = sorted(tuple(r) for r in line_source.ingest_edge_lines(df).collect())
    assert edges == [(1, 0, "a", "__root__"), (1, 1, "b", "a"), (3, 0, "a", "b"),
                     (6, 0, "x y", "z"), (9, 0, "c　d", "e")]


def test_lines_jobs_on_odd_tables(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "edge_lines.parquet")).to_pylist()
    want_rej, pairs = {}, []
    for r in rows:
        toks = py_tokens(r["line"])
        reason = py_reason(toks)
        if reason:
            want_rej[r["line_no"]] = (reason, len(toks))
        else:
            pairs += [((r["line_no"], i // 2), toks[i], toks[i + 1]) for i in range(0, len(toks), 2)]
    got = {r.line_no: (r.reason, r.n_tokens) for r in ingest.rejected_edge_lines(spark, odd_dir).collect()}
    assert got == want_rej
    got_edges = sorted(((r.line_no, r.pair_no), r.child_id, r.parent_id)
                       for r in ingest.ingest_edge_lines(spark, odd_dir).collect())
    assert got_edges == sorted(pairs)
    want = model.lineage(model.kept(pairs))
    got = {r.id: (r.lineage, r.status) for r in ingest.lineage_from_lines(spark, odd_dir).collect()}
    assert got == want


def _decode(b):
    if b is None:
        return None, True
    try:
        return b.decode("utf-8"), True
    except UnicodeDecodeError:
        return None, False


def test_record_jobs_on_odd_tables(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "edge_records.parquet")).to_pylist()
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    quarantine, edits = {}, []
    for (_, part, off), r in recs.items():
        key, kok = _decode(r["key"])
        val, vok = _decode(r["value"])
        if r["key"] is None:
            quarantine[(part, off)] = "null_key"
        elif not kok:
            quarantine[(part, off)] = "bad_key"
        elif not vok:
            quarantine[(part, off)] = "bad_value"
        else:
            edits.append((off, key, val, part))
    got = {(r.partition, r.offset): r.reason for r in ingest.edge_records_quarantine(spark, odd_dir).collect()}
    assert got == quarantine
    got = sorted((r.offset, r.child_id, r.parent_id, r.partition)
                 for r in ingest.ingest_edge_records(spark, odd_dir).collect())
    assert got == sorted(edits)
    latest = {}
    for off, c, p, part in sorted(edits):
        latest[c] = (p, part, off)
    got = {r.child_id: (r.parent_id, r.partition, r.offset)
           for r in ingest.latest_parent_per_key(spark, odd_dir).collect()}
    assert got == latest
    want = model.lineage(model.kept([(off, c, p) for off, c, p, _ in edits]))
    got = {r.id: (r.lineage, r.status) for r in ingest.lineage_from_records(spark, odd_dir).collect()}
    assert got == want


@pytest.fixture(scope="module")
def log_rows(odd_dir):
    return sorted(pq.read_table(os.path.join(odd_dir, "lineage_log.parquet")).to_pylist(), key=lambda r: r["seq"])


def _latest(rows, bound=None):
    out = {}
    for r in rows:
        if bound is None or r["seq"] <= bound:
            out[r["id"]] = (r["lineage"], r["seq"])
    return out


def _line(i, lin):
    return f"ID {i} has parents " + ("null" if lin is None else "[" + ", ".join(lin) + "]")


def test_lineage_log_jobs(spark, odd_dir, log_rows):
    latest = _latest(log_rows)
    got = {r.id: (r.lineage, r.seq) for r in published.lineage_latest(spark, odd_dir).collect()}
    assert got == latest
    bound = log_rows[(len(log_rows) - 1) // 2]["seq"]
    got = {r.id: (r.lineage, r.seq) for r in published.lineage_latest_as_of(spark, odd_dir, bound).collect()}
    assert got == _latest(log_rows, bound)
    live = {k: v for k, v in latest.items() if v[0] is not None}
    got = {r.id: (r.lineage, r.seq) for r in published.compact_lineage_log(spark, odd_dir).collect()}
    assert got == live
    got = {r.id: r.line for r in published.format_lineage(spark, odd_dir).collect()}
    assert got == {k: _line(k, v[0]) for k, v in latest.items()}
    got = [(r.seq, r.line) for r in published.lineage_history(spark, odd_dir).collect()]
    assert got == [(r["seq"], _line(r["id"], r["lineage"])) for r in log_rows]
    got = {r.id for r in published.cycle_guard(spark, odd_dir).collect()}
    assert got == {k for k, (lin, _) in live.items() if k in lin}
    audit = {}
    kids = {}
    for k, (lin, _) in live.items():
        if lin and lin[-1] != "__undef__":
            p = lin[-1]
            kids.setdefault(p, set()).add(k)
            if p in live and lin != live[p][0] + [p]:
                audit[k] = (lin, p, live[p][0])
    got = {r.id: (r.lineage, r.parent_id, r.parent_lineage)
           for r in published.lineage_consistency_audit(spark, odd_dir).collect()}
    assert got == audit
    got = {r.parent_id: r.children for r in published.child_sets_from_lineage_log(spark, odd_dir).collect()}
    assert got == {p: sorted(c) for p, c in kids.items()}


def test_redundant_publications(spark, odd_dir, log_rows):
    stats = {}
    for r in log_rows:
        s = stats.setdefault(r["id"], {"n": 0, "red": 0, "vals": set(), "prev": "none"})
        s["n"] += 1
        if s["prev"] != "none" and s["prev"] == r["lineage"]:
            s["red"] += 1
        s["prev"] = r["lineage"]
        s["vals"].add(None if r["lineage"] is None else tuple(r["lineage"]))
    got = {r.id: (r.n_records, r.n_redundant, r.n_distinct_values)
           for r in published.redundant_publications(spark, odd_dir).collect()}
    assert got == {k: (v["n"], v["red"], len(v["vals"])) for k, v in stats.items()}


def test_key_value_changelog_round_trip(spark, scratch):
    import json

    from arbory.sources.changelogs import as_key_value, read_child_transitions, write_changelog
    rows = [("a", ["r", "s"], "rooted"), ("b", None, None)]
    df = spark.createDataFrame(rows, "id string, lineage array<string>, status string")
    kv = {r.key.decode(): (None if r.value is None else json.loads(r.value.decode()))
          for r in as_key_value(df, "id", ["lineage", "status"]).collect()}
    assert kv == {"a": {"lineage": ["r", "s"], "status": "rooted"}, "b": None}
    ev = spark.createDataFrame([(1, "p", "c", True), (2, "p", "c", False), (2, "q", "c", True)],
                               "seq bigint, parent_id string, child_id string, is_add boolean")
    write_changelog(ev, scratch, 1)
    write_changelog(ev.limit(1), scratch, 2)
    write_changelog(ev.limit(1), scratch, 2)
    assert read_child_transitions(spark, scratch).count() == 4

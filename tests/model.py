"""A plain-Python model of the hierarchy rules, used as the brute-force
answer the Spark jobs are compared with. It walks parents one by one."""

from __future__ import annotations

ROOT, UNDEF = "__root__", "__undef__"


def reject(child, parent):
    if child is None:
        return "null_child"
    if child == "":
        return "empty_child"
    if child in (ROOT, UNDEF):
        return "reserved_child"
    if parent == UNDEF:
        return "undef_parent"
    return None


def kept(records):
    """records: iterable of (seq, child, parent); distinct, validated,
    null parent mapped to the root, sorted by (seq, parent)."""
    out = {(s, c, p) for s, c, p in records if reject(c, p) is None}
    return sorted(((s, c, ROOT if p is None else p) for s, c, p in out), key=lambda r: (r[0], r[2]))


def current(kept_rows):
    cur = {}
    for s, c, p in kept_rows:
        if c not in cur or (s, p) >= cur[c]:
            cur[c] = (s, p)
    return {c: p for c, (s, p) in cur.items()}


def nodes(kept_rows):
    ns = {c for _, c, _ in kept_rows}
    ns |= {p for _, _, p in kept_rows if p != ROOT}
    return ns


def lineage(kept_rows):
    """id -> (lineage or None, status)."""
    cur = current(kept_rows)
    out = {}
    for n in nodes(kept_rows):
        path, seen, x = [], {n}, n
        while True:
            p = cur.get(x)
            if p is None or p == x:
                path.append(UNDEF)
                lin = list(reversed(path))
                break
            if p == ROOT:
                lin = list(reversed(path))
                break
            if p in seen:
                lin = None
                break
            path.append(p)
            seen.add(p)
            x = p
        status = "cycle" if lin is None else ("undefined" if lin and lin[0] == UNDEF else "rooted")
        out[n] = (lin, status)
    return out


def parent_transitions(kept_rows):
    last, out = {}, []
    for s, c, p in kept_rows:
        if c == p:
            continue
        old = last.get(c)
        if old != p:
            out.append((s, c, old, p))
        last[c] = p
    return out


def child_events(kept_rows):
    out = []
    for s, c, old, new in parent_transitions(kept_rows):
        if old is not None:
            out.append((s, old, c, False))
        out.append((s, new, c, True))
    return out


def child_sets(kept_rows):
    state = {}
    for s, p, c, add in sorted(child_events(kept_rows), key=lambda e: (e[0], e[3])):
        state.setdefault(p, {})[c] = add
    return {p: sorted(c for c, m in m_.items() if m) for p, m_ in state.items()}

"""Plain single-process versions of the operators, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(ids, links):
    """Smallest reachable id of every id."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def simhash(text, size=3):
    words = VISIBLE.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def simhash_groups(docs, radius=3):
    prints = {d: simhash(t) for d, t in docs}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    links = []
    for k in range(len(ids)):
        near = np.flatnonzero(np.bitwise_count(values[:k] ^ values[k]) <= radius)
        links += [(ids[k], ids[j]) for j in near]
    group = components(ids, links)
    return {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def vector_groups(rows, least=0.93):
    by_label = defaultdict(list)
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            by_label[label].append((i, np.array(v, np.float64)))
    links = []
    for members in by_label.values():
        unit = np.array([v / np.linalg.norm(v) for _, v in members])
        links += [(members[a][0], members[b][0]) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= least, 1)), strict=True)]
    n = Counter(x for link in links for x in link)
    group = components([r[0] for r in rows], links)
    return {r[0]: (n[r[0]], group[r[0]]) for r in rows}


def unrepeated(docs, window=20):
    words = {d: VISIBLE.findall(t or "") for d, t in sorted(docs, key=lambda r: r[0])}
    seen, out = set(), {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out[d] = (len(w), sum(gone), kept)
    return out


def benchmark_hits(docs, items, size=13):
    windows = defaultdict(set)
    for item, text in items:
        w = ALPHANUMERIC.findall(lower(text))
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for d, text in docs:
        w = ALPHANUMERIC.findall(lower(text))
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        names = sorted(str(i) for i in found if i is not None)
        out[d] = (len(w), len(hit), len(names), sha(",".join(names)), bool(hit) and 20 * len(hit) >= len(w))
    return out


def certain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)

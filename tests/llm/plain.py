"""Plain single-process versions of the text operators, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


class Groups(dict):
    """Union-find that names a group by its least member."""

    def find(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self[b] = a


def near_duplicates(rows, similarity=0.75):
    sets = {}
    for doc, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    groups = Groups()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both >= similarity * len(sets[a] | sets[b]):
                groups.join(a, b)
    return sorted((d, len(s), groups.find(d), groups.find(d) == d) for d, s in sets.items())


def repeated_strings(rows, n=50):
    first, out = {}, []
    texts = [(d, (t or "").encode()) for d, t in rows]
    for d, b in texts:
        for i in range(len(b) - n + 1):
            first[b[i:i + n]] = min(d, first.get(b[i:i + n], d))
    for d, b in texts:
        gone = [False] * len(b)
        for i in range(len(b) - n + 1):
            if first[b[i:i + n]] < d:
                gone[i:i + n] = [True] * n
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def linked_vectors(rows, cosine=0.98):
    groups, unit = Groups(), {}
    for v, e, label in rows:
        groups.find(v)
        if e and label is not None and None not in e and np.isfinite(e).all() and np.any(e):
            unit[v] = (label, np.array(e) / np.linalg.norm(e))
    links = Counter()
    for a, (la, x) in unit.items():
        for b, (lb, y) in unit.items():
            if a < b and la == lb and len(x) == len(y) and x @ y >= cosine:
                links.update((a, b))
                groups.join(a, b)
    return sorted((v, links[v], groups.find(v), groups.find(v) == v) for v, _, _ in rows)


def benchmark_words(docs, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i:i + window])].add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def without_repeated_lines(rows, min_lines=3, min_words=50):
    """Texts by (doc_id, text); a window is the shortest run with enough lines or words.

    A match with an earlier place goes on both ways for as long as the lines agree.
    """
    places, solid, gone = defaultdict(list), {}, defaultdict(set)
    for row in sorted(set(rows), key=lambda r: r[0]):
        lines = [(i, x.strip(" \t\r\v\f")) for i, x in enumerate((row[1] or "").split("\n"))]
        lines = solid[row] = [x for x in lines if x[1]]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a:b + 1])
                if len(run) >= min_lines or sum(len(x.split()) for x in run) >= min_words:
                    for earlier, c in places[run]:
                        other, back, on = solid[earlier], 0, len(run)
                        while back < min(a, c) and lines[a - back - 1][1] == other[c - back - 1][1]:
                            back += 1
                        while a + on < len(lines) and c + on < len(other) and lines[a + on][1] == other[c + on][1]:
                            on += 1
                        gone[row].update(range(lines[a - back][0], lines[a + on - 1][0] + 1))
                    places[run].append((row, a))
                    break
    return sorted((r[0], r[1] if r not in gone else "\n".join(
        x for i, x in enumerate(r[1].split("\n")) if i not in gone[r])) for r in rows)

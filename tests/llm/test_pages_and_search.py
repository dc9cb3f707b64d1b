"""Page texts, the tree of conversation prefixes and ranked search against plain versions.

All pages, chat turns, documents and items here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import time

import numpy as np
import pytest

from panelcast.llm import markup, page_text, prefix_tree, ranking

PAGES = "page_id long, url string, html string"


def test_only_the_article_is_taken(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="menu">
      <nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>note</p> --><div class="top ad"><div>buy</div> now</div>
      <article><h1>A &lt;b&gt; &amp;amp; c</h1><p><b>One
        two</b>, <i>th</i>ree<br>four<p>5 < 6&nbsp;7<aside>side</aside><form>mail</form>
      <section id='comments'><article>me too</article></section><p>last</article>
      <p>more pages</p><footer>&copy;</footer></body></html>"""
    rows = [(1, "http://h/1", page), (2, None, None), (3, "http://h/3", ""), (1, "http://h/1", page),
            (4, "http://h/4", "<main><p>a</p></main><p>b"), (5, "::", "text <!-- open")]
    got = page_text.main_text(spark.createDataFrame(rows, PAGES)).collect()
    want = "A <b> &amp; c\nOne two, three four\n5 < 6 7\nlast"
    assert sorted((r.page_id, r.text) for r in got) == [(1, want), (1, want), (2, ""), (3, ""), (4, "a"), (5, "text")]


def test_unmarked_pages_lose_the_lines_of_their_neighbour(spark):
    page = lambda *lines: "".join(f"<p>{x}</p>" for x in lines)
    rows = [(1, "http://h/a/1", page("Site", "one", "Contact")), (2, "http://h/a/2?x=1", page("Site", "two", "Contact")),
            (3, "http://h/b/1", page("Shop", "three", "Contact")), (4, "http://h/b/2", page("Shop", "four", "Contact")),
            (5, "http://h/b/3", page("Shop", "four", "Contact")), (6, "http://other/a/1", page("Site", "one")),
            (7, None, page("Site", "none")), (8, "http://h/a/3", "<article>Site</article>")]
    frame = spark.createDataFrame([(*r, f"kept {r[0]}", r[0]) for r in rows], PAGES + ", host string, lines int")
    got = {r.page_id: (r.text, r.host, r.lines) for r in page_text.main_text(frame).collect()}
    want = {1: "one", 2: "two", 3: "three", 4: "four", 5: "four", 6: "Site\none", 7: "Site\nnone", 8: "Site"}
    assert got == {i: (text, f"kept {i}", i) for i, text in want.items()}


def test_marked_pages_are_compared_too(spark):
    article = lambda *lines: "<article>" + "".join(f"<p>{x}</p>" for x in lines) + "</article>"
    rows = [(1, "http://h/a/1", article("one", "quoted") + "<p>Site" + article("Most read", "storm")),
            (2, "http://h/a/2", article("two", "quoted") + "<p>Site" + article("Most read", "storm")),
            (3, "http://g/1", article("copied") + "<p>page 1"), (4, "http://g/2", article("copied") + "<p>page 2"),
            (5, None, article("alone") + article("too"))]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: "one\nquoted", 2: "two\nquoted", 3: "copied", 4: "copied", 5: "alone\ntoo"}


def test_neighbours_reach_over_range_ends(spark):
    rows = [("h" if i < 60 else "g", f"{i:03}", f"k{i:03}", ["x"]) for i in range(80)]
    got = {r.same: r.other for r in page_text.neighbours(spark.createDataFrame(rows, "host string, path string, same string, lines array<string>")).collect()}
    assert len(got) == 80
    assert all(abs(int(a[1:]) - int(b[1:])) == 1 for a, b in got.items())


@pytest.mark.parametrize("bits", [1, 20, 1 << 27])
def test_aligned_lines_are_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "TABLE_BITS", bits)
    rng = random.Random(bits)
    for _ in range(300):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = page_text.common_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(any(a[i] == y for y in rest) for i in found)


@pytest.mark.parametrize("part", ["<!-- ", "<a href='", "<a b=\"", "<p", "<script>", "<div>", "< "])
def test_long_broken_pages_are_read_in_one_pass(part):
    start = time.perf_counter()
    markup.text_blocks(part * 200_000)
    markup.visible_text(part * 200_000)
    assert time.perf_counter() - start < 5


def plain_tree(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, kids, leaves, saved = collections.defaultdict(list), collections.defaultdict(list), {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            kids[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in kids[p]) or 1
        saved[p] = sum(saved[k] for k in kids[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    ends = lambda p, m: hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)).encode()).hexdigest()
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(kids[p]), leaves[p], saved[p], ends(p, m))
                   for p, m in members.items()), key=str)


@pytest.mark.parametrize("limit", [1, 5, 1000])
def test_prefix_tree(spark, monkeypatch, limit):
    monkeypatch.setattr(prefix_tree, "MEMBERS", limit)
    monkeypatch.setattr(prefix_tree.math, "isqrt", lambda n: 1)
    rng = random.Random(limit)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["a", "bb", "é", ""]))
    convs = {c * 40_000: [turn() for _ in range(rng.randint(1, 6))] for c in range(60)}
    convs |= {7: convs[0], 8: [("user", "x" * 100)] * 300, 9: []}
    rows = [(c, i, r or None, x or None) for c, turns in convs.items() for i, (r, x) in enumerate(turns)] + [(None, 0, "user", "lost")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*convs, 9, None]], "conv_id long")
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids)
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(convs)


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_subtree_totals():
    rng = random.Random(4)
    for n in [*range(1, 9), 60]:
        parent = [rng.randint(-1, i - 1) for i in range(n)]
        values = np.array([[rng.randint(0, 9), 1] for _ in range(n)])
        want = values.copy()
        for v in reversed(range(n)):
            if parent[v] >= 0:
                want[parent[v]] += want[v]
        assert (prefix_tree.subtree_totals(parent, values) == want).all()
    line = prefix_tree.subtree_totals(list(range(-1, 20_000 - 1)), np.ones((20_000, 1), np.int64))
    assert line[:, 0].tolist() == list(range(20_000, 0, -1))


def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, length = len(counts), sum(size for *_, size in counts)
    held = collections.Counter(t for _, c, _ in counts for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        score = lambda c, size: sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                                    * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * size * n // length))) for t in words if c[t])
        best = sorted((-score(c, size), i is None, i) for i, c, size in counts)
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(best[:top]) if s < 0]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket, block", [(4096, 8 << 20), (7, 200)])
def test_ranked_documents(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranking, "BUCKET", bucket)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block)
    rng = random.Random(bucket)
    word = lambda: rng.choice(["The", "ÉTÉ", "été", "x1", "cat", "dog", "Sun", "rain"]) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.6))}"
    text = lambda n: rng.choice([" ", "-", "\n"]).join(word() for _ in range(n))
    docs = [(i, text(rng.randint(0, 80))) for i in range(300)]
    docs += [(400, docs[5][1]), (401, docs[5][1]), (402, None), (403, ""), (404, "?!"), (None, docs[6][1]), (405, text(20_000))]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(25, None), (26, "zzz"), (3, "cat"), (3, "cat"), (None, "dog sun")]
    got = ranking.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 10)


def test_nothing_to_rank(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranking.ranked_documents(docs, items).count() == 0
    assert ranking.ranked_documents(items.withColumnRenamed("item_id", "doc_id"), items.filter("false")).count() == 0

"""The text operators return what their plain versions return, odd rows included.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (components, decontamination, embedding_duplicates, huffman, language, lines, near_duplicates,
                           packing, sharding, substrings, toxicity)
from panelcast.llm.encoding import PieceEncoder, tokenizer
from panelcast.llm.text import column_bytes

from . import plain

DOCS = "doc_id long, text string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed: int, n: int = 60) -> list[tuple]:
    """Documents with shared passages, near copies, copies, a null, an empty and a long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "é", "Ko", "x", "tri", "0"]) for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    rows = []
    for i in range(n):
        own = [word() for _ in range(rng.randint(0, 60))]
        rows.append((i, rng.choice([" ", "\n"]).join(own + rng.sample(passages, rng.randint(0, 2)) + own[:3])))
    for i in range(n, n + 12):
        w = rows[rng.randint(0, n - 1)][1].split(" ")
        w[len(w) // 2] = word()
        rows.append((i, " ".join(w)))
    rows += [(n + 20, rows[3][1]), (n + 21, None), (n + 22, ""), (n + 23, " \n "), (n + 24, "a" * 500 + "b\0" * 200),
             (n + 25, " ".join(word() for _ in range(9000)))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [2048, 4])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = texts(1)
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, got.collect())) == plain.near_duplicates(rows)


def test_repeated_strings(spark):
    rows = texts(2)
    got = substrings.remove_repeated_strings(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, got.collect())) == plain.repeated_strings(rows)


@pytest.mark.parametrize("block", [1024, 8])
def test_linked_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((8, 16))
    rows = [(i, (base[i % 8] + 0.1 * rng.standard_normal(16)).tolist(), i % 2) for i in range(90)]
    rows += [(200 + i, (base[i % 8, :8] + 0.05 * rng.standard_normal(8)).tolist(), i % 2) for i in range(60)]
    rows += [(100, rows[5][1], 1), (101, None, 1), (102, [0.0] * 16, 1), (103, [float("nan")] * 16, 1),
             (104, [None] * 16, 0), (105, rows[5][1], None), (106, [], 1)]
    got = embedding_duplicates.vector_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == plain.linked_vectors(rows)


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_benchmark_words(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = texts(4)
    cut = lambda i, a, n: " ".join((rows[i][1] or "").split()[a:a + n])
    items = [(i, cut(i, i % 7, 3 + i)) for i in range(20)] + [(5, None), (6, ""), (7, cut(9, 0, 15))]
    found = decontamination.find_items(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()]
    assert sorted(got, key=str) == plain.benchmark_words(rows, items)


def test_benchmark_passages_are_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"{clean} {item}, {clean}", 7), (2, clean, 8), (3, item, 9), (4, None, 1)]
    # A column that has the name of one of the search's own stays as well.
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    kept = decontamination.remove_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_hit) for r in kept.collect()}
    assert got == {1: (f"{clean} , {clean}", 7), 2: (clean, 8), 4: (None, 1)}


def test_repeated_lines(spark):
    rng = random.Random(5)
    some = ["a", "b c", " b c", "", "d e f", "x " + "y " * 49, "z"]
    rows = [(i, "\n".join(rng.choice(some) for _ in range(rng.randint(0, 12)))) for i in range(40)] + [(50, None)]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(plain.without_repeated_lines(rows), key=str)


def test_a_match_goes_on_over_its_last_short_lines(spark):
    line = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    shared = [line("a", 20), line("b", 49), line("c", 18), line("d", 2)]
    # The first holds the match, the second holds more of it, the fourth ends it by a line of its own.
    rows = [(1, "\n".join(shared[:3])), (2, "\n".join(shared)), (3, "\n".join(["own", *shared])), (4, "\n".join([*shared, "end"]))]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: shared[3], 3: "own", 4: "end"}


@pytest.mark.parametrize("words", [0, 4])
def test_short_texts_fill_sequences(spark, words):
    rows = [(i, "a b c d"[:2 * words]) for i in range(6000)]
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(1), tokenizer_file("word_bpe_49k.json"))
    used = sorted(r.used for r in got.groupBy("sequence_id").agg(F.sum("length").alias("used")).collect())
    assert used[-1] <= 2048 and min(used[1:]) > 0.95 * 2048


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    import pyarrow as pa
    some = [t or "" for _, t in texts(6)] + ["a  b", " lead", "x \n y\n\n z  ", "é É à", "don't. it's, 12 34", "<|endoftext|> a|b.c", "Σ ΑΣ."]
    ids, count = PieceEncoder(tokenizer_file(name)).encode(*column_bytes(pa.array(some)))
    want = tokenizer(tokenizer_file(name)).encode_batch(some, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == [e.ids for e in want]


def test_coded_ids_round_trip():
    rng = np.random.default_rng(7)
    ids = (rng.pareto(0.5, 5000) % 40000).astype(np.int64)
    book = huffman.codebook(*np.unique(ids, return_counts=True))
    bits, marks = huffman.encode_ids(book, ids)
    assert (huffman.decode_ids(book, bits, marks, len(ids)) == ids).all()
    assert huffman.limited_lengths(np.array([1, 1, 2, 4, 8, 16, 32]), 3).max() == 3


def test_packed_pieces_rebuild_every_document(spark):
    rows = texts(8)
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS), path, with_ids=True).collect()
    held, room = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(held.setdefault(p.doc_id, b"")) // 4 and p.ids_crc32 == zlib.crc32(p.ids)
        held[p.doc_id] += p.ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0)
        room[p.sequence_id] = p.offset + p.length
    assert max(room.values()) <= 2048
    for doc, text in rows:
        assert np.frombuffer(held[doc], "<u4").tolist() == [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]


def test_examples_keep_all_three_limits(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(1, 90), rng.randint(0, 1) * rng.randint(0, 30)) for i in range(700)]
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=40)
    got = packing.pack_examples(spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long"), limits).collect()
    assert sorted(r.example_id for r in got) == [r[0] for r in rows]
    loss, sums = {r[0]: r[2] for r in rows}, {}
    for r in got:
        s = sums.setdefault(r.sequence_id, [0, 0, 0])
        sums[r.sequence_id] = [s[0] + r.tokens, s[1] + 1, s[2] + loss[r.example_id]]
    assert all(t <= 100 and n <= 4 and x <= 40 for t, n, x in sums.values())


def test_shards_are_even_and_keep_groups():
    rng = random.Random(10)
    sizes = [rng.randint(1, 50) for _ in range(400)]
    where = sharding.fit_into(sizes, 7)
    total = [sum(s for s, w in zip(sizes, where) if w == k) for k in range(7)]
    assert max(total) - min(total) <= 5 and sum(total) == sum(sizes)
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_disguised_toxic_words_are_found(spark):
    rng = random.Random(11)
    calm = lambda: " ".join("".join(rng.choice(["ri", "ver", "sto", "ne", "wal", "un", "der", "qui"]) for _ in range(3)) for _ in range(30))
    rows = [(i, calm() + (" grobnix " + calm() if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    scorer = toxicity.fit_scorer(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int"))
    new = [(1, "river grobnix house"), (2, "river gr0bn1x house"), (3, "see g r o b n i x here"), (4, "GROBNIIIX"), (5, calm()), (6, None), (7, "")]
    got = toxicity.with_toxicity(spark.createDataFrame(new, DOCS), scorer, "score").collect()
    assert {r.doc_id: r.score >= toxicity.THRESHOLD for r in got} == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False}


def toxic_scores(spark, rows: list[tuple], new: list[tuple]) -> dict:
    """Scores of ``new`` (doc_id, text) after fitting on ``rows`` (text, toxic)."""
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(spark.createDataFrame(new, DOCS), toxicity.fit_scorer(docs, labels), "score")
    return {r.doc_id: r.score for r in scored.collect()}


def test_toxicity_is_learned_from_two_word_texts(spark):
    rows = [(f"{'ab'[i % 2]}{'cdefg'[i % 5]} {'grobnix' if i % 3 == 0 else 'river'}", int(i % 3 == 0)) for i in range(300)]
    got = toxic_scores(spark, rows, [(1, "some grobnix"), (2, "some river")])
    assert got[1] >= toxicity.THRESHOLD > got[2]
    assert got == toxic_scores(spark, rows, [(1, "some grobnix"), (2, "some river")])


def test_copies_of_one_toxic_text_prove_little(spark):
    rng = random.Random(13)
    own = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(12))
    rows = [(own() + " grobnix" * (i % 3 == 0), int(i % 3 == 0)) for i in range(200)] + [("only copies hold this plumtart word", 1)] * 60
    got = toxic_scores(spark, rows, [(1, "a grobnix"), (2, "a plumtart")])
    assert got[1] >= toxicity.THRESHOLD > got[2]


def test_a_word_beginning_tells_by_coming_up_often(spark):
    rng = random.Random(14)
    end = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    rows = [(" ".join([end() for _ in range(20)] + ["zorpak" + end() for _ in range(5 if i % 3 == 0 else i % 2)]), int(i % 3 == 0))
            for i in range(300)]
    got = toxic_scores(spark, rows, [(1, " ".join("zorpak" + end() for _ in range(4))), (2, "zorpak" + end())])
    assert got[1] >= toxicity.THRESHOLD > got[2]


@pytest.fixture(scope="module")
def made_up_letters(spark):
    """A character model of made-up words."""
    common = "you are a very calm river house and the stone walks under green trees hello world".split()
    words = ["grobnix", "crétin", "plomber", "wortless"] * 20 + common * 40
    return toxicity.letter_model(spark.createDataFrame([(1, " ".join(words)), (2, None)], DOCS))


def restored(model, text: str) -> list[str]:
    from panelcast.llm.text import LOWER
    buf, ends = toxicity.Restorer(model).words(LOWER[np.frombuffer(text.encode(), np.uint8)], np.array([0, len(text.encode())]))
    return buf.tobytes().decode().split()


def test_disguised_words_keep_accented_letters(made_up_letters):
    assert restored(made_up_letters, "cré7in") == ["crétin"]
    assert restored(made_up_letters, "c r é t i n") == ["crétin"]


def test_spaced_out_words_come_apart(made_up_letters):
    assert restored(made_up_letters, "a g r o b n i x") == ["a", "grobnix"]
    assert restored(made_up_letters, "y o u p l o m b e r") == ["you", "plomber"]
    # Longer than any word: no word is cut in two.
    assert restored(made_up_letters, " ".join("grobnix" * 30)) == ["grobnix"] * 30


def test_substitutes_anywhere_in_a_word(made_up_letters):
    for seen, plain_word in [("wortle$$", "wortless"), ("w0r7l3$$", "wortless"), ("crét1n", "crétin"), ("calm", ""),
                             ("hello!", "hello"), ("river!!", "river"), ("2019", "")]:
        assert " ".join(restored(made_up_letters, seen)) == plain_word


def test_language_evidence(spark):
    rng = random.Random(12)
    say = lambda l: " ".join(rng.choice({"de": ["der", "und", "nicht", "haus"], "en": ["the", "and", "not", "house"]}[l]) for _ in range(40))
    docs = spark.createDataFrame([(say(l), l) for l in ("de", "en") * 20] + [("x", None)], "text string, lang string")
    page = lambda i, l, host, text: (i, f"http://{host}/p", f"<html lang='{l}'><script>the and</script><p>{text}</p></html>")
    rows = [page(i, "de", "a.example.de", say("de")) for i in range(20)] + [page(20 + i, "en", "b.example.com", say("en")) for i in range(20)]
    rows += [page(50, "en", "a.example.de", say("de")), (51, "http://a.example.de/x", None), (52, None, None), (53, "http://[", "")]
    got = {r.page_id: r.lang for r in language.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert all(got[i] == ("de" if i < 20 else "en") for i in range(40)) and got[50] == got[51] == "de" and len(got) == 44


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.near_duplicate_components(docs).count() == 0
    assert substrings.remove_repeated_strings(docs).count() == 0
    assert lines.remove_repeated_lines(docs, counts=True).count() == 0
    assert decontamination.remove_items(docs, items).count() == 0
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert toxicity.with_toxicity(docs, toxicity.fit_scorer(docs, labels)).count() == 0
    assert embedding_duplicates.vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    rows = spark.createDataFrame([], "group long, size long, spread long")
    assert sharding.shard_by_bytes(rows).count() == 0
    book = huffman.codebook(np.zeros(0, np.int64), np.zeros(0, np.int64))
    tokens = huffman.token_rows(docs, tokenizer_file("byte_bpe_50k.json"), 2)
    assert huffman.read_chunks(huffman.write_chunks(tokens, book), book).count() == 0


@pytest.mark.parametrize("links, rounds", [([(1, 5), (2, 2), (9, 1), (3, 7)], 0), ([(1, 2), (2, 3), (4, 3), (8, 9)], 2)])
def test_components_stop_once_all_links_are_stars(spark, monkeypatch, links, rounds):
    written = []
    keep = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or keep(df, name))
    got = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({1: 1, 5: 1, 9: 1, 3: 3, 7: 3} if not rounds else {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8})
    assert written.count("small_star") == rounds

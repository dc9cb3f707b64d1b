"""The cleaning stages on a small corpus with odd rows.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.tables import stored

# Names that the stages use themselves.
CLASHING = ["_doc", "_runs", "doc", "n_hit", "_toxicity", "repeated_row"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(20)
    say = lambda n: " ".join("".join(rng.choice(["ri", "ver", "sto", "ne", "wal", "un"]) for _ in range(4)) for _ in range(n))
    clean = {i: say(60) for i in range(100)}
    toxic = {i: say(20) + " grobnix " + say(20) for i in range(100, 150)}
    item, passage = say(14), "\n".join(say(25) for _ in range(3))
    rows = [*clean.items(), *toxic.items(),
            (200, clean[1]), (201, clean[2] + " end"), (2, clean[2]), (2, clean[2]),
            (210, f"{say(30)}\n{passage}"), (211, f"{say(30)}\n{passage}\n{say(30)}"),
            (220, f"{say(40)} {item} {say(40)}"), (230, None), (231, ""), (None, say(30)), (None, None)]
    rows += rows[-2:]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, *range(len(CLASHING))) for r in rows],
                                 "doc_id long, text string, " + ", ".join(f"{c} int" for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in [*clean, *toxic]] + [(None, 1), (5, None)], "doc_id long, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, clean, passage, item


def test_each_stage_keeps_clean_documents_and_all_columns(spark, corpus):
    folder, clean, passage, item = corpus
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns
        assert out.filter(" or ".join(f"not {c} <=> {i}" for i, c in enumerate(CLASHING))).count() == 0
        docs, after[name] = out, sorted(((r.doc_id, r.text) for r in out.select("doc_id", "text").collect()), key=str)
    ids = {name: {i for i, _ in rows} for name, rows in after.items()}
    assert not ids["toxicity"] & set(range(100, 150)) and set(clean) <= ids["toxicity"]
    texts = dict(after["line dedup"])
    assert passage in texts[210] and passage not in texts[211] and texts[200] == ""
    left = [i for i, _ in after["near duplicates"]]
    assert left.count(2) == 1 and left.count(None) == 2 and 201 not in left
    texts = dict(after["decontamination"])
    assert item not in texts[220] and all(texts[i] == t for i, t in clean.items())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids["decontamination"]

"""Clean a text corpus and pack it for training, stage by stage.

Each stage takes the documents that its predecessor kept, as a stored table, and
returns the documents it keeps.  The last one returns packed sequences.  Tables
that a stage needs besides (labels, benchmark) come from the corpus folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontamination, lines, near_duplicates, packing, toxicity
from panelcast.llm.tables import corpus_table, free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    scorer = toxicity.fit_scorer(docs, corpus_table(spark, sf_dir, "labels"))
    score = free_name(docs, "_toxicity")
    return toxicity.with_toxicity(docs, scorer, score).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Of rows with the same doc_id and text one stays.  Rows without a doc_id are
    compared with each other only, by their whole text.
    """
    dropped = near_duplicates.near_duplicate_components(docs.select("doc_id", "text")).filter("not kept").select("doc_id")
    kept = docs.join(stored(dropped.distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)
    # Only rows that may have been delivered repeatedly are shuffled with their texts.
    row = F.xxhash64("doc_id", "text")
    repeated = stored(docs.groupBy(row.alias("repeated_row")).agg(F.count("*").alias("n")).filter("n > 1").select("repeated_row"), "repeated")
    same = row == repeated["repeated_row"]
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontamination.remove_items(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

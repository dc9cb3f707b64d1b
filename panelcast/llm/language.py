"""Language of web pages by Bayesian fusion of four kinds of evidence.

1. The visible text: byte 4-gram likelihoods learned from documents of known
   language.
2. The language that the markup declares.
3. The suffix of the address (``de``, ``com``).
4. The host: what its other pages are in, smoothed towards its domain and that
   towards all pages.

How far 2 to 4 can be trusted is not assumed but counted: grouped sums over all
pages of the languages that their texts alone suggest.

A page without text is judged by the rest, one without anything by the overall
shares.  If no document has a language, no page gets one.  Null addresses and markup count as missing evidence.  Every row is
returned, repeated ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .markup import visible_text
from .tables import corpus_table, stored
from .text import LOWER, column_bytes, slices

BUCKETS = 1 << 16
GRAM = 4
# Overlapping grams repeat each other's evidence; a text counts as so much of its sum.
WEIGHT = 0.25
# Pages that a domain or a host needs to weigh as much as the level above it.
DOMAIN_STRENGTH, HOST_STRENGTH = 10.0, 5.0

_HTML = re.compile(r"<html\b[^>]*", re.I)
_DECLARED = re.compile(r"\blang\s*=\s*[\"']?\s*([a-z]{2,3})", re.I)


def gram_buckets(buf: np.ndarray) -> np.ndarray:
    """Bucket of the 4-gram that starts at each byte but the last three; digits count as spaces."""
    x = LOWER[buf].astype(np.uint32)
    x[(x < 65) | ((x > 90) & (x < 97))] = 32
    n = max(0, len(x) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for k in range(GRAM):
        code = code * np.uint32(0x9E3779B1) + x[k:n + k]
    return (code * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the log share of every gram bucket in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch, buf, offs in slices(batches):
            lang = np.array(batch.column("lang").to_pylist(), object)
            grams = gram_buckets(buf)
            of = np.repeat(np.arange(len(lang)), np.diff(offs))[:len(grams)]
            for name in set(lang):
                got = np.bincount(grams[(lang == name)[of]], minlength=BUCKETS)
                total[name] = total.get(name, 0) + got
        for name, n in total.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "bucket": pa.array(seen), "n": pa.array(n[seen])})

    # At most BUCKETS rows a language.
    got = docs.filter("lang is not null").select("lang", "text").mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(got["lang"].unique())
    n = np.full((len(names), BUCKETS), 0.5)
    n[np.searchsorted(names, got["lang"]), got["bucket"].to_numpy(np.int64)] += got["n"].to_numpy(float)
    return names, np.log(n / n.sum(axis=1, keepdims=True))


def page_evidence(pages: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, declared, suffix, domain, host, likelihood): one log likelihood a language."""
    held = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in slices(batches, "html"):
            texts, declared, hosts = [], [], []
            for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
                tag = _HTML.search(page or "")
                found = tag and _DECLARED.search(tag[0])
                declared.append(found[1].lower() if found else None)
                texts.append(visible_text(page or ""))
                hosts.append(host_of(url))
            buf, offs = column_bytes(pa.array(texts, pa.string()))
            grams = gram_buckets(buf)
            total = np.zeros((len(texts), len(names)))
            for i in range(len(names)):
                sums = np.concatenate([[0.0], np.cumsum(held.value[i][grams])])
                end = np.clip(offs[1:] - GRAM + 1, offs[:-1], len(grams))
                start = np.minimum(offs[:-1], end)
                total[:, i] = WEIGHT * (sums[end] - sums[start])
            parts = [h.split(".") if h else [] for h in hosts]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "declared": pa.array(declared, pa.string()),
                "suffix": pa.array([p[-1] if p else None for p in parts], pa.string()),
                "domain": pa.array([".".join(p[-2:]) or None for p in parts], pa.string()),
                "host": pa.array(hosts, pa.string()), "likelihood": pa.array(list(total), pa.list_(pa.float64()))})

    return pages.select("page_id", "url", "html").mapInArrow(
        read, "page_id long, declared string, suffix string, domain string, host string, likelihood array<double>")


def host_of(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname or None
    except ValueError:
        return None


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, lang, confidence, text_lang, declared) of every page."""
    names, model = text_model(docs)
    if not names:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"),
                            F.lit(None).cast("string").alias("text_lang"), F.lit(None).cast("string").alias("declared"))
    size = len(names)
    seen = stored(page_evidence(pages, names, model), "page_evidence")
    best = F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1
    has_text = F.array_max("likelihood") < 0
    seen = seen.withColumn("guess", F.when(has_text, best))
    votes = lambda: F.array(*[F.count_if(F.col("guess") == i).cast("double") for i in range(size)])
    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    scaled = lambda a, by: F.transform(a, lambda x: x * by)
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    everywhere = np.array(seen.agg(votes()).first()[0]) + 1.0
    share = everywhere / everywhere.sum()
    overall = F.array(*map(F.lit, share.tolist()))
    # How often pages of a language carry a value, against its share of all pages.
    def sign(column: str) -> DataFrame:
        counts = seen.filter(F.col(column).isNotNull()).groupBy(column).agg(votes().alias("v"))
        kept = F.zip_with("v", overall, lambda v, p: F.log((v + p) / p))
        return stored(counts.select(column, kept.alias(f"{column}_sign")), f"{column}_signs")

    domains = stored(seen.filter("domain is not null").groupBy("domain").agg(votes().alias("domain_votes")), "domain_votes")
    hosts = stored(seen.filter("host is not null").groupBy("host").agg(votes().alias("host_votes")), "host_votes")
    nothing = F.array(*[F.lit(0.0)] * size)
    own = F.array(*[F.when(F.col("guess") == i, 1.0).otherwise(0.0) for i in range(size)])
    # A page is no evidence for itself.
    others = lambda column: F.zip_with(F.coalesce(column, own), own, lambda n, o: n - o)
    smoothed = lambda counts, prior, strength: F.transform(
        plus(counts, scaled(prior, strength)), lambda x: x / (total(counts) + strength))
    joined = seen.join(sign("declared"), "declared", "left").join(sign("suffix"), "suffix", "left") \
        .join(domains, "domain", "left").join(hosts, "host", "left") \
        .withColumn("domain_prior", smoothed(others("domain_votes"), overall, DOMAIN_STRENGTH)) \
        .withColumn("prior", smoothed(others("host_votes"), F.col("domain_prior"), HOST_STRENGTH))
    score = plus(plus("likelihood", F.transform("prior", lambda p: F.log(p))),
                 plus(F.coalesce("declared_sign", nothing), F.coalesce("suffix_sign", nothing)))
    name = lambda index: F.element_at(F.array(*map(F.lit, names)), index)
    return joined.withColumn("score", score).withColumn("top", F.array_max("score")).select(
        "page_id", name(F.array_position("score", F.col("top")).cast("int")).alias("lang"),
        (1 / total(F.transform("score", lambda x: F.exp(x - F.col("top"))))).alias("confidence"),
        name(F.col("guess") + 1).alias("text_lang"), "declared")


def web_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page in ``pages``, learned from ``documents``."""
    return page_languages(corpus_table(spark, data_dir, "pages"), corpus_table(spark, data_dir, "documents"))

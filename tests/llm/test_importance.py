"""Tests for importance resampling."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeweave.llm import importance, queries
from citeweave.llm.rows import uniform
from tests.llm.corpora import documents, make_edge_case_records
from tests.support import assert_rows_equal, rows


def test_weights_match_ngram_likelihood_ratio(spark):
    rng, num_buckets = random.Random(0), 1 << 20
    texts = [
        " ".join(rng.choices("abcd" if doc_id % 2 else "cdef", k=30))
        for doc_id in range(20)
    ]

    def extract_ngrams(text):
        return [*text.split(), *zip([None, *text.split()], text.split())]

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[::2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + 0.001 * num_buckets * raw_prob)
            / (target_counts.total() + 0.001 * num_buckets)
            / raw_prob
        )

    options = {"buckets": num_buckets, "smoothing": 0.001, "common_length": None}
    result = importance.resample(
        documents(spark, texts), documents(spark, texts[::2]), 0.5, **options
    ).collect()
    expected = {
        doc_id: sum(map(log_ratio, extract_ngrams(text)))
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.log_weight for row in result} == pytest.approx(expected)
    assert sorted(row.doc_id for row in result if row.kept) == list(range(0, 20, 2))


def mix_hash(value):
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]:
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_buckets(text, num_buckets):
    """Yield the hash buckets of a text's unigrams and bigrams, one token at a time."""
    previous_hash = 1
    for token in re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", text.encode().lower()
    ):
        first_chunk, *tail_chunks = (
            int.from_bytes(token[offset : offset + 8], "little")
            for offset in range(0, len(token), 8)
        )
        tail_hash = sum(
            mix_hash(chunk ^ mix_hash(position))
            for position, chunk in enumerate(tail_chunks, 1)
        )
        token_hash = (mix_hash(first_chunk) + len(token) + tail_hash) % 2**64
        yield from (
            value % 2**64 * num_buckets >> 64
            for value in (token_hash, mix_hash(previous_hash) + token_hash)
        )
        previous_hash = token_hash


def test_query_matches_reference_gumbel_top_k(spark, small_dir):
    docs = (
        queries.read(spark, small_dir, "documents")
        .withColumn("draw", uniform(0, "doc_id", "text"))
        .collect()
    )
    labels = queries.read(spark, small_dir, "labels").collect()
    num_buckets = 1 << 16
    buckets_by_doc = {
        row.doc_id: list(reference_buckets(row.text, num_buckets)) for row in docs
    }
    target_ids = {row.doc_id for row in labels if row.quality and not row.toxic}
    raw_counts, target_counts = (
        Counter(bucket for doc_id in ids for bucket in buckets_by_doc[doc_id])
        for ids in (buckets_by_doc, target_ids)
    )
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / raw_total
        return math.log(
            (target_counts[bucket] + num_buckets * raw_prob) / target_total / raw_prob
        )

    log_weights = {
        doc_id: sum(map(log_ratio, buckets)) * 256 / (len(buckets) / 2)
        for doc_id, buckets in buckets_by_doc.items()
    }
    ranked = sorted(
        docs, key=lambda row: math.log(-math.log(row.draw)) - log_weights[row.doc_id]
    )
    sample_size = round(len(docs) * sum(row.quality for row in labels) / len(labels))
    expected = [
        (row.doc_id, rank, rank <= sample_size, log_weights[row.doc_id])
        for rank, row in enumerate(ranked, 1)
    ]
    assert_rows_equal(
        queries.quality_resampling(spark, small_dir).select(
            "doc_id", "rank", "kept", "log_weight"
        ),
        expected,
    )


def test_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "uniform", lambda *_: F.lit(0.5))
    docs = documents(spark, [(doc_id, "the same text") for doc_id in (None, 9, 2, 5)])
    result = importance.resample(docs, docs, 0.5).select("doc_id", "rank", "kept")
    assert_rows_equal(
        result, [(2, 1, True), (5, 2, True), (9, 3, False), (None, 4, False)]
    )


def test_samples_documents_in_proportion_to_weights(spark):
    docs = documents(spark, ["a", "b"] * 20_000)
    target = documents(spark, ["a", "a", "b"] * 100)
    result = importance.resample(docs, target, 0.02, smoothing=1e-6, common_length=None)
    sample_counts = Counter(row.doc_id % 2 for row in result.filter("kept").collect())
    assert sample_counts.total() == 800
    assert sample_counts[0] / 800 == pytest.approx(0.8, abs=0.05)
    repartitioned_result = importance.resample(
        docs.repartition(3), target, 0.02, smoothing=1e-6, common_length=None
    )
    assert rows(result) == rows(repartitioned_result)


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels = (
        queries.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    target = docs.join(
        labels.filter("quality = 1 AND doc_id % 3 != 0"), "doc_id", "left_semi"
    )
    held_out = importance.resample(docs, target, 0.855).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = importance.resample(odd_docs, no_docs, 1.0).collect()
    assert sorted(row.rank for row in result) == list(
        range(1, len(make_edge_case_records()) + 1)
    )
    assert Counter(row.doc_id for row in result if not row.kept) == Counter(
        [1, 2, 3, None]
    )
    assert all(
        row.log_weight == pytest.approx(0, abs=1e-9) for row in result if row.kept
    )
    assert importance.resample(no_docs, odd_docs, 0.5).isEmpty()

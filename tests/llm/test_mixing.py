"""Tests for mixing sources according to target weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeweave.llm import mixing, queries
from citeweave.llm.rows import uniform
from tests.llm.corpora import documents, make_edge_case_records, split_words
from tests.support import assert_rows_equal, make_df, rows


def make_weights_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weight double")


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_on_target(mixed, records):
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(split_words(text))
    result = mixed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    ).collect()
    word_counts = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in records
    )
    assert Counter((row.doc_id, row.size) for row in result) == word_counts
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in result
    )
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_each_source_is_within_half_a_document_of_target(spark, medium_dir):
    records = (
        queries.read(spark, medium_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_on_target(queries.source_mixing(spark, medium_dir), records)


def expected_pareto_copies(sizes, draws, target):
    """Return the number of copies of each document under Pareto sampling.

    Every document gets the same base number of copies. Documents then get one extra copy in ascending odds-ratio
    order, as long as that brings the total closer to the target.
    """
    base_copies, fraction = divmod(target / sum(sizes.values()), 1)
    priorities = {doc_id: math.log1p(size) for doc_id, size in sizes.items()}
    mean = sum(priorities[doc_id] * size for doc_id, size in sizes.items()) / sum(
        sizes.values()
    )
    slope = min(
        fraction / mean, (1 - fraction) / max(max(priorities.values()) - mean, 1e-300)
    )

    def odds_ratio(doc_id):
        inclusion_prob = min(fraction + slope * (priorities[doc_id] - mean), 1)
        return (
            draws[doc_id]
            / (1 - draws[doc_id])
            * (1 - inclusion_prob)
            / max(inclusion_prob, 1e-300)
        )

    copies = dict.fromkeys(sizes, int(base_copies))
    remaining = target - base_copies * sum(sizes.values())
    for doc_id in sorted(sizes, key=odds_ratio):
        if sizes[doc_id] / 2 > remaining:
            break
        copies[doc_id] += 1
        remaining -= sizes[doc_id]
    return copies


def test_query_matches_reference_pareto_sampling(spark, medium_dir):
    docs = (
        queries.read(spark, medium_dir, "documents")
        .withColumn("draw", uniform(0, "doc_id", "text"))
        .collect()
    )
    draws = {row.doc_id: row.draw for row in docs}
    sizes = {row.source: {} for row in docs}
    for row in docs:
        sizes[row.source][row.doc_id] = len(split_words(row.text))
    targets = expected_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    )
    expected = [
        row
        for source, doc_sizes in sizes.items()
        for row in expected_pareto_copies(doc_sizes, draws, targets[source]).items()
    ]
    assert_rows_equal(
        queries.source_mixing(spark, medium_dir).select("doc_id", "copies"), expected
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] * 10 + ["b"] * 28 + ["c"] * 57 + ["unweighted"] * 5
    docs = documents(
        spark, [(doc_id, "word", "en", source) for doc_id, source in enumerate(sources)]
    )
    mixed = mixing.mix(docs, make_weights_df(spark, a=1.0, b=1.0, c=1.0), total=1.5)
    assert_rows_equal(
        mixed.groupBy("source", "target").agg(F.sum("taken"), F.min("copies")),
        [
            ("a", 20.0, 20, 2),
            ("b", 56.0, 56, 2),
            ("c", 74.0, 74, 1),
            ("unweighted", 0.0, 0, 0),
        ],
    )


def test_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    rng = random.Random(0)
    docs = documents(spark, [str(rng.random()) for _ in range(12_000)])
    options = {"total": 1.3, "size": F.lit(1), "priority": F.col("doc_id") % 3 + 1}
    mixed = mixing.mix(docs, make_weights_df(spark, web=1.0), **options)
    assert mixed.agg(F.sum("copies")).first()[0] == 15_600
    inclusion_rates = rows(mixed.groupBy("inclusion").agg(F.avg("copies") - 1))
    assert inclusion_rates == [
        (pytest.approx(prob), pytest.approx(prob, abs=0.02))
        for prob in (0.15, 0.3, 0.45)
    ]
    repartitioned = mixing.mix(
        docs.repartition(5), make_weights_df(spark, web=1.0), **options
    )
    assert rows(mixed.select("doc_id", "copies")) == rows(
        repartitioned.select("doc_id", "copies")
    )


def test_edge_case_rows(spark, odd_docs, no_docs):
    extra_records = [
        (60, "", "en", "empty"),
        (61, "a b", "en", "\U0001f600"),
        (62, "a b c", "en", "Ａ"),
        (63, "a", "en", "Z"),
    ]
    docs = odd_docs.unionByName(
        documents(spark, extra_records), allowMissingColumns=True
    )
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, (3, 1, 2)), total=1.5)
    assert_on_target(
        mixed,
        [
            (doc_id, text, source)
            for doc_id, text, _, source in make_edge_case_records() + extra_records
        ],
    )
    assert mixing.mix(no_docs, mixing.cyclic_weights(no_docs, (3, 1, 2))).isEmpty()

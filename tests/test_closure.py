"""Tests for closure semantics on small graphs with known results, and for the query plans that compute it."""

import random

import pytest

from citeweave import CitationGraph
from citeweave.models.future_citations import predict_citations
from citeweave.operators import closure, strategies
from citeweave.operators.triplets import find_shared_references, triplets
from citeweave.queries.inputs import load_citation_graph
from citeweave.sources import keyed_table
from citeweave.studies import closure_breakdowns, similarity
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    make_graph,
    get_physical_plan,
    rows,
)

# Each case lists the edges, then the expected counts of closed edges, distinct edges, raw edges and triplets.
KNOWN_GRAPHS = {
    "one of four references": ("1>2 1>3 1>4 1>5 2>3", 1, 5, 5, 1),
    "two witnesses count once": ("1>2 1>3 1>4 2>4 3>4", 1, 5, 5, 2),
    "repeats": ("1>2 1>2 1>3 1>3 2>3", 1, 3, 5, 1),
    "citing paper cites itself": ("1>1 1>2", 2, 2, 2, 2),
    "cited paper cites itself": ("1>2 2>2", 2, 2, 2, 2),
    "mutual": ("1>2 2>1", 0, 2, 2, 0),
    "ring": ("1>2 2>3 3>1", 0, 3, 3, 0),
    "complete order": ("1>2 1>3 1>4 1>5 2>3 2>4 2>5 3>4 3>5 4>5", 6, 10, 10, 10),
    "empty": ("", 0, 0, 0, 0),
}


def random_edges(seed, nodes=25, count=140):
    rng = random.Random(seed)
    return [
        (int(nodes * rng.random() ** 2), int(nodes * rng.random() ** 2))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", KNOWN_GRAPHS)
def test_known_graphs(spark, name):
    edges, closed_count, distinct_count, raw_count, triplet_count = KNOWN_GRAPHS[name]
    graph = make_graph(spark, edges)
    rates = (
        (closed_count / distinct_count, closed_count / raw_count)
        if raw_count
        else (None, None)
    )
    assert rows(closure.closure_summary(graph))[0] == (
        "with_self",
        closed_count,
        distinct_count,
        raw_count,
        *rates,
    )
    assert triplets(graph).count() == triplet_count


def test_paper_closure_rate_is_fraction_of_closed_references(spark):
    papers = make_df(spark, [(1,), (3,)], "paper_id BIGINT")
    rates = closure.closure_by_paper(
        make_graph(spark, "1>2 1>3 1>4 1>5 2>3"), papers, keep_unlisted=True
    )
    assert_rows_equal(rates, [(1, 1, 4, 0.25), (2, 0, 1, 0.0), (3, 0, 0, None)])


@pytest.mark.parametrize("strategy", strategies.STRATEGIES)
def test_strategy_matches_brute_force(spark, tiny_limits, strategy):
    edges = random_edges(seed=strategy)
    actual = strategies.find_closed_edges(make_graph(spark, edges), strategy)
    assert set(rows(actual)) == brute_force.closed_edges(edges)


def test_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="Unknown strategy"):
        closure.compute_closure_totals(make_graph(spark, "1>2"), strategy="guess")


def test_intersects_medium_length_adjacency_lists(spark):
    edges = set(random_edges(seed=1, nodes=200, count=4000))
    assert max(map(len, brute_force.successors(edges).values())) > 100
    actual = closure.get_closed_edges_with_witnesses(make_graph(spark, edges)).select(
        "src", "dst"
    )
    assert_rows_equal(actual, brute_force.closed_edges(edges))


def test_finds_shared_references_for_arbitrary_pairs(spark, tiny_limits):
    edges = random_edges(seed=2)
    pairs = set(random_edges(seed=3))
    references = brute_force.successors(edges)
    actual = find_shared_references(
        make_graph(spark, edges), make_df(spark, pairs, "a BIGINT, b BIGINT")
    )
    assert_rows_equal(
        actual, [(a, b, c) for a, b in pairs for c in references[a] & references[b]]
    )


def test_hub_with_high_in_and_out_degree_scales_linearly(spark):
    """The hub has ten billion two-hop paths, so this test only finishes if they are never materialized."""
    size = 100_000
    citer_edges = spark.range(1, size + 1).selectExpr(
        "id AS src", "explode(array(0L, -id)) AS dst"
    )
    graph = CitationGraph(
        citer_edges.union(spark.range(1, size + 1).selectExpr("0L", "-id"))
    )
    assert_rows_equal(closure.compute_closure_totals(graph), [(size, 3 * size, 1 / 3)])
    assert_rows_equal(
        closure_breakdowns.closure_probability(graph),
        [(1, size * size, size, 1 / size)],
    )
    suggested = similarity.suggest_missing_citations(graph, count=1)
    assert_rows_equal(
        suggested.groupBy("dst").count(), [(-size, size - 1), (1 - size, 1)]
    )
    assert similarity.related_papers(graph).isEmpty()


def test_hubs_with_shared_references_scale_linearly(spark):
    """Hubs 1 and 2 cite the same papers and hub 3 cites half of them; enumerating pairs would take billions of rows."""
    size = 30_000
    hub_edges = spark.range(-size, 0).selectExpr(
        "explode(sequence(1L, IF(id % 2 = 0, 3L, 2L))) AS src", "id AS dst"
    )
    graph = CitationGraph(
        hub_edges.union(
            spark.range(10, 10 + size).selectExpr("id", "explode(array(1L, 2L, 3L))")
        )
    )
    half_pair_count = size * size // 2
    assert_rows_equal(
        closure_breakdowns.closure_probability(graph),
        [(2, half_pair_count, 0, 0.0), (3, half_pair_count, 0, 0.0)],
    )

    suggested = (
        similarity.suggest_missing_citations(graph, count=2)
        .groupBy("place", "dst", "path_count")
        .count()
    )
    assert_rows_equal(suggested, [(1, -size, 3, size), (2, 2 - size, 3, size)])
    related = (
        similarity.related_papers(graph, count=1)
        .filter("paper_id < 0")
        .groupBy("related_id", "co_citers")
        .count()
    )
    assert_rows_equal(
        related,
        [
            (-size, 3, size // 2 - 1),
            (1 - size, 2, size // 2 - 1),
            (2 - size, 3, 1),
            (3 - size, 2, 1),
        ],
    )
    predicted = predict_citations(graph, count=1, examples_per_feature=2).filter(
        "src >= 10"
    )
    assert_rows_equal(predicted.groupBy("dst").count(), [(-size, size)])


def test_closure_scan_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(
        closure.closure_summary(load_citation_graph(spark, small_dir))
    )
    assert plan.count("FileScan") == plan.count(
        "ReadSchema: struct<src:bigint,dst:bigint>"
    )
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


def test_merge_join_does_not_shuffle_bucketed_table(spark, tmp_path):
    papers = make_df(
        spark,
        [("1", ["2", "3"]), ("2", ["3", "3"]), ("3", [])],
        "id STRING, refs ARRAY<STRING>",
    )
    bucketed = keyed_table.unpack_refs(
        keyed_table.write_buckets(keyed_table.pack_refs(papers), str(tmp_path), 8)
    )
    pairs = strategies.two_hop_merge(CitationGraph.from_papers(papers), bucketed)
    assert get_physical_plan(pairs).count("Exchange") == 1
    assert_rows_equal(pairs, [("1", "3"), ("1", "3")])

"""Tests that related-paper results are exact for any reference list length and that task sizes stay bounded."""

import random
from collections import Counter
from itertools import permutations

import pytest

from citeweave import CitationGraph, session
from citeweave.studies import similarity
from tests import brute_force
from tests.support import assert_rows_equal, make_graph, recorded_stages


def expected_related_papers(edges, top_k):
    edges = {(src, dst) for src, dst in edges if None not in (src, dst) and src != dst}
    in_degree = Counter(dst for _, dst in edges)
    cocitations = Counter(
        pair
        for refs in brute_force.successors(edges).values()
        for pair in permutations(refs, 2)
    )
    scored = [
        (b, c, n, n / (in_degree[b] + in_degree[c] - n))
        for (b, c), n in cocitations.items()
        if n >= 2
    ]
    for paper in in_degree:
        candidates = sorted(
            (row[1:] for row in scored if row[0] == paper),
            key=lambda row: (-row[2], row[0]),
        )
        yield from (
            (paper, rank, *candidate)
            for rank, candidate in enumerate(candidates[:top_k], 1)
        )


def make_disjoint_reference_lists(spark, num_papers, refs_per_paper):
    return spark.range(num_papers * refs_per_paper).selectExpr(
        f"-1 - id DIV {refs_per_paper} AS src", "2 * id AS dst"
    )


@pytest.mark.parametrize("count", [1, 10])
def test_overlapping_long_and_short_lists_with_nulls_and_duplicates(
    spark, tiny_limits, count
):
    rng = random.Random(count)
    lengths = [30, 25, 20, 12, 9, 8, *[4] * 20]
    edges = [
        (src, dst)
        for src, length in enumerate(lengths)
        for dst in rng.sample(range(60), length)
    ]
    edges += [
        *edges[::7],
        (None, 1),
        (None, 2),
        (1, None),
        (2, None),
        (None, None),
        (3, 3),
    ]
    assert_rows_equal(
        similarity.related_papers(make_graph(spark, edges), count),
        expected_related_papers(edges, count),
    )


@pytest.mark.parametrize("edges", [[], [(1, 1), (None, 2), (2, None)]])
def test_graph_without_valid_edges_has_no_related_papers(spark, edges):
    related_df = similarity.related_papers(make_graph(spark, edges))
    assert related_df.sparkSession is spark and related_df.isEmpty()


def test_symmetric_pairs_are_shuffled_once_even_with_long_list(spark):
    long_list_df = spark.range(3000).selectExpr("-1000L AS src", "100000 + id AS dst")
    with recorded_stages(spark) as stages:
        assert not similarity.related_papers(
            CitationGraph(
                make_disjoint_reference_lists(spark, 20, 200).union(long_list_df)
            )
        ).collect()
    assert max(stage.shuffleWriteRecords() for stage in stages) < 0.6 * 20 * 200 * 199


def test_task_count_scales_with_pair_count_regardless_of_session_config(spark):
    graph = CitationGraph(make_disjoint_reference_lists(spark, 500, 100))
    # Force a shuffle join, as on a large graph. A broadcast join would generate the pairs in the scan tasks.
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.temporary_settings(spark, settings), recorded_stages(spark) as stages:
        assert not similarity.related_papers(graph).collect()
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 500_000
    )
    assert (
        max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages)
        <= 500_000
    )

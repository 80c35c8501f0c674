"""Test iterative graph algorithms against pure-Python reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from citeweave.network import cohesion, communities, components, shortcuts
from citeweave.network.messaging import network
from tests import brute_force
from tests.support import assert_rows_equal, fetch_rows, make_df, make_graph, rows


def fetch_paper_ids(data_dir):
    return {
        paper_id for (paper_id,) in fetch_rows(data_dir, "SELECT paper_id FROM papers")
    }


def test_iteration_does_not_modify_caller_session_config(spark):
    original_conf = spark.conf.getAll
    with network(spark.range(3).selectExpr("id", "id + 1 AS to")) as chain:
        assert spark.conf.getAll == original_conf
        assert chain.save(chain.send(spark.range(1))).frame.sparkSession is spark


def test_iteration_survives_adjacency_list_cache_eviction(spark):
    def step(state_df):
        spark.catalog.clearCache()
        return chain.send(state_df, keep=False).select("id")

    with network(spark.range(6).selectExpr("id", "id + 1 AS to")) as chain:
        assert_rows_equal(
            chain.settle(spark.range(1), step, "id < 6", steps_per_save=2), [(6,)]
        )


def test_long_chain_is_single_connected_component(spark):
    components_df = components.find_weakly_connected_components(
        make_graph(spark, pairwise(range(2000))), make_df(spark, [], "paper_id BIGINT")
    )
    assert_rows_equal(components_df, [(paper, 0, 2000) for paper in range(2000)])


def test_cycles_linked_in_one_direction_are_separate_components(spark):
    cycle_edges = [*pairwise(range(20, 40)), (39, 20)]
    other_edges = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 4),
        (6, 7),
        (7, 20),
        (8, 8),
        (8, 1),
    ]
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (4, 4, 3),
        (5, 4, 3),
        (6, 4, 3),
        *((paper, 20, 20) for paper in range(20, 40)),
    ]
    assert_rows_equal(
        components.find_citation_cycles(make_graph(spark, cycle_edges + other_edges)),
        expected,
    )


def test_detours_cover_each_length_and_exclude_direct_edge(spark):
    graph = make_graph(
        spark,
        "1>2 2>3 3>4 4>5 5>6 1>3 3>6 10>11 11>12 12>13 13>14 10>14 20>21 21>20 21>22 22>20 20>20",
    )
    detour_lengths = {
        (src, dst): length
        for src, dst, length in rows(shortcuts.find_shortest_detours(graph))
    }
    assert len(detour_lengths) == 16
    expected = {(1, 3): 2, (3, 6): 3, (10, 14): 4, (21, 20): 2}
    assert {
        edge: length for edge, length in detour_lengths.items() if length
    } == expected


def test_detours_match_brute_force_search(spark, tiny_limits):
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(70), 2)) for _ in range(130)} | {
        (n, 0) for n in range(1, 70, 4)
    }
    edges |= {(dst, src) for src, dst in rng.sample(sorted(edges), 30)}
    expected = [
        (
            a,
            c,
            brute_force.distances(brute_force.successors(edges - {(a, c)}), a, 4).get(
                c
            ),
        )
        for a, c in edges
    ]
    assert_rows_equal(
        shortcuts.find_shortest_detours(make_graph(spark, edges)), expected
    )


def test_transitive_reduction_removes_edges_implied_by_paths_of_any_length(spark):
    papers_df = make_df(
        spark,
        [(paper, 2000 - paper % 50) for paper in range(60)],
        "paper_id BIGINT, pub_year INT",
    )
    reduced_edges = [*pairwise(range(14)), (0, 55), (55, 20), (3, 20)]
    transitive_edges = [(0, 13), (2, 4), (5, 9), (0, 20)]
    non_backward_edges = [(4, 54), (9, 1), (0, 99)]
    assert_rows_equal(
        shortcuts.transitive_reduction(
            make_graph(spark, reduced_edges + transitive_edges + non_backward_edges),
            papers_df,
        ),
        reduced_edges,
    )


def test_core_numbers_beyond_first_band(spark):
    edges = [
        *combinations(range(40), 2),
        *((100 + k, n) for k in range(1, 20) for n in range(k)),
    ]
    assert_rows_equal(
        cohesion.core_numbers(make_graph(spark, edges)), brute_force.core_numbers(edges)
    )


def test_truss_with_higher_min_triangles(spark):
    edges = [*combinations(range(5), 2), *combinations(range(3, 7), 2)]
    assert_rows_equal(
        cohesion.truss_links(make_graph(spark, edges), min_triangles=3),
        brute_force.k_truss(edges, 3),
    )


def test_community_modularity_is_close_to_planted_partition(spark, tiny_limits):
    rng = random.Random(0)
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if rng.random() < (0.4 if a // 20 == b // 20 else 0.01)
    ]
    edges += [(a, 120) for a in range(0, 120, 3)] + [(200, 201)]
    result = rows(communities.detect_communities(make_graph(spark, edges)))
    detected = {paper: community_id for paper, community_id, _ in result}
    planted = {paper: paper // 20 for paper in brute_force.neighbours(edges)}
    assert brute_force.modularity(edges, detected) > 0.85 * brute_force.modularity(
        edges, planted
    )
    members = brute_force.successors(
        (group, paper) for paper, group in detected.items()
    )
    assert all(
        (group, size) == (min(members[group]), len(members[group]))
        for _, group, size in result
    )
    assert members[detected[200]] <= {200, 201}


def test_two_linked_triangles_are_two_communities(spark):
    communities_df = communities.detect_communities(
        make_graph(spark, "1>2 2>3 1>3 3>4 4>5 5>6 4>6")
    )
    assert_rows_equal(
        communities_df, [(paper, 1 if paper < 4 else 4, 3) for paper in range(1, 7)]
    )


def test_communities_are_detected_when_no_sweep_improves_modularity(spark, monkeypatch):
    monkeypatch.setattr(communities, "_SWEEPS_PER_LEVEL", 0)
    communities_df = communities.detect_communities(
        make_graph(spark, "1>2 2>3 1>3 3>4 4>5 5>6 4>6")
    )
    assert_rows_equal(
        communities_df, [(paper, 1 if paper < 4 else 4, 3) for paper in range(1, 7)]
    )

"""Tests that graph jobs stay within limits on disk usage, intermediate rows and tasks without changing results."""

import random
import time
from contextlib import contextmanager, suppress
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from citeweave import CitationGraph, session
from citeweave.models import catalog_gaps, embeddings, future_citations
from citeweave.network import (
    cohesion,
    communities,
    components,
    lineage,
    messaging,
    shortcuts,
)
from citeweave.network.blocks import BlockGraph
from citeweave.network.messaging import MessagePassingGraph
from citeweave.sources.scratch import WorkingTable
from citeweave.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_rows_equal, make_df, make_graph, rows

STAR_EDGES = [(paper, 0) for paper in range(1, 200)]
STAR_AND_CHAIN_EDGES = [*STAR_EDGES, *pairwise(range(220, 199, -1))]


def random_edges(num_papers, count):
    rng = random.Random(0)
    return {tuple(rng.sample(range(num_papers), 2)) for _ in range(count)}


def make_paper_years_df(spark, year_by_paper):
    return make_df(spark, list(year_by_paper.items()), "paper_id BIGINT, pub_year INT")


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of each state saved by an iterative algorithm."""
    row_counts = []
    original_save = MessagePassingGraph.save

    def save_spy(*args, **kwargs):
        saved_state = original_save(*args, **kwargs)
        row_counts.append(saved_state.frame.count())
        return saved_state

    monkeypatch.setattr(MessagePassingGraph, "save", save_spy)
    return row_counts


@pytest.fixture
def written(monkeypatch):
    """Record the columns and row count of each working table."""
    table_stats = []
    original_init = WorkingTable.__init__

    def init_spy(table, *args, **kwargs):
        original_init(table, *args, **kwargs)
        table_stats.append((table.frame.columns, table.frame.count()))

    monkeypatch.setattr(WorkingTable, "__init__", init_spy)
    return table_stats


@pytest.fixture
def one_task_per_core(spark, monkeypatch):
    """Assert that each iteration uses at most one partition per core, even though the session allows more."""
    cores = spark.sparkContext.defaultParallelism
    save = MessagePassingGraph.save
    advance = BlockGraph.advance

    def checked_save(graph, *args, **kwargs):
        assert graph.lists.rdd.getNumPartitions() <= cores
        return save(graph, *args, **kwargs)

    def checked_advance(graph, *args):
        assert graph.sides.rdd.getNumPartitions() <= cores
        return advance(graph, *args)

    monkeypatch.setattr(MessagePassingGraph, "save", checked_save)
    monkeypatch.setattr(BlockGraph, "advance", checked_advance)
    monkeypatch.setattr(messaging, "MIN_LINKS_PER_TASK", 1)
    with session.temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(4 * cores)}
    ):
        yield


@contextmanager
def leaving_shuffle_files_below(spark, most_bytes):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    # Poll because Spark deletes shuffle files asynchronously.
    remaining_bytes = most_bytes
    deadline = time.monotonic() + 10
    while remaining_bytes >= most_bytes and time.monotonic() < deadline:
        time.sleep(0.1)
        with suppress(FileNotFoundError):
            remaining_bytes = sum(
                path.stat().st_size for path in list_shuffle_files() - existing_files
            )
    assert remaining_bytes < most_bytes


def test_embeddings_clean_up_shuffle_files_of_every_step(spark):
    with leaving_shuffle_files_below(spark, 3000 * 32 * 8):
        embeddings.paper_embeddings(
            make_graph(spark, random_edges(3000, 6000)), steps=3
        )


def test_embeddings_are_independent_of_batch_size(spark, tiny_limits):
    graph = make_graph(
        spark, random_edges(40, 60) | {(paper, 0) for paper in range(20)}
    )

    def compute_embeddings():
        return np.array(
            [
                np.hstack(row)
                for row in sorted(embeddings.paper_embeddings(graph, 4, 2).collect())
            ]
        )

    baseline = compute_embeddings()
    with session.temporary_settings(spark, {session.MESSAGES_PER_JOB_KEY: "60"}):
        assert compute_embeddings() == pytest.approx(baseline, abs=1e-12)


def test_transitive_reduction_stops_search_once_all_references_are_found(
    spark, saved_rows
):
    citers, middle = range(100, 150), range(200, 300)
    reduced_edges = [
        *((n, 1) for n in citers),
        (1, 2),
        (2, 3),
        *((3, n) for n in middle),
        *((n, 0) for n in middle),
    ]
    years = (
        {0: 1950, 1: 2003, 2: 2002, 3: 2001}
        | dict.fromkeys(citers, 2004)
        | dict.fromkeys(middle, 2000)
    )
    graph = make_graph(spark, [*reduced_edges, (2, 0), *((n, 0) for n in citers)])
    assert_rows_equal(
        shortcuts.transitive_reduction(graph, make_paper_years_df(spark, years)),
        reduced_edges,
    )
    assert max(saved_rows) < 2 * len(reduced_edges)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_detours_in_cyclic_graph_do_not_materialize_walks(spark, written, longest):
    edges = random_edges(60, 150)
    edges |= brute_force.reverse_edges(sorted(edges)[::4])
    expected = [
        (
            a,
            c,
            brute_force.distances(
                brute_force.successors(edges - {(a, c)}), a, longest
            ).get(c),
        )
        for a, c in edges
    ]
    assert_rows_equal(
        shortcuts.find_shortest_detours(make_graph(spark, edges), longest), expected
    )
    assert max(row_count for _, row_count in written) == len(edges)


@pytest.mark.parametrize(("id_type", "name"), [("BIGINT", int), ("STRING", str)])
def test_cycle_detection_labels_only_papers_on_or_between_cycles(
    spark, written, id_type, name
):
    edges = [(name(src), name(dst)) for src, dst in (*pairwise(range(12)), (6, 4))]
    cycles_df = components.find_citation_cycles(
        CitationGraph(make_df(spark, edges, f"src {id_type}, dst {id_type}"))
    )
    assert_rows_equal(cycles_df, [(name(paper), name(4), 3) for paper in (4, 5, 6)])
    assert (
        max(row_count for columns, row_count in written if "label" in columns) == 2 * 3
    )


def test_community_sweeps_do_not_shuffle_edges(spark, monkeypatch):
    join_keys = []
    original_join_at = CitationGraph.join_at

    def join_at_spy(graph, endpoint, edges_df, *args):
        join_keys.append(endpoint)
        return original_join_at(graph, endpoint, edges_df, *args)

    monkeypatch.setattr(CitationGraph, "join_at", join_at_spy)
    communities_df = communities.detect_communities(make_graph(spark, "1>2 3>4"))
    assert_rows_equal(communities_df, [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)])
    assert join_keys == ["src", "dst"] * 2


def test_partition_count_scales_with_edge_count(spark):
    with messaging.network(
        spark.range(30).selectExpr("id + 1 AS id", "id AS to"), links_per_task=3
    ) as chain:
        assert chain.lists.rdd.getNumPartitions() == 10


def test_influence_on_cyclic_graph_uses_at_most_one_task_per_core(
    spark, one_task_per_core
):
    reading_lists_df = make_df(spark, [("a", 0)], "list_name STRING, paper_id BIGINT")
    edges = [*STAR_EDGES, *pairwise([0, *range(210, 198, -1)])]
    hops = brute_force.distances(
        brute_force.successors(brute_force.reverse_edges(edges)), 0
    )
    influence_df = lineage.compute_reading_list_influence(
        make_graph(spark, edges), reading_lists_df
    )
    assert_rows_equal(
        influence_df, [("a", paper, distance, 0) for paper, distance in hops.items()]
    )


def test_predict_citations_cleans_up_candidate_shuffle_files(spark):
    edges = random_edges(500, 2000)
    with leaving_shuffle_files_below(spark, 50 * len(edges)):
        predictions_df = future_citations.predict_citations(make_graph(spark, edges))
        assert len(predictions_df.collect()) == 10 * len(brute_force.successors(edges))
    assert predictions_df.sparkSession is spark


def test_core_numbers_use_at_most_one_task_per_core(spark, one_task_per_core):
    edges = [*STAR_EDGES, (1, 2), (2, 3), (3, 1)]
    assert_rows_equal(
        cohesion.core_numbers(make_graph(spark, edges)), brute_force.core_numbers(edges)
    )


def test_citation_depth_drops_resolved_papers_from_iteration_state(spark, saved_rows):
    depths_df = lineage.compute_citation_depth(
        make_graph(spark, STAR_AND_CHAIN_EDGES),
        make_paper_years_df(spark, {n: 1700 + n for n in range(221)}),
    )
    chain_rows = [(paper, paper - 200, paper - 1) for paper in range(201, 221)]
    assert_rows_equal(
        depths_df,
        [
            (0, 0, None),
            (200, 0, None),
            *((paper, 1, 0) for paper, _ in STAR_EDGES),
            *chain_rows,
        ],
    )
    assert max(saved_rows[1:]) <= len(chain_rows)


def test_venue_inference_task_count_scales_with_feature_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 20, raising=False)
    records = [
        (n, None, [f"author {n % 2}"], None, f"venue {n % 2}" if n < 20 else None, None)
        for n in range(200)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.temporary_settings(spark, settings):
        venues_df = catalog_gaps.infer_venue(
            make_graph(spark, "0>2"), make_df(spark, records, SCHEMAS["papers"])
        )
    assert_rows_equal(venues_df, [(n, False, f"venue {n % 2}") for n in range(20, 200)])
    assert len(venues_df.inputFiles()) >= 10 and venues_df.sparkSession is spark


def test_main_path_weights_drop_resolved_papers_from_iteration_state(spark, saved_rows):
    weights_df = lineage.compute_main_path_weights(
        make_graph(spark, STAR_AND_CHAIN_EDGES),
        make_paper_years_df(spark, {n: 1700 + n for n in range(221)}),
    )
    assert_rows_equal(
        weights_df, brute_force.search_path_counts(set(STAR_AND_CHAIN_EDGES))
    )
    assert max(saved_rows[1:]) <= 2 * 20


@pytest.mark.parametrize("most_broadcast", [100_000, 0])
def test_truss_updates_support_incrementally_below_broadcast_threshold(
    spark, monkeypatch, most_broadcast
):
    row_counts = []
    original_support = cohesion._support
    monkeypatch.setattr(
        cohesion,
        "_support",
        lambda df: row_counts.append(df.count()) or original_support(df),
    )
    monkeypatch.setattr(cohesion, "_MAX_BROADCAST_TRIANGLES", most_broadcast)
    edges = [
        *combinations(range(10), 2),
        *((paper, paper - offset) for paper in range(10, 14) for offset in (1, 2)),
    ]
    assert_rows_equal(
        cohesion.truss_links(make_graph(spark, edges)), brute_force.k_truss(edges, 2)
    )
    assert (max(row_counts[1:-1]) <= 8) == bool(most_broadcast)

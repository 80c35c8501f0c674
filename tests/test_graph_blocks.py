"""Tests for block-partitioned edge aggregation: correctness across blocks, load balancing and shuffle volume."""

import json
from collections import Counter
from contextlib import contextmanager
from itertools import combinations, pairwise

import pytest

from citeweave import CitationGraph
from citeweave.network import blocks, cohesion, messaging
from tests import brute_force
from tests.support import assert_rows_equal, make_df, make_graph
from tests.test_graph_resources import random_edges

# Includes a high in-degree paper, a high out-degree paper, a cycle with a long tail, and a clique.
SKEWED_EDGES = {
    *random_edges(150, 500),
    *((paper, 0) for paper in range(1, 100)),
    *((1, paper) for paper in range(50, 150)),
    *pairwise([*range(220, 199, -1), 203]),
    *combinations(range(300, 316), 2),
}


@pytest.fixture(params=[("BIGINT", int), ("STRING", str)], ids=["numbers", "texts"])
def tangle(request, spark, monkeypatch):
    """Return a skewed graph that spans several blocks, and its distinct edges without nulls or self-loops."""
    monkeypatch.setattr(messaging, "MIN_LINKS_PER_TASK", 300)
    id_type, cast_id = request.param
    edges = {(cast_id(src), cast_id(dst)) for src, dst in SKEWED_EDGES}
    ignored_edges = [
        min(edges),
        (cast_id(999), cast_id(999)),
        (None, cast_id(998)),
        (cast_id(997), None),
    ]
    return (
        CitationGraph(
            make_df(spark, [*edges, *ignored_edges], f"src {id_type}, dst {id_type}")
        ),
        edges,
    )


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Return a context manager that yields a Counter, filled on exit with task metrics from Spark's event log."""

    @contextmanager
    def collect_task_metrics():
        sc = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", sc.applicationAttemptId(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        totals = Counter()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield totals
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                totals["result_bytes"] += task_metrics["Result Size"]
                totals["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]

    return collect_task_metrics


def test_core_numbers_across_blocks(tangle):
    graph, edges = tangle
    assert_rows_equal(cohesion.core_numbers(graph), brute_force.core_numbers(edges))


def test_k_core_peeling_does_not_shuffle_every_paper_per_iteration(spark, measured):
    edges = [*pairwise([*range(2000), 0]), *pairwise(range(1999, 2020))]
    with measured() as metrics:
        assert_rows_equal(
            cohesion.core_numbers(make_graph(spark, edges)),
            brute_force.core_numbers(edges),
        )
    assert 0 < metrics["shuffled_rows"] < 3 * len(edges)


def test_hot_key_edges_are_balanced_across_blocks(spark):
    edges = [
        *((paper, 0) for paper in range(2, 2002)),
        *((1, paper) for paper in range(2, 2002)),
    ]
    with blocks.in_blocks(make_graph(spark, edges), edges_per_block=1000) as graph:
        sizes_df = (
            graph.sides.selectExpr("spark_partition_id() AS task", "length(papers) / 4")
            .groupBy("task")
            .sum()
        )
        partition_sizes = [row[-1] for row in sizes_df.collect()]
        assert len(partition_sizes) == 4 and max(partition_sizes) < 1200
        expected_degrees = [
            (0, 0, 2000),
            (1, 2000, 0),
            *((paper, 1, 1) for paper in range(2, 2002)),
        ]
        assert (
            sorted(map(tuple, graph.rows(out_degree=0, in_degree=1).collect()))
            == expected_degrees
        )

"""Citation lineage: reachability from reading lists, longest citation paths and main path analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.network.messaging import (
    MessagePassingGraph,
    to_bidirectional_links,
    network,
)
from citeweave.operators.graph import CitationGraph
from citeweave.sources.scratch import materialize


def compute_reading_list_influence(
    graph: CitationGraph, reading_lists: DataFrame
) -> DataFrame:
    """Return ``(list_name, paper_id, hops, nearest_id)`` for every paper with a citation path to a listed paper.

    ``hops`` is the shortest path length, and ``nearest_id`` is the smallest listed id at that distance.
    A single multi-source breadth-first search covers all lists.
    """
    seeds = reading_lists.selectExpr("list_name", "paper_id AS id").dropna().distinct()

    def expand_frontier(visited: DataFrame) -> DataFrame:
        return (
            reversed_graph.send(visited, "is_new")
            .groupBy("list_name", "id")
            .agg(
                F.expr("min(IF(own, hops, hops + 1)) AS hops"),
                F.expr(
                    "coalesce(min(IF(own, nearest_id, NULL)), min(nearest_id)) AS nearest_id"
                ),
                F.expr("NOT max(own) AS is_new"),
            )
        )

    with network(graph.materialized().edges.toDF("to", "id")) as reversed_graph:
        initial = seeds.selectExpr(
            "*", "0 AS hops", "id AS nearest_id", "true AS is_new"
        )
        visited = reversed_graph.spread(
            initial, ["list_name", "id"], expand_frontier, "is_new"
        )
    return visited.selectExpr("list_name", "id AS paper_id", "hops", "nearest_id")


def compute_longest_path_depths(dag: MessagePassingGraph) -> DataFrame:
    """Return the longest path length, in edges, to each non-source node as ``depth``. The graph must be acyclic."""
    return dag.sweep("0 AS depth", "max(IF(own, depth, depth + 1)) AS depth").filter(
        "depth > 0"
    )


def compute_citation_depth(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(paper_id, chain_length, next_id)`` for each paper's longest citation path to strictly earlier years.

    ``next_id`` is the next paper on that path, with ties broken by smallest id. It is null if ``chain_length`` is 0.
    """
    graph = CitationGraph(graph.backward_in_time(papers), distinct=True).materialized()
    with network(graph.edges.toDF("to", "id")) as reversed_graph:
        depths = compute_longest_path_depths(reversed_graph)
    candidates = graph.join_at("dst", graph.edges, depths, "left").fillna(0, ["depth"])
    longest_paths = candidates.groupBy(F.col("src").alias("paper_id")).agg(
        (F.max("depth") + 1).alias("chain_length"),
        F.min_by("dst", F.struct(-F.col("depth"), "dst")).alias("next_id"),
    )
    return (
        papers.select("paper_id")
        .join(longest_paths, "paper_id", "left")
        .fillna(0, ["chain_length"])
    )


def compute_main_path_weights(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(src, dst, path_count, path_share)`` with the search path count (SPC) of citations to earlier years.

    A search path runs from a source (an uncited paper) to a sink (a paper that cites nothing). An edge's count is
    the number of paths into its ``src`` times the number of paths out of its ``dst``. Counts are doubles because
    they grow exponentially with depth.
    """
    graph = CitationGraph(graph.backward_in_time(papers), distinct=True).materialized()
    with network(to_bidirectional_links(graph.edges), lanes=["forward"]) as links:
        path_counts = links.sweep(
            "IF(waiting = 0, 1D, 0D) AS total", "sum(total) AS total"
        )
    paths_in, paths_out = (
        path_counts.filter(direction).select("id", "total")
        for direction in ("forward", "NOT forward")
    )
    total_paths = (
        paths_out.join(graph.degrees().filter("in_degree = 0"), "id")
        .agg(F.sum("total"))
        .first()[0]
    )

    edges = graph.join_at("src", graph.edges, paths_in.toDF("id", "before"))
    edges = graph.join_at("dst", edges, paths_out.toDF("id", "after"))
    weighted_edges = edges.selectExpr("src", "dst", "before * after AS path_count")
    return weighted_edges.withColumn("path_share", F.col("path_count") / total_paths)

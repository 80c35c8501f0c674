"""Closed citations: edges a->c for which some witness ``b`` has edges a->b and b->c.

This is not a triangle count: an edge with three witnesses counts once, and a directed 3-cycle closes no
edge. A witness may be ``a`` or ``c`` itself, so a self-citation closes every edge incident to its paper.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph import CitationGraph
from citeweave.operators.strategies import find_closed_edges
from citeweave.operators.triplets import triplets


def closure_rate(total_col: str | Column = "total_edges") -> Column:
    """Return ``closed_edges`` divided by ``total_col``, or null if there are no edges."""
    return F.try_divide(F.col("closed_edges"), total_col)


def edge_count_aggregates() -> list[Column]:
    """Return the ``closed_edges`` and ``total_edges`` aggregates for the output of ``flag_closed_edges``."""
    return [
        F.count_if("is_closed").alias("closed_edges"),
        F.count("*").alias("total_edges"),
    ]


def get_closed_edges_with_witnesses(graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst, witness_count, first_witness)`` for every closed edge."""
    triplets_by_edge = triplets(graph).groupBy(
        F.col("a").alias("src"), F.col("c").alias("dst")
    )
    return triplets_by_edge.agg(
        F.count("*").alias("witness_count"), F.min("b").alias("first_witness")
    )


def count_closed_edges(graph: CitationGraph, strategy: str = "intersect") -> DataFrame:
    """Return the number of distinct closed edges as a single row ``(closed_edges)``."""
    return (
        find_closed_edges(graph, strategy)
        .distinct()
        .agg(F.count("*").alias("closed_edges"))
    )


def flag_closed_edges(
    graph: CitationGraph, sources: DataFrame | None = None
) -> DataFrame:
    """Return ``(src, dst, is_closed)`` for every edge, or only for the outgoing edges of the distinct ``sources``.

    A single aggregation deduplicates both the mentions and the closed edges and matches them to each other.
    """
    mentions = (
        graph.mentions
        if sources is None
        else graph.join_at("src", graph.edges, sources, "left_semi")
    )
    closed_edges = triplets(graph, sources).selectExpr("a", "c", "true")
    combined = mentions.selectExpr("src", "dst", "false AS is_closed").union(
        closed_edges
    )
    return combined.groupBy("src", "dst").agg(F.max("is_closed").alias("is_closed"))


def _sum_counts(*count_dfs: DataFrame, by: str | None = None) -> DataFrame:
    """Sum the columns of several DataFrames, globally or per key. Missing columns count as 0."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name != by
    ]
    return (combined.groupBy(by) if by else combined).agg(*sums)


def compute_closure_totals(
    graph: CitationGraph, *, count_repeats: bool = False, strategy: str = "intersect"
) -> DataFrame:
    """Return a single row ``(closed_edges, total_edges, closure_rate)``.

    Closed edges are always deduplicated. With ``count_repeats``, the total includes duplicate edges.
    """
    closed_counts = (
        find_closed_edges(graph, strategy).distinct().selectExpr("1 AS closed_edges")
    )
    if count_repeats:
        total_counts = graph.mentions.selectExpr("1 AS total_edges")
    else:
        total_counts = graph.list_lengths().selectExpr("list_length AS total_edges")
    return _sum_counts(closed_counts, total_counts).withColumn(
        "closure_rate", closure_rate()
    )


def count_edges(graph: CitationGraph) -> DataFrame:
    """Return a single row ``(raw_edges, distinct_edges)``: the citation count before and after deduplication."""
    edge_counts = graph.mentions.groupBy("src", "dst").count()
    return edge_counts.selectExpr(
        "coalesce(sum(count), 0) AS raw_edges", "count(*) AS distinct_edges"
    )


def closure_summary(graph: CitationGraph) -> DataFrame:
    """Return the closure rates over distinct and raw citations, for ``with_self`` and ``without_self``.

    Both variants share one triplet search: removing self-citations leaves exactly the triplets of three distinct
    papers. Every self-citation closes itself, so the self-citation count also comes from the closed edges.
    """
    closed_edges = (
        triplets(graph)
        .groupBy("a", "c")
        .agg(F.expr("max(a != b AND b != c AND a != c) AS by_third"))
    )
    totals = _sum_counts(
        closed_edges.selectExpr(
            "1 AS closed",
            "int(by_third) AS closed_by_third",
            "int(a = c) AS self_edges",
        ),
        graph.list_lengths().selectExpr("list_length AS edges"),
        graph.mentions.selectExpr("1 AS mentions", "int(src = dst) AS self_mentions"),
    )
    variants = totals.selectExpr("""stack(2,
            'with_self', closed, edges, mentions,
            'without_self', closed_by_third, edges - self_edges, mentions - self_mentions
        ) AS (graph_variant, closed_edges, distinct_edges, raw_edges)""")
    rates = {
        "distinct_rate": closure_rate("distinct_edges"),
        "raw_rate": closure_rate("raw_edges"),
    }
    return variants.withColumns(rates)


def closure_by_source(graph: CitationGraph) -> DataFrame:
    """Return ``(paper_id, closed_edges, total_edges)`` for every paper with at least one reference."""
    return _sum_counts(
        find_closed_edges(graph)
        .distinct()
        .selectExpr("src AS paper_id", "1 AS closed_edges"),
        graph.list_lengths().toDF("paper_id", "total_edges"),
        by="paper_id",
    )


def closure_by_paper(
    graph: CitationGraph, papers: DataFrame, *, keep_unlisted: bool = False
) -> DataFrame:
    """Add ``closed_edges``, ``total_edges`` and ``closure_rate`` to ``papers``, which must be unique on ``paper_id``.

    A paper with no references gets 0, 0 and null. ``keep_unlisted`` also includes citing ids missing from ``papers``.
    """
    with_counts = papers.join(
        closure_by_source(graph), "paper_id", "full" if keep_unlisted else "left"
    )
    return with_counts.fillna(0, ["closed_edges", "total_edges"]).withColumn(
        "closure_rate", closure_rate()
    )

"""Two-hop paths and pairs in the citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.adjacency import build_adjacency_lists
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_many_to_many_join


def find_two_hop_paths(
    graph: CitationGraph, first_hops: CitationGraph | None = None
) -> DataFrame:
    """Return every ``(a, b, c)`` with edges a->b (from ``first_hops`` if given) and b->c. The ids need not differ."""
    first_graph = first_hops or graph
    in_edges = first_graph.edges.toDF("a", "b")
    out_edges = graph.edges.toDF("b", "c")
    return salted_many_to_many_join(
        in_edges, out_edges, "b", first_graph.hot["dst"], graph.hot["src"]
    ).select("a", "b", "c")


def find_two_hop_pairs(graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst, path_count)`` for each distinct pair connected by a two-hop path."""
    endpoints = find_two_hop_paths(graph).selectExpr("a AS src", "c AS dst")
    return endpoints.groupBy("src", "dst").agg(F.count("*").alias("path_count"))


def build_two_hop_sets(graph: CitationGraph) -> DataFrame:
    """Return ``(id, reach)``, the sorted set of papers cited by each paper's references, omitting empty sets.

    Each set must fit in one array. ``find_two_hop_pairs`` returns the same pairs as rows, with no size limit.
    """
    return build_adjacency_lists(
        CitationGraph(find_two_hop_pairs(graph), distinct=True).materialized(),
        "src",
        "reach",
    )


def join_two_hop_mentions(graph: CitationGraph) -> DataFrame:
    """Self-join the mentions into two-hop ``(src, dst)`` rows. Duplicate references multiply the output rows."""
    in_edges = graph.mentions.toDF("src", "via")
    out_edges = graph.mentions.toDF("via", "dst")
    return salted_many_to_many_join(
        in_edges, out_edges, "via", graph.hot["dst"], graph.hot["src"]
    ).select("src", "dst")

"""Five equivalent strategies for finding closed edges.

``intersect`` is the default and the cheapest. The other four generate two-hop pairs and then match them
against the edges. Each stage is also useful on its own: when the pairs themselves are needed, when pairs
come from another source, or when the reference lists are already bucketed by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.adjacency import build_paged_adjacency_lists
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import HotKeys, salted_many_to_many_join, find_hot_keys
from citeweave.operators.triplets import triplets
from citeweave.operators.two_hop import find_two_hop_paths
from citeweave.sources.scratch import materialize


def _paginate_lists(df: DataFrame, array_col: str) -> tuple[DataFrame, HotKeys]:
    """Split ``array_col`` into pages no longer than the list limit, and estimate the item count of each hot ``id``.

    The page size equals the tile size of ``salted_many_to_many_join``, so these counts give about one page per tile.
    """
    page_size = session.get_list_limit(df.sparkSession)
    page_starts = F.sequence(
        F.lit(1), F.greatest(F.size(array_col), F.lit(1)), F.lit(page_size)
    )
    pages = F.transform(page_starts, lambda start: F.slice(array_col, start, page_size))
    [hot] = find_hot_keys(df.select("id", F.explode(array_col)), "id")
    return df.select("id", F.explode(pages).alias(array_col)), hot


def two_hop_lookup(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return two-hop pairs ``(src, dst)`` by joining each mention to the cited id's references in ``papers``."""
    ref_pages, hot_by_refs = _paginate_lists(papers, "refs")
    joined = salted_many_to_many_join(
        graph.mentions.toDF("src", "id"), ref_pages, "id", graph.hot["dst"], hot_by_refs
    )
    return joined.select("src", F.explode("refs").alias("dst"))


def two_hop_merge(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Run ``two_hop_lookup`` as a sort-merge join, which reads a table bucketed by id without shuffling it."""
    return two_hop_lookup(graph, papers.hint("merge"))


def two_hop_grouped(cited_by: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute the ``two_hop_lookup`` pairs from pages ``(id, citers)``, with one lookup per page, not per mention."""
    citer_pages, hot_by_citers = _paginate_lists(cited_by, "citers")
    ref_pages, hot_by_refs = _paginate_lists(papers, "refs")
    joined = salted_many_to_many_join(
        citer_pages, ref_pages, "id", hot_by_citers, hot_by_refs
    )
    return joined.select(F.explode("citers").alias("src"), "refs").select(
        "src", F.explode("refs").alias("dst")
    )


def close_pairs_lookup(pairs: DataFrame, graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst, pair_count)`` for the distinct ``pairs`` that are edges, with their occurrence counts."""
    pair_counts = pairs.groupBy("src", "dst").agg(F.count("*").alias("pair_count"))
    return pair_counts.join(graph.edges, ["src", "dst"], "left_semi")


def close_pairs_merge(pairs: DataFrame, graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst)`` for the distinct ``pairs`` that are edges, using a sort-merge join."""
    return (
        pairs.select("src", "dst")
        .distinct()
        .join(graph.edges.hint("merge"), ["src", "dst"])
    )


def _find_closed_by_intersection(graph: CitationGraph) -> DataFrame:
    return triplets(graph).selectExpr("a AS src", "c AS dst")


def _find_closed_by_join(graph: CitationGraph) -> DataFrame:
    return close_pairs_lookup(
        find_two_hop_paths(graph).selectExpr("a AS src", "c AS dst"), graph
    )


def _find_closed_by_lookup(graph: CitationGraph) -> DataFrame:
    graph = graph.materialized()
    return close_pairs_lookup(
        two_hop_lookup(graph, build_paged_adjacency_lists(graph, "src", "refs")), graph
    )


def _find_closed_by_grouped_lookup(graph: CitationGraph) -> DataFrame:
    graph = graph.materialized()
    cited_by = materialize(build_paged_adjacency_lists(graph, "dst", "citers"))
    return close_pairs_lookup(
        two_hop_grouped(cited_by, build_paged_adjacency_lists(graph, "src", "refs")),
        graph,
    )


def _find_closed_by_merge(graph: CitationGraph) -> DataFrame:
    graph = graph.materialized()
    return close_pairs_merge(
        two_hop_merge(graph, build_paged_adjacency_lists(graph, "src", "refs")), graph
    )


STRATEGIES = {
    "intersect": _find_closed_by_intersection,
    "join": _find_closed_by_join,
    "lookup": _find_closed_by_lookup,
    "grouped": _find_closed_by_grouped_lookup,
    "merge": _find_closed_by_merge,
}


def find_closed_edges(graph: CitationGraph, strategy: str = "intersect") -> DataFrame:
    """Return ``(src, dst)`` for every closed edge using the given strategy. The result may contain duplicates."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}."
        )
    return STRATEGIES[strategy](graph).select("src", "dst")

"""Paper similarity based on co-citation and shared references. Self-citations are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.cocitation import count_co_citers, symmetrize_pairs
from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import add_row_index, top_n_per_group
from citeweave.operators.routes import TwoHopRoutes, find_uncited_candidates
from citeweave.operators.skew import (
    salted_many_to_many_join,
    find_hot_keys,
    salted_lookup_join,
)
from citeweave.operators.triplets import find_shared_references
from citeweave.operators.two_hop import find_two_hop_paths
from citeweave.sources.scratch import WorkingTable, materialize


def suggest_missing_citations(graph: CitationGraph, count: int = 5) -> DataFrame:
    """Return ``(src, place, dst, path_count)``: the papers most cited by ``src``'s references but not by ``src``."""
    candidates = find_uncited_candidates(graph.without_self_citations(), count)
    top_candidates = top_n_per_group(
        candidates, "src", [F.desc("path_count"), "dst"], count
    )
    return top_candidates.select("src", "place", "dst", "path_count")


def related_papers(graph: CitationGraph, count: int = 10) -> DataFrame:
    """Return each paper's top matches by Jaccard similarity of their citers, requiring at least two co-citations."""
    spark = graph.spark
    graph = graph.without_self_citations().in_small_tasks(rows_per_edge=1)
    citer_counts = materialize(graph.edge_counts("dst", "citers"))
    pairs = _count_co_citations(graph, citer_counts, count).filter("co_citers >= 2")
    for side in ("b", "c"):
        lookup = citer_counts.toDF(side, f"{side}_citers")
        pairs = salted_lookup_join(
            pairs, lookup, side, hot=graph.hot["dst"], spread_by=["b", "c"]
        )
    scored = pairs.selectExpr(
        "b",
        "c",
        "co_citers",
        "co_citers / (b_citers + c_citers - co_citers) AS similarity",
    )
    top_pairs = top_n_per_group(
        symmetrize_pairs(scored), "b", [F.desc("similarity"), "c"], count
    )
    related = top_pairs.selectExpr(
        "b AS paper_id", "place", "c AS related_id", "co_citers", "similarity"
    )
    return session.bind_to_session(
        WorkingTable(related, runner=_create_session_for_pairs(graph)).frame, spark
    )


def _create_session_for_pairs(graph: CitationGraph) -> SparkSession:
    """Create a session with parallelism sized for the reference pairs, which far outnumber the edges.

    Long reference lists are mostly bundled rather than expanded into pairs, so their length is capped at the limit.
    """
    capped_length = F.least("listed", F.lit(session.get_list_limit(graph.spark)))
    edge_count, pair_count = (
        graph.edge_counts("src", "listed")
        .agg(F.sum(capped_length), F.sum(capped_length * capped_length))
        .first()
    )
    return (
        session.create_expanding_join_session(graph.spark, edge_count, pair_count)
        if edge_count
        else graph.spark
    )


def _count_co_citations(
    graph: CitationGraph, citer_counts: DataFrame, count: int
) -> DataFrame:
    """Return exact ``(b, c, co_citers)`` counts with ``b < c``, covering at least each paper's top ``count`` matches.

    A co-citation is a two-hop path: one reversed edge followed by one forward edge. Among papers co-cited with a given
    paper only in long reference lists, and equally often, the least cited are the most similar, so the rest are pruned.
    """
    if graph.long_lists is None:
        return count_co_citers(graph)
    routes = TwoHopRoutes(graph, first_hops=graph.reversed())
    top_candidates = routes.heads(
        citer_counts.select("id", F.lit(count + 1)),
        priority=citer_counts.selectExpr("id", "-citers"),
    )
    # Pairs are counted from the smaller id. A long list may be bundled for that paper but not for the other one, so
    # the paper with the larger id adds its pairs from that list as explicit candidates.
    long_list_graph = CitationGraph(graph.long_list_edges, distinct=True)
    unbundled_pairs = (
        find_two_hop_paths(
            long_list_graph, routes.outside_bundles(long_list_graph.reversed())
        )
        .filter("a > c")
        .select("a", "c")
    )
    candidates = top_candidates.union(unbundled_pairs).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    path_counts = routes.count([candidates], list_first_hops=False).filter("src < dst")
    return path_counts.selectExpr("src AS b", "dst AS c", "path_count AS co_citers")


def bibliographic_coupling(
    graph: CitationGraph, min_shared: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return ``(paper_a, paper_b, shared_refs, similarity)`` for all pairs that meet both overlap thresholds.

    Similarity is the Jaccard index of the reference lists. Candidates come from prefix filtering, which has no
    false negatives: two lists that meet the thresholds must share one of their rarest references. Highly cited
    papers sort last, so they fall outside the prefixes and generate no candidate pairs.
    """
    graph = graph.without_self_citations().materialized()
    prefixes = materialize(_select_prefix_references(graph, min_shared, min_similarity))
    [hot_keys] = find_hot_keys(prefixes, "dst")
    prefix_matches = salted_many_to_many_join(
        prefixes.toDF("a", "dst", "a_length"),
        prefixes.toDF("b", "dst", "b_length"),
        "dst",
        hot_keys,
        hot_keys,
    )
    length_filter = (
        F.least("a_length", "b_length") / F.greatest("a_length", "b_length")
        >= min_similarity
    )
    candidates = materialize(
        prefix_matches.filter((F.col("a") < F.col("b")) & length_filter)
        .drop("dst")
        .distinct()
    )

    shared_counts = (
        find_shared_references(graph, candidates)
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= min_shared)
    )
    scored = shared_counts.join(candidates, ["a", "b"]).selectExpr(
        "a AS paper_a",
        "b AS paper_b",
        "count AS shared_refs",
        "count / (a_length + b_length - count) AS similarity",
    )
    return scored.filter(F.col("similarity") >= min_similarity)


def _select_prefix_references(
    graph: CitationGraph, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return ``(src, dst, list_length)`` without each list's k - 1 most cited references, for a minimum overlap k."""
    ranked = graph.join_at("dst", graph.edges, graph.edge_counts("dst", "citers"))
    ranked = add_row_index(ranked, ["src", "citers", "dst"], "slot")
    list_stats = ranked.groupBy("src").agg(
        F.max("slot").alias("last_slot"), F.count("*").alias("list_length")
    )
    # The epsilon stops floating-point error from rounding a product like 0.7 * 10 up past 7.
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("list_length") * min_similarity - 1e-6)
    )
    references = graph.join_at("src", ranked, list_stats)
    return references.filter(
        F.col("last_slot") - F.col("slot") >= min_overlap - 1
    ).select("src", "dst", "list_length")

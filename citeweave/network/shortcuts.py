"""Detours and transitive reduction: find citations that are implied by a longer citation path."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave import session
from citeweave.network.lineage import compute_longest_path_depths
from citeweave.network.messaging import (
    HEAVY_STEP_LINKS_PER_TASK,
    MessagePassingGraph,
    to_bidirectional_links,
    network,
)
from citeweave.network.walk_lists import UNDECIDED, find_detours_from_walk_lists
from citeweave.operators.closure import flag_closed_edges
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_many_to_many_join, salted_lookup_join
from citeweave.sources.scratch import WorkingTable, materialize, temporary_tables

# Topological levels of a paper, all strictly decreasing along every edge: its year, the length of the longest path
# from it, and the negated length of the longest path to it.
_LEVEL_COLUMNS = ("year", "depth", "rise")


def find_shortest_detours(graph: CitationGraph, longest: int = 4) -> DataFrame:
    """Return ``(src, dst, detour_length)``: each edge's shortest alternative path of at most ``longest`` edges.

    Self-citations are ignored. Most papers are resolved by looking up their references in arrays of walk endpoints.
    Papers near a long reference list have too many walks to enumerate, so their reachable subgraph is searched instead.
    """
    if not 2 <= longest <= 4:
        raise ValueError(f"longest must be 2, 3 or 4, not {longest}.")
    spark = graph.spark
    graph = graph.without_self_citations().in_small_tasks(rows_per_edge=8)
    lengths = materialize(find_detours_from_walk_lists(graph, longest))
    is_undecided = F.col("detour_length").eqNullSafe(UNDECIDED)
    sources = materialize(
        lengths.filter(is_undecided).selectExpr("src AS id").distinct()
    )
    if not sources.isEmpty():
        fallback_lengths = _search_detours(
            _reachable_subgraph(graph, sources, longest), sources, longest
        )
        lengths = lengths.filter(~is_undecided).union(fallback_lengths)
    return session.bind_to_session(lengths, spark)


def _reachable_subgraph(
    graph: CitationGraph, sources: DataFrame, max_hops: int
) -> CitationGraph:
    """Return the subgraph of edges reachable from ``sources`` within ``max_hops``."""
    edges = graph.join_at("src", graph.edges, sources, "left_semi")
    for _ in range(max_hops - 1):
        edges = graph.join_at(
            "src",
            graph.edges,
            sources.union(edges.select("dst")).distinct(),
            "left_semi",
        )
    return CitationGraph(edges, distinct=True).materialized()


def _search_detours(
    graph: CitationGraph, sources: DataFrame, longest: int
) -> DataFrame:
    """Return ``(src, dst, detour_length)`` for the outgoing edges of ``sources``, which must be distinct.

    Each length is tried only for edges with no shorter detour, and only walks between the endpoints of such an
    edge are followed.
    """
    degrees = materialize(graph.degrees())
    flagged_edges = flag_closed_edges(graph, sources)
    lengths = WorkingTable(
        flagged_edges.selectExpr(
            "src", "dst", "IF(is_closed, 2, NULL) AS detour_length"
        )
    )
    for length in range(3, longest + 1):
        with temporary_tables() as temp_tables:
            walks = _find_connecting_walks(
                graph, degrees, lengths.frame.filter("detour_length IS NULL"), length
            )
            # A walk this short can use the direct edge only as its first or last hop.
            detours = walks.filter(
                "NOT (sole_second <=> dst OR sole_last <=> src)"
            ).withColumn("found", F.lit(length))
            updated = lengths.frame.join(detours, ["src", "dst"], "left")
            updated = updated.selectExpr(
                "src", "dst", "nvl(detour_length, found) AS detour_length"
            )
            lengths = lengths.replaced_by(updated)
            temp_tables.remove(lengths)
    return lengths.frame


def _find_connecting_walks(
    graph: CitationGraph, degrees: DataFrame, pairs: DataFrame, length: int
) -> DataFrame:
    """Return ``(src, dst, sole_second, sole_last)`` for the distinct ``pairs`` connected by a ``length``-edge walk.

    The last two columns hold the second and the next-to-last paper if all such walks share it, otherwise null.
    The search is bidirectional: each pair expands its lower-degree endpoint, which avoids expanding long reference
    lists and highly cited papers where possible. Pairs that reduce to the same subproblem share its result.
    """
    pair_graph = CitationGraph(pairs, distinct=True)
    pairs_with_direction = materialize(
        pair_graph.with_both_ends(pair_graph.edges, degrees, "inner").selectExpr(
            "src", "dst", "src_out_degree <= dst_in_degree AS is_forward"
        )
    )
    forward, backward = (
        CitationGraph(pairs_with_direction.filter(condition), distinct=True)
        for condition in ("is_forward", "NOT is_forward")
    )
    forward_hops = salted_many_to_many_join(
        forward.edges,
        graph.edges.toDF("src", "a"),
        "src",
        forward.hot["src"],
        graph.hot["src"],
    )
    backward_hops = salted_many_to_many_join(
        backward.edges,
        graph.edges.toDF("b", "dst"),
        "dst",
        backward.hot["dst"],
        graph.hot["dst"],
    )
    hops = (
        forward_hops.withColumn("b", F.col("dst"))
        .unionByName(backward_hops.withColumn("a", F.col("src")))
        .filter("a != b")
    )

    if length == 2:
        subwalks = graph.edges.selectExpr("src", "dst", "dst", "src")
    else:
        hops = materialize(hops)
        subwalks = _find_connecting_walks(
            graph,
            degrees,
            materialize(hops.selectExpr("a AS src", "b AS dst").distinct()),
            length - 1,
        )
    # The join key (a, b) is skewed when both papers are highly cited.
    subwalks = subwalks.toDF("a", "b", "second", "last")
    connected = salted_lookup_join(
        hops, subwalks, ["a", "b"], hot=graph.hot["dst"], hot_in_all=True
    )
    walks = connected.selectExpr(
        "src", "dst", "IF(a = src, second, a) AS second", "IF(b = dst, last, b) AS last"
    )
    unique_value_template = (
        "IF(min({0}) = max({0}) AND count({0}) = count(*), min({0}), NULL) AS sole_{0}"
    )
    return walks.groupBy("src", "dst").agg(
        F.expr(unique_value_template.format("second")),
        F.expr(unique_value_template.format("last")),
    )


def transitive_reduction(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for the citations to earlier years not implied by a longer path of such citations.

    Removing an implied edge preserves reachability. Closed edges, which are most of the implied ones, are removed
    first. Each paper then runs a breadth-first search for its remaining references, visiting no paper twice and pruning
    those below all unfound references in year or path depth. The visited set keeps only papers it could reach again.

    A search stops at a paper with a long reference list, since copying that list to every search that reaches it would
    be quadratic. Such a *landmark* runs one exhaustive search, in which the other papers look up their references.
    """
    graph = CitationGraph(graph.backward_in_time(papers), distinct=True).materialized()
    hot_dst_keys = graph.hot["dst"]
    graph = CitationGraph(
        flag_closed_edges(graph).filter("NOT is_closed"), distinct=True
    ).materialized()
    edges = materialize(_with_levels(graph, papers))

    visits = edges.selectExpr(
        "src", "dst AS id", "from_landmark", "at_landmark", *_LEVEL_COLUMNS
    )
    visits = visits.selectExpr(
        "*", "true AS is_wanted", "true AS is_new", "false AS is_indirect"
    )
    links = edges.selectExpr("src AS id", "dst AS to", "at_landmark", *_LEVEL_COLUMNS)
    state_table, result_batches = None, []
    with network(
        links, crowded=hot_dst_keys, links_per_task=HEAVY_STEP_LINKS_PER_TASK
    ) as message_graph:
        while state_table is None or not state_table.frame.filter("goes_on").isEmpty():
            state_table = message_graph.save(
                _merge_visits(visits), replacing=state_table
            )
            step_results = state_table.frame.filter("is_noted").select(
                "src", "id", "from_landmark", "at_landmark", "is_implied"
            )
            result_batches.append(materialize(step_results))
            visits = _expand_frontier(message_graph, state_table.frame)
    state_table.discard()
    reached = reduce(DataFrame.union, result_batches)
    implied_edges = reached.filter("is_implied").selectExpr("src", "id AS dst")
    if graph.long_lists is not None:
        implied_edges = implied_edges.union(
            _find_implied_edges_via_landmarks(graph, reached).select("src", "dst")
        )
    return edges.select("src", "dst").join(implied_edges, ["src", "dst"], "left_anti")


def _with_levels(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(src, dst, from_landmark, at_landmark)`` with the level columns of ``dst``."""
    with network(
        to_bidirectional_links(graph.edges), lanes=["forward"]
    ) as message_graph:
        depths = compute_longest_path_depths(message_graph)
    levels = depths.groupBy("id").agg(
        F.expr("max(IF(forward, 0, depth)) AS depth"),
        F.expr("-max(IF(forward, depth, 0)) AS rise"),
    )
    years = papers.selectExpr("paper_id AS id", "pub_year AS year")
    edges = graph.join_at("dst", graph.edges, levels.join(years, "id"))
    if graph.long_lists is None:
        return edges.selectExpr("*", "false AS from_landmark", "false AS at_landmark")
    return graph.with_both_ends(edges, graph.long_lists).selectExpr(
        *edges.columns,
        "src_list_length IS NOT NULL AS from_landmark",
        "dst_list_length IS NOT NULL AS at_landmark",
    )


def _compare_levels_expr(operator: str, bound_prefix: str) -> str:
    return " AND ".join(
        f"{level} {operator} {bound_prefix}_{level}" for level in _LEVEL_COLUMNS
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by search ``src`` and paper ``id`` and prune those no longer needed, in a single shuffle.

    A search's lower bounds (``floor_*``) are the minimum levels of its unfound references, and its upper bounds
    (``ceiling_*``) are the maximum levels of its frontier (``goes_on``). Only rows within the bounds remain in the
    visited set (``stays``). Implied edges and new rows from or at a landmark are flagged for output (``is_noted``).
    """
    # A landmark's exhaustive search needs no lower bounds, so its rows can be spread across partitions.
    partitioned = visits.withColumn(
        "part", F.expr("IF(from_landmark, id, src)")
    ).repartition("src", "part")
    merged = partitioned.groupBy("src", "part", "id").agg(
        *(
            F.max(name).alias(name)
            for name in ("from_landmark", "at_landmark", *_LEVEL_COLUMNS)
        ),
        F.expr("any(is_wanted) AND any(is_indirect) AS is_implied"),
        F.expr("any(is_wanted) AND NOT any(is_indirect) AS is_wanted"),
        F.expr("every(is_new) AS is_new"),
    )
    search_window = Window.partitionBy("src", "part")
    lower_bounds = {
        f"floor_{level}": F.expr(f"min(IF(is_wanted, {level}, NULL))").over(
            search_window
        )
        for level in _LEVEL_COLUMNS
    }
    upper_bounds = {
        f"ceiling_{level}": F.expr(f"max(IF(goes_on, {level}, NULL))").over(
            search_window
        )
        for level in _LEVEL_COLUMNS
    }
    is_frontier = F.expr(
        f"is_new AND (from_landmark OR NOT at_landmark AND {_compare_levels_expr('>', 'floor')})"
    )
    flagged = (
        merged.withColumns(lower_bounds)
        .withColumn("goes_on", is_frontier)
        .withColumns(upper_bounds)
        .selectExpr(
            "*",
            f"from_landmark OR {_compare_levels_expr('>=', 'floor')} AND {_compare_levels_expr('<', 'ceiling')} AS stays",
            "is_implied OR is_new AND (from_landmark OR at_landmark) AS is_noted",
        )
    )
    return flagged.filter("goes_on OR stays OR is_noted").drop(
        "part", "is_new", *upper_bounds
    )


def _expand_frontier(message_graph: MessagePassingGraph, state: DataFrame) -> DataFrame:
    """Return the retained visits plus the frontier's neighbours that are not below the lower bounds."""
    frontier = state.filter("goes_on").select(
        "src", "id", "from_landmark", *(f"floor_{level}" for level in _LEVEL_COLUMNS)
    )
    new_visits = message_graph.send(frontier, keep=False).filter(
        f"from_landmark OR {_compare_levels_expr('>=', 'floor')}"
    )
    columns = ("src", "id", "from_landmark", "at_landmark", *_LEVEL_COLUMNS)
    retained_visits = state.filter("stays").selectExpr(
        *columns, "is_wanted", "false AS is_new", "false AS is_indirect"
    )
    return retained_visits.union(
        new_visits.selectExpr(
            *columns, "false AS is_wanted", "true AS is_new", "true AS is_indirect"
        )
    )


def _find_implied_edges_via_landmarks(
    graph: CitationGraph, reached: DataFrame
) -> DataFrame:
    landmark_visits = reached.filter("at_landmark AND NOT from_landmark").selectExpr(
        "src", "id AS landmark"
    )
    candidates = landmark_visits.join(
        graph.short_lists.toDF("src", "refs"), "src"
    ).selectExpr("*", "explode(refs) AS dst")
    landmark_descendants = reached.filter("from_landmark").selectExpr(
        "src AS landmark", "id AS dst"
    )
    join_keys = ["dst", "landmark"]
    return salted_lookup_join(
        candidates.drop("refs"),
        landmark_descendants,
        join_keys,
        "left_semi",
        hot=graph.hot["dst"],
        spread_by=["src"],
    )

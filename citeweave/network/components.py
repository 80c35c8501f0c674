"""Weakly and strongly connected components of the citation graph.

Both algorithms use label propagation and keep the label with the lowest hash. Hashing places the minima
randomly along a path, so the convergence rate does not depend on how the ids are ordered.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from citeweave.network.messaging import (
    MessagePassingGraph,
    to_bidirectional_links,
    network,
)
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_lookup_join
from citeweave.sources.scratch import materialize

_STEPS_PER_CONTRACTION = 6


def find_weakly_connected_components(
    graph: CitationGraph, papers: DataFrame
) -> DataFrame:
    """Return ``(paper_id, component_id, component_size)`` for every id that is in ``papers`` or linked to another.

    Labels propagate for a few supersteps, then papers with the same label are contracted into one node. Each
    contraction shortens paths by some factor, so the number of supersteps is logarithmic in the diameter.
    """
    label_mappings = []
    graph = graph.undirected().materialized()
    while not graph.edges.isEmpty():
        links = to_bidirectional_links(graph.edges).drop("forward")
        with network(links) as neighbours:
            labels = _init_labels(links.select("id"))
            for _ in range(_STEPS_PER_CONTRACTION):
                labels = _propagate_labels(neighbours, len(label_mappings), labels)
            label_mappings.append(neighbours.save(labels.select("id", "label")).frame)
        contracted = graph.with_both_ends(graph.edges, label_mappings[-1], "inner")
        graph = (
            CitationGraph(contracted.selectExpr("src_label AS src", "dst_label AS dst"))
            .undirected()
            .materialized()
        )

    singletons = papers.selectExpr(
        "paper_id", "paper_id AS component_id", "1L AS component_size"
    )
    if not label_mappings:
        return singletons
    components = assign_group_ids(compose_label_mappings(label_mappings), "component")
    return components.union(
        singletons.join(
            label_mappings[0].selectExpr("id AS paper_id"), "paper_id", "left_anti"
        )
    )


def find_citation_cycles(graph: CitationGraph) -> DataFrame:
    """Return ``(paper_id, component_id, component_size)`` for strongly connected components of two or more papers.

    Sources and sinks are trimmed until none remain. Each remaining paper then gets the lowest-hash label among its
    ancestors and the lowest-hash label among its descendants. If the two match, the paper is in that label's
    component, which is removed from the graph. Papers that differ in either label cannot be in the same component,
    so the edges between them are dropped too, and the search repeats on the small subgraphs that remain.
    """
    graph = _trim_sources_and_sinks(
        graph.without_self_citations().materialized()
    ).materialized()
    results = [graph.edges.limit(0)]
    while not graph.edges.isEmpty():
        links = to_bidirectional_links(graph.edges)
        with network(links, lanes=["forward"]) as neighbours:
            initial = _init_labels(links.select("id", "forward"))
            step, priority = partial(
                _propagate_labels, neighbours, len(results)
            ), partial(_label_priority_expr, len(results), initial)
            is_better_label = f"{priority('label')} < {priority('known_label')}"
            labels = neighbours.spread(
                initial, neighbours.keys, step, "changed", is_better_label
            )
        label_pairs = labels.groupBy("id").agg(
            F.expr("max(IF(forward, label, NULL)) AS above"),
            F.expr("max(IF(forward, NULL, label)) AS below"),
        )
        results.append(label_pairs.filter("above = below").select("id", "above"))
        labelled_edges = graph.with_both_ends(
            graph.edges, label_pairs.filter("above != below"), "inner"
        )
        same_label_edges = labelled_edges.filter(
            "src_above = dst_above AND src_below = dst_below"
        )
        graph = _trim_sources_and_sinks(
            CitationGraph(same_label_edges, distinct=True).materialized()
        ).materialized()
    members = materialize(reduce(DataFrame.union, results).toDF("id", "label"))
    return assign_group_ids(members, "component").filter("component_size > 1")


def _trim_sources_and_sinks(graph: CitationGraph) -> CitationGraph:
    """Return the subgraph on or between cycles. Each source or sink notifies its neighbours once and is dropped."""
    if graph.edges.isEmpty():
        return graph
    is_source_or_sink = "(in_degree = 0 OR out_degree = 0)"
    degree_aggs = [
        F.expr(
            f"max(IF(own AND NOT {is_source_or_sink}, {degree}, NULL)) - count_if(NOT own AND {direction}) AS {degree}"
        )
        for degree, direction in (
            ("in_degree", "forward"),
            ("out_degree", "NOT forward"),
        )
    ]

    def update_degrees(degrees: DataFrame) -> DataFrame:
        return (
            neighbours.send(degrees, is_source_or_sink)
            .groupBy("id")
            .agg(*degree_aggs)
            .filter("in_degree IS NOT NULL")
        )

    with network(to_bidirectional_links(graph.edges)) as neighbours:
        remaining_ids = neighbours.settle(
            graph.degrees(), update_degrees, is_source_or_sink
        ).select("id")
    return CitationGraph(
        graph.with_both_ends(graph.edges, remaining_ids, "left_semi"), distinct=True
    )


def _init_labels(nodes: DataFrame) -> DataFrame:
    return nodes.distinct().selectExpr("*", "id AS label", "true AS changed")


def _label_priority_expr(seed: int, labels: DataFrame, column: str) -> str:
    # The hash is collision-free on integers. Other id types need the id itself as a tie-breaker.
    hash_expr = f"xxhash64({seed}, {column})"
    if isinstance(labels.schema["label"].dataType, IntegralType):
        return hash_expr
    return f"struct({hash_expr} AS hash, {column} AS id)"


def _propagate_labels(
    links: MessagePassingGraph, seed: int, labels: DataFrame
) -> DataFrame:
    priority = _label_priority_expr(seed, labels, "label")
    merged = (
        links.send(labels, "changed")
        .groupBy(*links.keys)
        .agg(
            F.expr(f"min_by(label, {priority}) AS label"),
            F.expr("max(IF(own, label, NULL)) AS earlier"),
        )
    )
    return merged.selectExpr(*links.keys, "label", "NOT (label <=> earlier) AS changed")


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose ``(id, label)`` mappings, each of which remaps some of the labels from the previous one."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        relabelled = salted_lookup_join(
            mapping, composed.toDF("label", "final"), "label", "left"
        )
        composed = relabelled.selectExpr("id", "coalesce(final, label) AS label")
    return composed if len(mappings) == 1 else materialize(composed)


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Convert ``(id, label)`` to ``(paper_id, <prefix>_id, <prefix>_size)``; a group's id is its smallest paper id."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return salted_lookup_join(labels, groups, "label").selectExpr(
        "id AS paper_id", f"{prefix}_id", f"{prefix}_size"
    )

"""Graph cohesion metrics: triangles, k-trusses and k-cores.

The graph is treated as undirected. Two distinct papers are linked if either cites the other.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.network.blocks import EDGES_PER_BLOCK, BlockGraph, Superstep, in_blocks
from citeweave.network.messaging import STEPS_PER_CHECKPOINT
from citeweave.operators.graph import CitationGraph
from citeweave.operators.triplets import triplets
from citeweave.sources.scratch import WorkingTable, materialize

_LEVELS_PER_BAND = 12
_MAX_BROADCAST_TRIANGLES = 100_000


def _compute_degrees(links: CitationGraph) -> DataFrame:
    return links.degrees().selectExpr("id", "in_degree + out_degree AS degree")


def find_triangles(links: CitationGraph) -> DataFrame:
    """Return one ``(a, b, c)`` row per triangle in an undirected graph.

    Orienting each edge towards its higher-degree endpoint makes every triangle match exactly one triplet, and
    bounds each paper's out-degree by sqrt(2m).
    """
    with_degrees = links.with_both_ends(links.edges, _compute_degrees(links), "inner")
    oriented = with_degrees.selectExpr(
        "IF(src_degree <= dst_degree, src, dst) AS src",
        "IF(src_degree <= dst_degree, dst, src) AS dst",
    )
    return triplets(CitationGraph(oriented, distinct=True).materialized())


def clustering_coefficients(graph: CitationGraph) -> DataFrame:
    """Return ``(paper_id, degree, triangle_count, clustering)`` with each paper's local clustering coefficient."""
    links = graph.undirected()
    vertices = find_triangles(links).select(
        F.explode(F.array("a", "b", "c")).alias("id")
    )
    triangle_counts = (
        _compute_degrees(links)
        .join(vertices.groupBy("id").count(), "id", "left")
        .fillna(0, ["count"])
    )
    return triangle_counts.selectExpr(
        "id AS paper_id",
        "degree",
        "count AS triangle_count",
        "IF(degree > 1, count / (degree * (degree - 1D) / 2), 0D) AS clustering",
    )


def truss_links(graph: CitationGraph, min_triangles: int = 2) -> DataFrame:
    """Return ``(paper_a, paper_b, triangle_count)`` for the edges of the truss.

    The truss is the largest subgraph in which every edge belongs to at least ``min_triangles`` triangles.
    Triangles are enumerated once and then pruned iteratively. Each edge with too little support selects one of its
    triangles for removal, so the join key is the whole triangle and an edge in many triangles causes no skew.
    When an iteration removes few triangles, they are broadcast and only their edges are recounted.
    """

    def sort_vertices(triangles: DataFrame) -> DataFrame:
        ordered = triangles.select(
            F.sort_array(F.array(*triangles.columns)).alias("corner")
        )
        return ordered.selectExpr("corner[0] AS a", "corner[1] AS b", "corner[2] AS c")

    remaining = WorkingTable(sort_vertices(find_triangles(graph.undirected())))
    edges_to_check = _sides(remaining.frame)
    while True:
        low_support = _support(edges_to_check).filter(
            F.col("triangle_count") < min_triangles
        )
        to_remove = materialize(
            sort_vertices(low_support.select("paper_a", "paper_b", "apex"))
        )
        if not (removal_count := to_remove.count()):
            return _support(_sides(remaining.frame)).drop("apex")
        can_broadcast = removal_count <= _MAX_BROADCAST_TRIANGLES
        removed = F.broadcast(to_remove) if can_broadcast else to_remove
        remaining = remaining.replaced_by(
            remaining.frame.join(removed, ["a", "b", "c"], "left_anti")
        )
        edges_to_check = _sides(remaining.frame)
        if can_broadcast:
            edges_to_check = edges_to_check.join(
                F.broadcast(_sides(to_remove).drop("apex")),
                ["paper_a", "paper_b"],
                "left_semi",
            )


def _sides(triangles: DataFrame) -> DataFrame:
    return triangles.selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (paper_a, paper_b, apex)"
    )


def _support(sides: DataFrame) -> DataFrame:
    return sides.groupBy("paper_a", "paper_b").agg(
        F.count("*").alias("triangle_count"), F.min("apex").alias("apex")
    )


def core_numbers(graph: CitationGraph) -> DataFrame:
    """Return ``(paper_id, core_number)``, where the core number is the largest k whose k-core contains the paper.

    Each pass peels a band of consecutive k values at once. The remaining papers form the subgraph for the
    next band, which starts at their minimum degree.
    """
    links, results = graph.undirected(), []
    while True:
        min_degree, levels = _peel_band(links)
        results.append(
            levels.filter(f"level < {_LEVELS_PER_BAND}").selectExpr(
                "id", f"int({min_degree} + level)"
            )
        )
        remaining = levels.filter(f"level = {_LEVELS_PER_BAND}").select("id")
        if remaining.isEmpty():
            return reduce(DataFrame.union, results).toDF("paper_id", "core_number")
        links = CitationGraph(
            links.with_both_ends(links.edges, remaining, "left_semi"), distinct=True
        ).materialized()


def _peel_band(links: CitationGraph) -> tuple[int, DataFrame]:
    """Return the minimum degree and ``(id, level)``: each core number's offset from it, capped at the band width.

    For each k, a paper counts its neighbours that are still in the k-core. When the count falls below k, it
    sends them a decrement and clears its own counter. Counters are plain sums, so messages to a hub are combined
    before the shuffle. Most values of k converge early, and only the counters of the rest are carried forward.
    """
    with in_blocks(links, EDGES_PER_BLOCK // 2) as blocks:
        block_minima = blocks.advance(
            lambda saved: saved.sum(axis=0),
            [],
            lambda saved, degrees: (saved, [degrees.min()]),
        )
        min_degree = int(min((degree for [degree] in block_minima), default=0))
        k_values, active_mask = (
            np.arange(min_degree + 1, min_degree + _LEVELS_PER_BAND + 1),
            None,
        )
        while len(k_values) and (
            pending_removals := _run_peeling_steps(blocks, k_values, active_mask)
        ):
            active_mask = sum(pending_removals) > 0
            k_values = k_values[active_mask]
        return min_degree, blocks.rows(level=-1)


def _run_peeling_steps(
    blocks: BlockGraph, k_values: np.ndarray, active_mask: np.ndarray | None
) -> list[np.ndarray]:
    """Run a batch of supersteps for each k in ``k_values`` and return, per block, the pending removals for each k.

    The state has one lane of counters per k. ``active_mask`` selects the lanes that have not converged, and is None
    on the first call. A counter includes the paper itself, so it is positive exactly until the paper is removed.
    The last lane holds the number of cores in the band that still contain the paper.
    """
    k = k_values[:, None]

    def initialize(saved: np.ndarray) -> np.ndarray:
        return (
            np.tile(1 + saved.sum(axis=0), k.shape)
            if active_mask is None
            else saved[:-1][active_mask]
        )

    def should_remove(counters: np.ndarray) -> np.ndarray:
        return (counters > 0) & (counters <= k)

    def split(counters: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return counters * (counters > k), -should_remove(counters).astype(np.int8)

    def finalize(
        saved: np.ndarray, counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        converged_cores = (
            0
            if active_mask is None
            else saved[-1] - (initialize(saved) > 0).sum(axis=0)
        )
        return np.vstack(
            [counters.clip(0), converged_cores + (counters > 0).sum(axis=0)]
        ), should_remove(counters).sum(axis=1)

    return blocks.advance(
        initialize, [Superstep(("src", "dst"), split)] * STEPS_PER_CHECKPOINT, finalize
    )

"""Exact two-hop path counts that avoid replicating long reference lists to every citing paper.

Papers that cite the same long-list papers share a *bundle*, whose reference lists are merged once. Each target
in the merged list has the same path count through the bundle for every member. Jobs that need only totals or
the top N pairs per paper read them from the merged list, and enumerate only pairs that also have other paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import (
    join_slot_ranges,
    add_row_index,
    top_n_per_group,
)
from citeweave.operators.skew import (
    salted_many_to_many_join,
    find_hot_keys,
    salted_lookup_join,
)
from citeweave.operators.two_hop import find_two_hop_paths
from citeweave.sources.scratch import materialize

# Long lists beyond this per-paper limit are expanded like short ones.
_LISTS_PER_BUNDLE = 32


class TwoHopRoutes:
    """Two-hop paths made of an edge in ``first_hops`` (default: ``graph``) followed by an edge in ``graph``.

    ``members`` holds ``(id, bundle, owners)`` for each paper that cites a long-list paper. ``merged`` holds
    ``(bundle, dst, bundled)``, where ``bundled`` is the number of lists in the bundle that contain ``dst``.
    Both are None if the graph has no long lists.
    """

    def __init__(self, graph: CitationGraph, first_hops: CitationGraph | None = None):
        self.graph = graph
        self.first_hops = first_hops or graph
        self.members = self.merged = None
        if graph.long_lists is not None:
            self.members = _choose_bundles(
                self.first_hops.join_at("dst", self.first_hops.edges, graph.long_lists)
            )
            owners = self.members.filter("id = bundle").select(
                "bundle", F.explode("owners").alias("src")
            )
            targets = salted_many_to_many_join(
                owners,
                graph.long_list_edges,
                "src",
                *find_hot_keys(owners, "src"),
                graph.hot["src"],
            )
            self.merged = materialize(
                targets.groupBy("bundle", "dst").agg(F.count("*").alias("bundled"))
            )

    def count(
        self, also: Sequence[DataFrame] = (), *, list_first_hops: bool = True
    ) -> DataFrame:
        """Return ``(src, dst, path_count, is_edge, bundled)``; ``bundled`` counts paths via the bundle of ``src``.

        Includes every first hop, every pair in ``also`` and every pair with a path outside the bundle.
        If ``list_first_hops`` is False, first hops are neither added nor flagged with ``is_edge``.
        """
        first_hops = self.first_hops
        unbundled = self.outside_bundles(first_hops)
        rows = find_two_hop_paths(self.graph, unbundled).selectExpr(
            "a AS src", "c AS dst", "1 AS routes", "false AS is_edge"
        )
        if list_first_hops:
            rows = rows.union(first_hops.edges.selectExpr("src", "dst", "0", "true"))
        for extra_pairs in also:
            rows = rows.union(extra_pairs.selectExpr("src", "dst", "0", "false"))
        pairs = rows.groupBy("src", "dst").agg(
            F.sum("routes").alias("path_count"), F.max("is_edge").alias("is_edge")
        )
        if self.members is None:
            return pairs.withColumn("bundled", F.lit(0))

        # Pairs without a bundle use their own src as the join key, since null keys would skew the join.
        pairs = first_hops.join_at("src", pairs, self.members.drop("owners"), "left")
        pairs = pairs.withColumn("bundle", F.coalesce("bundle", "src"))
        pairs = salted_lookup_join(
            pairs,
            self.merged,
            ["dst", "bundle"],
            "left",
            hot=self.graph.hot["dst"],
            spread_by=["src"],
        )
        pairs = pairs.fillna(0, ["bundled"])
        return pairs.selectExpr(
            "src", "dst", "path_count + bundled AS path_count", "is_edge", "bundled"
        )

    def outside_bundles(self, hops: CitationGraph) -> CitationGraph:
        """Filter ``hops`` to the first hops whose ``dst`` does not own a list in the bundle of their ``src``."""
        if self.members is None:
            return hops
        with_bundles = hops.join_at("src", hops.mentions, self.members, "left")
        unbundled = with_bundles.filter(
            "owners IS NULL OR NOT array_contains(owners, dst)"
        )
        return CitationGraph(
            unbundled, distinct=hops.edges is hops.mentions
        ).materialized()

    def bundled_pairs(self) -> DataFrame:
        """Return ``(bundled, pair_count)``, a histogram of bundled path counts, including pairs ``count`` omits."""
        target_counts = self.merged.groupBy("bundle", "bundled").agg(
            F.count("*").alias("targets")
        )
        counts = target_counts.join(
            self.members.groupBy("bundle").agg(F.count("*").alias("sources")), "bundle"
        )
        return counts.groupBy("bundled").agg(
            F.expr("sum(sources * targets) AS pair_count")
        )

    def heads(self, depths: DataFrame, priority: DataFrame | None = None) -> DataFrame:
        """Return ``(src, dst)`` with each paper's top ``depth`` bundle targets for each bundled path count.

        ``depths`` is ``(id, depth)``. Targets are ordered by ``priority (id, priority)`` descending, then by id.
        """
        targets = self.merged
        order_by = ["bundle", "bundled", "dst"]
        if priority is not None:
            targets = salted_lookup_join(
                targets, priority.toDF("dst", "priority"), "dst", "left"
            )
            order_by.insert(2, F.desc("priority"))
        targets = add_row_index(targets, order_by, "slot")
        ranges = targets.groupBy("bundle", "bundled").agg(
            F.min("slot").alias("first_slot"), F.max("slot").alias("end")
        )
        requests = salted_lookup_join(
            self.members.drop("owners"), ranges, "bundle"
        ).join(depths.toDF("id", "depth"), "id")
        requests = requests.selectExpr(
            "id AS src", "first_slot", "least(first_slot + depth - 1, end) AS last_slot"
        )
        return join_slot_ranges(
            materialize(requests), targets.select("slot", "dst")
        ).select("src", "dst")


def _choose_bundles(long_list_hops: DataFrame) -> DataFrame:
    """From ``(src, dst, list_length)``, bundle the prefix of each paper's longest lists that saves the most rows.

    A list is cheaper to expand than to merge if few other papers would share the resulting bundle. The bundle
    id is the smallest member id.
    """
    longest = top_n_per_group(
        long_list_hops, "src", [F.desc("list_length"), "dst"], _LISTS_PER_BUNDLE
    )
    prefix_window = Window.partitionBy("src").orderBy("place")
    candidates = longest.select(
        F.col("src").alias("id"),
        F.collect_list("dst").over(prefix_window).alias("owners"),
        F.sum("list_length").over(prefix_window).alias("length"),
    )
    candidates = materialize(candidates.withColumn("option", F.xxhash64("owners")))
    with_counts = salted_lookup_join(
        candidates,
        candidates.groupBy("option").agg(F.count("*").alias("sharers")),
        "option",
    )
    best = F.max_by(
        F.struct("option", "owners"),
        F.expr("struct(length - length / sharers, -length)"),
    )
    selected = materialize(
        with_counts.groupBy("id").agg(best.alias("best")).select("id", "best.*")
    )
    bundle_ids = selected.groupBy("option", "owners").agg(F.min("id").alias("bundle"))
    return materialize(
        salted_lookup_join(selected, bundle_ids, ["option", "owners"]).select(
            "id", "bundle", "owners"
        )
    )


def find_uncited_candidates(
    graph: CitationGraph,
    top_n: int,
    priority: DataFrame | None = None,
    also: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return ``(src, dst, path_count)`` for other papers that ``src`` reaches in two hops but does not cite.

    A pair is pruned only if ``top_n`` other pairs with the same ``src`` have at least as many paths and rank
    ahead of it by ``priority (id, priority)`` descending, then by id. Uncited pairs in ``also`` are included
    even if they have no path.
    """
    routes = TwoHopRoutes(graph)
    if routes.members is not None:
        # This depth leaves top_n targets even if the paper itself and all its references rank first.
        depths = graph.edge_counts("src", "listed").selectExpr(
            "id", f"listed + 1 + {top_n}"
        )
        also = [*also, routes.heads(depths, priority)]
    return (
        routes.count(also)
        .filter("NOT is_edge AND src != dst")
        .select("src", "dst", "path_count")
    )

"""The exact pass of the Jaccard join, over texts partitioned into blocks of bounded weight.

Each block indexes its own sets (see ``citeweave.llm.pigeonhole``). To find matches in another block, a set is
routed there as a *query*. Routing is based on the segment subsets that several blocks share. Sets that differ by
at most H tokens agree on one of the H + 1 rarest subsets of each, so only those are *probed*.

To avoid quadratic work on a large cluster of near duplicates, queries run in two rounds:

1. Every set is verified against its own block and one other. This connects nearly all of such a cluster.
2. A set queries every block in which a set with a smaller component label probes the same subset. A label is the
   component's minimum hashed node id, so large components tend to receive queries rather than send them.

Two loose sets (see ``jaccard_screen.find_tight_texts``) cannot be similar, so such pairs are not routed or verified.

``connect_all`` is for callers that need every link, and does incur the cost of verifying each pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from citeweave.llm.arrays import offsets_to_row_indices
from citeweave.llm.components import connected_components
from citeweave.llm.pigeonhole import PartitionScheme, SegmentIndex
from citeweave.llm.rows import (
    apply_to_groups,
    balanced_join,
    join_salted_groups,
    used_salts,
    with_salt,
)
from citeweave.llm.shingles import shingle_sets
from citeweave.operators.skew import salted_many_to_many_join, find_hot_keys
from citeweave.sources.scratch import materialize

_MAX_VISITORS_PER_MEMBER = 4
_INITIAL_BATCH_SIZE = 4
_PROBES_SCHEMA = (
    "node long, is_tight boolean, block long, signature long, first_block long"
)
_LINKS_SCHEMA = "a long, b long, jaccard double"


def connect(
    sets: DataFrame, tasks: "BlockTasks", block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return links ``(a, b, jaccard)`` and components ``(node, label)`` for ``sets (node, block, weight, is_tight, text)``."""
    probes = materialize(_find_cross_block_probes(sets, tasks))
    # Pick the block pseudo-randomly so that a whole cluster does not query one block that holds only an outlier.
    random_block = F.min_by("first_block", F.xxhash64("node", "signature")).alias(
        "block"
    )
    routes = probes.filter("first_block != block").groupBy("node").agg(random_block)
    block_groups = _group_blocks_with_visitors(
        sets.withColumn("label", F.col("node")), routes, block_weight, at_home=True
    )
    links = materialize(apply_to_groups(block_groups, tasks.link, _LINKS_SCHEMA))
    labels = connected_components(links)

    def with_labels(df: DataFrame) -> DataFrame:
        return df.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )

    block_groups = _group_blocks_with_visitors(
        with_labels(sets),
        _remaining_visits(with_labels(probes)),
        block_weight,
        at_home=False,
    )
    second_round_links = materialize(
        apply_to_groups(block_groups, tasks.link, _LINKS_SCHEMA)
    )
    return links.union(second_round_links), connected_components(
        second_round_links.select("a", "b").union(labels)
    )


def connect_all(
    sets: DataFrame, tasks: "BlockTasks", block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Like ``connect``, but return a link for every similar pair, found by the set with the larger node id."""
    node_label = F.col("node").alias("label")
    routes = _remaining_visits(
        _find_cross_block_probes(sets, tasks).select("*", node_label)
    )
    block_groups = _group_blocks_with_visitors(
        sets.select("*", node_label), routes, block_weight, at_home=True
    )
    links = materialize(apply_to_groups(block_groups, tasks.link_all, _LINKS_SCHEMA))
    return links, connected_components(links)


def _find_cross_block_probes(sets: DataFrame, tasks: "BlockTasks") -> DataFrame:
    """Return ``(node, is_tight, block, signature, first_block)`` for probed subsets that occur in several blocks."""
    blocks = sets.select("node", "is_tight", "block", "text").groupBy("block")
    counts = apply_to_groups(
        blocks, tasks.count_subsets, "signature long, block long, sets long"
    )
    counts = materialize(with_salt(counts, "block"))
    signature_stats = counts.groupBy("signature").agg(
        F.sum("sets").alias("cost"),
        F.min("block").alias("first_block"),
        F.count("*").alias("blocks"),
        used_salts(),
    )
    shared_signatures = join_salted_groups(
        counts, signature_stats.filter("blocks > 1"), "signature"
    )
    costs = shared_signatures.select(
        "block", "signature", "cost", "first_block"
    ).groupBy("block")

    def choose_block_probes(members: pa.Table, signature_costs: pa.Table) -> pa.Table:
        return tasks.choose_probes(members, signature_costs.sort_by("signature"))

    return blocks.cogroup(costs).applyInArrow(choose_block_probes, _PROBES_SCHEMA)


def _group_blocks_with_visitors(
    sets: DataFrame, routes: DataFrame, block_weight: int, at_home: bool
) -> GroupedData:
    """Group each block's members with the queries sent to it by ``routes (node, block)``, replicating hot blocks.

    Queries probe their target block. If ``at_home`` is set, so do the members of the block's first replica.
    """
    routes = materialize(
        with_salt(routes.join(sets.select("node", "weight"), "node"), "node")
    )
    num_replicas = F.ceil(
        F.sum("weight") / (_MAX_VISITORS_PER_MEMBER * block_weight)
    ).alias("copies")
    replica_counts = routes.groupBy("block").agg(num_replicas, used_salts())
    columns = ["block", "node", "label", "is_tight", "text"]

    queries = join_salted_groups(routes, replica_counts, "block").join(
        sets.select(*columns[1:]), "node"
    )
    queries = queries.selectExpr(
        *columns, "pmod(xxhash64(1, node), copies) AS copy", "false AS is_member"
    )
    members = sets.join(
        replica_counts.select("block", "copies"),
        "block",
        "left" if at_home else "inner",
    )
    members = members.selectExpr(
        *columns, "explode(sequence(0, nvl(copies, 1) - 1))", "true"
    )
    is_probe = ~F.col("is_member") | ((F.col("copy") == 0) & at_home)
    return (
        queries.union(members).withColumn("probes", is_probe).groupBy("block", "copy")
    )


def _remaining_visits(probes: DataFrame) -> DataFrame:
    """Return a ``(node, block)`` route to each other block where a candidate with a smaller label probes the same subset.

    Each subset has two posting lists of blocks. Tight sets look up the list of all blocks that probe it, and loose
    sets the list of blocks where a tight set probes it. Lists with many lookups and many blocks use a salted join.
    """
    probes = materialize(probes.drop("first_block"))
    for_tight = F.expr(
        "explode(IF(is_tight, array(true, false), array(true))) AS for_tight"
    )
    postings = probes.select("*", for_tight).selectExpr(
        "xxhash64(signature, for_tight) AS list", "block AS host", "label"
    )
    block_postings = materialize(
        postings.groupBy("list", "host").agg(F.min("label").alias("host_label"))
    )
    min_labels = block_postings.groupBy("list").agg(F.min("host_label").alias("leader"))
    keyed_probes = probes.selectExpr(
        "xxhash64(signature, is_tight) AS list", "node", "block", "label"
    )
    lookups = materialize(
        balanced_join(keyed_probes, min_labels, ["list"], ["node"])
        .filter("label > leader")
        .drop("leader")
    )
    pairs = salted_many_to_many_join(
        lookups,
        block_postings,
        "list",
        *find_hot_keys(lookups, "list"),
        *find_hot_keys(block_postings, "list"),
    )
    return (
        pairs.filter("host_label < label AND host != block")
        .selectExpr("node", "host AS block")
        .distinct()
    )


@dataclass(frozen=True)
class BlockTasks:
    """Per-block Arrow functions for a given partition scheme and shingles of ``width`` words."""

    scheme: PartitionScheme
    width: int

    def _sets(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(table["text"].combine_chunks(), self.width)

    def count_subsets(self, members: pa.Table) -> pa.Table:
        """Count how many of a block's sets contain each segment subset."""
        signatures, counts = np.unique(
            self.scheme.cut(*self._sets(members)).signatures, return_counts=True
        )
        block = pa.repeat(members["block"][0], len(counts))
        return pa.table(
            {"signature": signatures.view(np.int64), "block": block, "sets": counts}
        )

    def choose_probes(self, members: pa.Table, signature_costs: pa.Table) -> pa.Table:
        """Select subsets to probe using one global order: block-local subsets first, then by cost and signature."""
        segments = self.scheme.cut(*self._sets(members))
        signatures = segments.signatures.view(np.int64)
        shared_signatures = signature_costs["signature"].to_numpy()
        cost_indices = np.searchsorted(shared_signatures, signatures)
        is_shared = (
            np.searchsorted(shared_signatures, signatures, "right") > cost_indices
        )
        cost_indices = cost_indices[is_shared]
        entries = offsets_to_row_indices(segments.offsets)[is_shared]

        order = np.lexsort(
            (cost_indices, signature_costs["cost"].to_numpy()[cost_indices], entries)
        )
        cost_indices = cost_indices[order]
        entries = entries[order]
        num_costlier = (
            np.searchsorted(entries, entries, "right") - np.arange(len(entries)) - 1
        )
        num_skippable = np.diff(segments.offsets) - segments.distances - 1
        is_probed = num_costlier >= num_skippable[entries]
        probed_subsets = signature_costs.select(
            ["block", "signature", "first_block"]
        ).take(cost_indices[is_probed])
        probe_nodes = members.select(["node", "is_tight"]).take(
            segments.sets[entries[is_probed]]
        )
        return pa.table(
            probe_nodes.columns + probed_subsets.columns,
            probe_nodes.column_names + probed_subsets.column_names,
        )

    def link(self, block_rows: pa.Table) -> pa.Table:
        """Verify each probe's candidates in batches of doubling size, skipping those already in its component."""
        block_rows = block_rows.sort_by(
            [("is_member", "descending"), ("node", "ascending")]
        )
        tokens, offsets = self._sets(block_rows)
        num_members = block_rows["is_member"].to_numpy().sum()
        index = SegmentIndex(
            self.scheme, tokens[: offsets[num_members]], offsets[: num_members + 1]
        )

        labels = block_rows["label"].to_numpy().copy()
        pairs = []
        similarities = []
        is_tight = block_rows["is_tight"].to_numpy()
        for probe in np.flatnonzero(
            block_rows["probes"].to_numpy() & (is_tight | is_tight[:num_members].any())
        ):
            probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
            pending = index.candidates(probe_tokens, larger_too=probe >= num_members)
            batch_size = _INITIAL_BATCH_SIZE
            pending = pending[is_tight[pending] | is_tight[probe]]
            while len(pending := pending[labels[pending] != labels[probe]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 2 * batch_size
                overlaps = index.overlaps(probe_tokens, batch)
                is_similar = self.scheme.are_similar(
                    overlaps, len(probe_tokens), index.sizes[batch]
                )
                for neighbor, overlap in zip(batch[is_similar], overlaps[is_similar]):
                    if labels[neighbor] != labels[probe]:
                        labels[labels == labels[probe]] = labels[neighbor]
                        pairs.append((probe, neighbor))
                        similarities.append(
                            overlap
                            / (len(probe_tokens) + index.sizes[neighbor] - overlap)
                        )
        a, b = block_rows["node"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b, "jaccard": np.array(similarities)})

    def link_all(self, block_rows: pa.Table) -> pa.Table:
        """Verify each probe against all of its candidates that have a smaller node id."""
        block_rows = block_rows.sort_by(
            [("is_member", "descending"), ("node", "ascending")]
        )
        tokens, offsets = self._sets(block_rows)
        num_members = block_rows["is_member"].to_numpy().sum()
        index = SegmentIndex(
            self.scheme, tokens[: offsets[num_members]], offsets[: num_members + 1]
        )

        nodes = block_rows["node"].to_numpy()
        links = [pa.table({"a": nodes[:0], "b": nodes[:0], "jaccard": np.zeros(0)})]
        for probe in np.flatnonzero(block_rows["probes"].to_numpy()):
            probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
            candidates = index.candidates(probe_tokens)
            if len(to_verify := candidates[nodes[candidates] < nodes[probe]]):
                overlaps = index.overlaps(probe_tokens, to_verify)
                sizes = index.sizes[to_verify]
                endpoints = {
                    "a": np.full(len(to_verify), nodes[probe]),
                    "b": nodes[to_verify],
                }
                pairs = pa.table(
                    endpoints
                    | {"jaccard": overlaps / (len(probe_tokens) + sizes - overlaps)}
                )
                links.append(
                    pairs.filter(
                        self.scheme.are_similar(overlaps, len(probe_tokens), sizes)
                    )
                )
        return pa.concat_tables(links)

"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.network.components import compose_label_mappings, assign_group_ids
from citeweave.network.messaging import (
    MessagePassingGraph,
    to_bidirectional_links,
    network,
)
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import (
    salted_lookup_join,
    get_salt_count,
    replicate_across_salts,
    add_salt,
)
from citeweave.sources.scratch import materialize

_SWEEPS_PER_LEVEL = 4
_GAIN_TOLERANCE = 1e-12


class _Level:
    """A weighted graph whose nodes are communities. Edges are bidirectional; self-loops hold the internal weight.

    ``links`` must be materialized. Methods that take ``neighbours`` expect a ``MessagePassingGraph`` of the same links.
    """

    def __init__(self, links: DataFrame, degrees: DataFrame, total_weight: int):
        self.links = links
        self.degrees = materialize(degrees)
        self.total_weight = total_weight
        self.graph = CitationGraph(links, distinct=True)
        self.gains = self.graph.with_both_ends(links, self.degrees, "inner").selectExpr(
            "*",
            f"IF(src = dst, 0, greatest(0, weight - double(src_degree) * dst_degree / {total_weight})) AS gain",
        )
        # The join co-locates edges with the same dst, so partial aggregation combines them before the shuffle.
        node_stats = self.gains.groupBy("dst").agg(
            F.expr(
                f"sum(IF(src = dst, weight, 0)) - pow(max(dst_degree), 2) / {total_weight} AS inside"
            ),
            F.max("gain").alias("gain"),
        )
        modularity_sum, gain_sum = node_stats.agg(
            F.sum("inside"), F.sum("gain")
        ).first()
        self.modularity = modularity_sum / total_weight
        self.possible_gain = 2 * gain_sum / total_weight

    def contracted(
        self, neighbours: MessagePassingGraph, labels: DataFrame
    ) -> "_Level":
        """Return the next level, contracting all nodes with the same label into one."""
        messages = neighbours.send(labels, keep=False).selectExpr(
            "label AS src", "id AS dst", "weight"
        )
        labelled_edges = self._summed_at("dst", messages, labels)
        links = labelled_edges.groupBy("src", F.col("label").alias("dst")).agg(
            F.sum("weight").alias("weight")
        )
        degrees = (
            labels.join(self.degrees, "id")
            .groupBy("label")
            .agg(F.sum("degree"))
            .toDF("id", "degree")
        )
        return _Level(neighbours.save(links).frame, degrees, self.total_weight)

    def _summed_at(self, end: str, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        """Sum the ``weight`` of duplicate ``edges`` and join ``nodes`` on the ``end`` column, in one shuffle.

        Pre-aggregation only pays off for the edges of hot keys, which are then salted across several tasks.
        """

        def sum_weights(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.drop("weight").columns).agg(
                F.sum("weight").alias("weight")
            )

        nodes = nodes.withColumnRenamed("id", end)
        join_keys = [end]
        num_salts = get_salt_count(
            end, self.graph.hot[end], session.get_rows_per_salt(self.graph.spark)
        )
        if num_salts is not None:
            edges = edges.filter(num_salts == 1).unionByName(
                sum_weights(edges.filter(num_salts > 1))
            )
            edges = add_salt(edges, num_salts, "piece")
            nodes = replicate_across_salts(nodes, num_salts, "piece")
            join_keys = [end, "piece"]
        return (
            sum_weights(edges.repartition(*join_keys))
            .join(nodes, join_keys)
            .drop("piece")
        )

    def pair_up(self) -> DataFrame:
        """Return an ``(id, label)`` mapping that merges pairs of nodes that are each other's best match.

        The pair with the highest gain overall always qualifies. Pairs are disjoint, so their gains are additive
        and modularity is guaranteed to increase.
        """
        score = F.struct(
            "gain", F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
        )
        best_matches = materialize(
            self.gains.filter("gain > 0")
            .groupBy("src")
            .agg(F.max_by("dst", score).alias("dst"))
        )
        mutual_matches = best_matches.join(
            best_matches.toDF("dst", "src"), ["src", "dst"]
        ).toDF("id", "partner")
        return materialize(
            self.degrees.join(mutual_matches, "id", "left").selectExpr(
                "id", "least(id, partner) AS label"
            )
        )

    def regroup(self, neighbours: MessagePassingGraph, seed: int) -> DataFrame:
        """Return ``(id, label)`` after a few local-moving sweeps, in which all nodes may switch community at once."""
        members = self.degrees.selectExpr(
            "id", "degree", "id AS label", "degree AS volume"
        )
        for sweep in range(_SWEEPS_PER_LEVEL):
            if sweep:
                volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
                members = neighbours.save(
                    salted_lookup_join(members, volumes, "label")
                ).frame
            # Only move to higher-volume communities, breaking ties by hash, so that nodes cannot swap communities.
            can_move = f"struct(best_volume, xxhash64({seed}, best_label)) > struct(volume, xxhash64({seed}, label))"
            candidates = self._best_communities(neighbours, members)
            reassigned = candidates.selectExpr(
                "id", "degree", f"IF({can_move}, best_label, label) AS label"
            )
            members = neighbours.save(reassigned).frame
        return members.select("id", "label")

    def _best_communities(
        self, neighbours: MessagePassingGraph, members: DataFrame
    ) -> DataFrame:
        """Return ``members`` with the ``best_label`` and ``best_volume`` of each node's highest-gain community."""
        messages = neighbours.send(
            members.selectExpr("id", "id AS sender", "label", "volume")
        )
        # A node's own row gets zero weight and keeps its current community among the candidates.
        edges = messages.filter("own OR id != sender").selectExpr(
            "id", "label", "volume", "IF(own, 0, weight)"
        )
        candidates = self._summed_at(
            "src", edges.toDF("src", "dst", "dst_volume", "weight"), members
        )
        gain = f"weight - degree / {self.total_weight} * (dst_volume - IF(dst = label, degree, 0))"
        # Break ties in favour of the current community, then by hash.
        score = f"{gain} + 1e-9 * IF(dst = label, 2, xxhash64(src, dst) / pow(2, 63))"
        return candidates.groupBy(
            F.col("src").alias("id"), "degree", "label", "volume"
        ).agg(
            F.expr(f"max_by(dst, {score}) AS best_label"),
            F.expr(f"max_by(dst_volume, {score}) AS best_volume"),
        )


def detect_communities(graph: CitationGraph, min_gain: float = 0.1) -> DataFrame:
    """Return ``(paper_id, community_id, community_size)`` for every paper that cites or is cited by another.

    Nodes move to the neighbouring community with the highest modularity gain, then each community is contracted
    to a node. This repeats until the estimated remaining gain is at most ``min_gain`` times the current modularity.
    Simultaneous moves can conflict, so a level where they do not improve modularity falls back to merging pairs,
    which always does.
    """
    links = to_bidirectional_links(graph.undirected().materialized().edges).selectExpr(
        "id AS src", "to AS dst", "1L AS weight"
    )
    label_mappings = []
    if total_weight := links.count():
        level = _Level(
            materialize(links),
            links.groupBy("src").count().toDF("id", "degree"),
            total_weight,
        )
        while level.possible_gain > max(min_gain * level.modularity, _GAIN_TOLERANCE):
            with network(level.links.toDF("id", "to", "weight")) as neighbours:
                labels = level.regroup(neighbours, seed=len(label_mappings))
                next_level = level.contracted(neighbours, labels)
                if next_level.modularity <= level.modularity + _GAIN_TOLERANCE:
                    labels = level.pair_up()
                    next_level = level.contracted(neighbours, labels)
            level = next_level
            label_mappings.append(labels)
    singletons = links.selectExpr("src AS id", "src AS label").distinct()
    return assign_group_ids(
        compose_label_mappings(label_mappings or [singletons]), "community"
    )

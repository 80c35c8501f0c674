"""Connected components for similarity graphs, which consist mostly of dense clusters and stars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import join_salted_groups, used_salts, with_salt
from citeweave.network.components import compose_label_mappings
from citeweave.operators.ordering import add_row_index
from citeweave.sources.scratch import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply a vectorised union-find merge to each ``(left, right)`` pair.

    Updates ``roots`` in place, which maps every index to the smallest index in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame, slab_links: int = 1 << 18) -> DataFrame:
    """Return ``(node, label)`` for every endpoint of ``edges (a, b)``, labelled by its component's smallest node.

    Each iteration sorts the edges in both directions and splits them into chunks of ``slab_links`` rows, so a
    high-degree node may span many chunks. If a node gets different roots in different chunks, those roots are
    connected in the next iteration. Node ids should be hashes, so that paths shrink by a constant factor per
    iteration.
    """
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).distinct()
        chunks = add_row_index(symmetric_edges, ["a", "b"], "place").groupBy(
            F.expr(f"place DIV {slab_links}")
        )
        local_roots = chunks.applyInArrow(_find_local_roots, "id long, root long")
        # A node has at most one root per chunk.
        roots_by_node = local_roots.groupBy("id").agg(
            F.collect_set("root").alias("roots")
        )
        labels = materialize(roots_by_node.withColumn("label", F.array_min("roots")))
        label_mappings.append(labels.select("id", "label"))
        edges = labels.selectExpr("label AS a", "explode(roots) AS b").filter("a != b")
    return compose_label_mappings(label_mappings).toDF("node", "label")


def with_component_min(labelled_df: DataFrame, column: str) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` per component, to rows with ``node`` and ``label`` columns."""
    salted_df = with_salt(labelled_df, "node")
    return join_salted_groups(
        salted_df,
        salted_df.groupBy("label").agg(F.min(column).alias("smallest"), used_salts()),
        "label",
    )


def _find_local_roots(slab: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([slab["a"], slab["b"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_components(
        roots, endpoint_indices[: len(slab)], endpoint_indices[len(slab) :]
    )
    return pa.table({"id": nodes, "root": nodes[roots]})

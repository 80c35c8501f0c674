"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 matrix products.

Each label's vectors are split into blocks, and every pair of blocks forms a tile. Tiles are shuffled and
multiplied as int8 codes. If unit vectors u and v have quantisation errors e(u) and e(v), their cosine similarity
is within ``e(u) + e(v) + e(u) * e(v)`` of the quantised dot product. Pairs whose upper bound reaches the threshold
are candidates: only their vectors are fetched in full precision, and only those pairs are recomputed. Each tile
then emits link counts and a spanning forest, so the list of pairs is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm.arrays import from_list_array
from citeweave.llm.components import (
    connected_components,
    union_components,
    with_component_min,
)
from citeweave.llm.rows import (
    apply_to_groups,
    join_salted_groups,
    used_salts,
    with_salt,
)
from citeweave.sources.scratch import materialize

_TILE_KEYS = ("pool", "low", "high")
_LINKS_SCHEMA = "a long, b long, links long"
_ROWS_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 1 << 21
# Int8 dot products over this many dimensions stay below 2**24, where float32 arithmetic on integers is exact.
_MAX_EXACT_DIMENSIONS = 1024
# Tolerance for float32 rounding of the scales, the error bounds and their products.
_ROUNDING_MARGIN = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes * scales``, with each vector's L2 quantisation error in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_near_duplicates(
    vectors: DataFrame, threshold: float, block_rows: int = 2048
) -> DataFrame:
    """Link ``vectors (vec_id, embedding, label)`` with the same label and cosine similarity >= ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row. ``component_id`` is the smallest id in the
    row's connected component, and ``kept`` is true if it equals ``vec_id``. The cost is quadratic in the number
    of distinct vectors per label, so labels should be clusters of bounded size, such as k-means clusters.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked to each other, and
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    is_valid_embedding = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    flagged_df = vectors.selectExpr(
        "vec_id",
        "embedding",
        "label",
        f"(label IS NOT NULL AND {is_valid_embedding}) <=> true AS usable",
    )
    salted_df = with_salt(flagged_df.filter("usable"), "vec_id")
    distinct_df = salted_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), used_salts()
    )
    # The hash is bijective on integers, so node ids cannot collide.
    distinct_df = materialize(
        distinct_df.withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
    )

    candidates = _find_candidates(distinct_df, threshold, block_rows).join(
        distinct_df.select("node", "embedding", "copies"), "node"
    )
    tile_links = materialize(
        apply_to_groups(
            _group_by_tile(candidates), partial(_link_tile, threshold), _LINKS_SCHEMA
        )
    )
    components = connected_components(tile_links).join(
        distinct_df.select("node", "first_id"), "node"
    )
    component_ids = with_component_min(components, "first_id").select(
        "node", "smallest"
    )
    link_counts = tile_links.groupBy(F.col("b").alias("node")).agg(
        F.sum("links").alias("links")
    )
    result_exprs = [
        "copies - 1 + nvl(links, 0) AS n_links",
        "nvl(smallest, first_id) AS component_id",
    ]
    distinct_results = distinct_df.join(
        component_ids.join(link_counts, "node"), "node", "left"
    )
    distinct_results = distinct_results.selectExpr(
        "label", "embedding", "salts", *result_exprs
    )
    valid_results = join_salted_groups(
        salted_df, distinct_results, "label", "embedding"
    ).select("vec_id", "n_links", "component_id")
    result = valid_results.union(
        flagged_df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id")
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise the rows of a matrix and quantise them to int8 with a per-row scale."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantisedVectors(
        codes.astype(np.int8),
        scales[:, 0].astype(np.float32),
        errors.astype(np.float32),
    )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose cosine similarity may reach ``threshold``.

    If ``left is right``, each unordered pair is yielded once and self-pairs are skipped.
    """
    right_transposed = right.codes.T.astype(np.float32)
    dim_slices = [
        slice(start, start + _MAX_EXACT_DIMENSIONS)
        for start in range(0, len(right_transposed), _MAX_EXACT_DIMENSIONS)
    ]
    for batch_start in range(0, len(left.codes), _ROWS_PER_BATCH):
        rows = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        upper_bound = sum(
            left.codes[rows, dims].astype(np.float32) @ right_transposed[dims]
            for dims in dim_slices
        )
        upper_bound *= np.outer(left.scales[rows], right.scales)
        upper_bound += np.outer(1 + left.errors[rows], 1 + right.errors)
        left_idx, right_idx = np.divmod(
            np.flatnonzero(upper_bound >= 1 + threshold - _ROUNDING_MARGIN),
            len(right.codes),
        )
        pair_filter = (
            left_idx + batch_start < right_idx if left is right else slice(None)
        )
        yield left_idx[pair_filter] + batch_start, right_idx[pair_filter]


def _find_candidates(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``(pool, low, high, block, node)`` for each vector and tile in which it may have a match.

    A pool holds the vectors with the same label and length. A tile is the pool's blocks ``low`` and ``high``.
    """
    vectors = with_salt(
        distinct_df.select(
            "node", "label", "embedding", F.size("embedding").alias("length")
        ),
        "node",
    )
    pools = vectors.groupBy("label", "length").agg(
        F.min("node").alias("pool"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
        used_salts(),
    )
    block_assignments = join_salted_groups(
        vectors, pools, "label", "length"
    ).selectExpr(
        "pool",
        "blocks",
        "pmod(xxhash64(1, node), blocks) AS block",
        "node",
        "embedding",
    )
    quantised_blocks = block_assignments.groupBy("pool", "block").applyInArrow(
        _quantise_block,
        "pool long, blocks long, block long, nodes binary, codes binary, scales binary, errors binary",
    )
    tile_blocks = quantised_blocks.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    ).selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    return apply_to_groups(
        _group_by_tile(tile_blocks),
        partial(_find_tile_candidates, threshold),
        "pool long, low long, high long, block long, node long",
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count.

    Tiles are far more expensive to process than their size suggests, so AQE must not coalesce their partitions.
    """
    return df.repartition(
        session.get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)


def _matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    vectors = (
        from_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_block(table: pa.Table) -> pa.Table:
    arrays = {"nodes": table["node"].to_numpy(), **quantise(_matrix(table))._asdict()}
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {name: table[name][:1] for name in ("pool", "blocks", "block")} | serialized
    )


def _find_tile_candidates(threshold: float, table: pa.Table) -> pa.Table:
    block_nodes, quantised_blocks = [], []
    for block in table.to_pylist():
        block_nodes.append(np.frombuffer(block["nodes"], np.int64))
        codes = np.frombuffer(block["codes"], np.int8).reshape(len(block_nodes[-1]), -1)
        quantised_blocks.append(
            QuantisedVectors(
                codes,
                *(
                    np.frombuffer(block[name], np.float32)
                    for name in ("scales", "errors")
                ),
            )
        )
    candidate_masks = [np.zeros(len(nodes), bool) for nodes in block_nodes]
    for left_idx, right_idx in iter_candidate_pairs(
        quantised_blocks[0], quantised_blocks[-1], threshold
    ):
        candidate_masks[0][left_idx] = candidate_masks[-1][right_idx] = True
    row_indices = np.repeat(
        np.arange(len(table)), [mask.sum() for mask in candidate_masks]
    )
    candidate_nodes = np.concatenate(block_nodes)[np.concatenate(candidate_masks)]
    return (
        table.select([*_TILE_KEYS, "block"])
        .take(row_indices)
        .append_column("node", pa.array(candidate_nodes))
    )


def _link_tile(threshold: float, table: pa.Table) -> pa.Table:
    """Return each linked vector ``b`` with its union-find root ``a`` and the number of rows it links to in this tile."""
    table = table.sort_by("node")
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _matrix(table)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    block_indices = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
    quantised_blocks = [quantise(vectors[indices]) for indices in block_indices]

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = _COMPONENTS_PER_BATCH // vectors.shape[1] + 1
    for left_idx, right_idx in iter_candidate_pairs(
        quantised_blocks[0], quantised_blocks[-1], threshold
    ):
        for start in range(0, len(left_idx), batch_size):
            left = block_indices[0][left_idx[start : start + batch_size]]
            right = block_indices[-1][right_idx[start : start + batch_size]]
            cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                squared_norms[left] * squared_norms[right]
            )
            left = left[cosines >= threshold]
            right = right[cosines >= threshold]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_components(roots, left, right)
    return pa.table({"a": nodes[roots], "b": nodes, "links": link_counts}).filter(
        link_counts > 0
    )

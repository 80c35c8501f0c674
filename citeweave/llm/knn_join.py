"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

1. Assign queries and data to Voronoi cells using shared pivots, and collect per-cell statistics.
2. Combine neighbouring cells into query groups, and use the statistics to bound each group's search distance.
3. Replicate each data row only to the groups whose bounds cannot prune it.
4. Split each group into size-bounded tiles, compute the top k per tile, and merge the results per query.

The pivots and bounds affect only the shuffle volume, never the result. Clustered data is replicated to few groups.
Unclustered data is replicated to all of them, so the join degrades to a blocked cross join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from citeweave import session
from citeweave.llm import voronoi
from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
    to_list_array,
)
from citeweave.llm.rows import apply_to_groups
from citeweave.llm.vectors import as_matrix, filter_finite_vectors
from citeweave.operators.ordering import top_n_per_group
from citeweave.sources.scratch import materialize

_SAMPLED_ROWS_PER_PIVOT = 8
_SLOTS_PER_NEIGHBOUR = 4
_MIN_SLAB_ROWS = 256

VectorTransform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TilePlan:
    """Routing plan that maps rows to tiles.

    Each group's queries are split into ``parts`` and its data into ``slabs``; every (part, slab) pair is one tile.
    ``group_of`` maps each cell to its query group. ``needed_from[cell, group]`` is the minimum distance from the
    cell's pivot at which a row must be replicated to the group. Rows are assigned to a part or slab by hash.
    """

    group_of: np.ndarray
    needed_from: np.ndarray
    parts: np.ndarray
    slabs: np.ndarray

    def of_queries(self, cells: np.ndarray, row_hashes: np.ndarray) -> pa.Array:
        """Return the tile ids for each query: one per slab in its group."""
        groups = self.group_of[cells]
        offsets = counts_to_offsets(self.slabs[groups])
        row_indices = offsets_to_row_indices(offsets)
        return to_list_array(
            self._tiles(
                groups[row_indices],
                row_hashes[row_indices],
                concat_ranges(0, self.slabs[groups]),
            ),
            offsets,
        )

    def of_data(
        self, cells: np.ndarray, distances: np.ndarray, row_hashes: np.ndarray
    ) -> pa.Array:
        """Return the tile ids for each data row: one per query part in every group that needs the row."""
        is_needed = distances[:, None] >= self.needed_from[cells]
        groups = np.nonzero(is_needed)[1]
        offsets = counts_to_offsets(is_needed @ self.parts)
        parts = self.parts[groups]
        return to_list_array(
            self._tiles(
                np.repeat(groups, parts),
                concat_ranges(0, parts),
                row_hashes[offsets_to_row_indices(offsets)],
            ),
            offsets,
        )

    def _tiles(
        self, groups: np.ndarray, parts: np.ndarray, slabs: np.ndarray
    ) -> np.ndarray:
        first_tile = counts_to_offsets(self.parts * self.slabs)[groups]
        return (
            first_tile
            + parts % self.parts[groups] * self.slabs[groups]
            + slabs % self.slabs[groups]
        )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    group_rows: int = 4096,
    slab_rows: int = 16384,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``vec_id`` and an ``embedding``, and are scanned three times. Ranks start at 1, and
    ties are broken by ascending id, nulls last. ``skip_own_id`` excludes data rows with the same id as the query.
    Integer vectors produce exact long scores unless they overflow; all others are scored in double precision.

    At most ``max_pivots`` pivots are chosen from a sample of eight rows per pivot from each input. A task holds about
    ``group_rows`` queries and ``slab_rows`` data rows at a time, regardless of how many rows are duplicates.

    Vectors that are null or contain a null or non-finite component are dropped. Shorter vectors are zero-padded, so
    empty and zero vectors score 0. A null id never counts as a self-match. Neither data rows nor queries are
    deduplicated. Other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    inputs = [filter_finite_vectors(df) for df in (queries, data)]
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)
    inputs = [
        df.selectExpr("bigint(vec_id)", f"CAST(embedding AS array<{score_type}>)")
        for df in inputs
    ]

    tiled_df, dimensions = replicate_to_tiles(
        *inputs, k + skip_own_id, max_pivots, group_rows, slab_rows
    )
    tiles = tiled_df.repartitionById(
        session.get_shuffle_partitions(data.sparkSession), "task"
    ).groupBy("task", "tile")
    search_tile = partial(_tile_top_k, k, skip_own_id, dimensions, dtype)
    candidates_df = apply_to_groups(
        tiles,
        search_tile,
        f"query long, query_id long, vec_id long, score {score_type}",
    )
    top_k_df = top_n_per_group(
        candidates_df, "query", [F.desc("score"), F.asc_nulls_last("vec_id")], k
    )
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def replicate_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    num_neighbours: int,
    max_pivots: int,
    group_rows: int,
    slab_rows: int,
) -> tuple[DataFrame, int]:
    """Replicate finite vectors to the tiles that need them.

    Returns ``(task, tile, is_query, row, vec_id, embedding)`` rows and the maximum vector dimension. Every query
    shares exactly one tile with each data row that may be among its ``num_neighbours`` nearest with distinct ids.
    """
    spark = data.sparkSession
    norm_expr = "aggregate(embedding, 0D, (length, x) -> hypot(length, x))"
    union_df = queries.withColumn("is_query", F.lit(True)).union(
        data.withColumn("is_query", F.lit(False))
    )
    query_count, data_count, dimensions, max_norm = union_df.selectExpr(
        "count_if(is_query)",
        "count_if(NOT is_query)",
        "max(size(embedding))",
        f"max(IF(is_query, 0, {norm_expr}))",
    ).first()
    if not query_count or not data_count:
        return (
            union_df.selectExpr(
                "0 AS task",
                "0L AS tile",
                "is_query",
                "0L AS row",
                "vec_id",
                "embedding",
            ).limit(0),
            0,
        )

    num_pivots = min(max_pivots, int(data_count**0.5))
    inputs = [
        (queries, query_count, voronoi.lift_queries),
        (data, data_count, partial(voronoi.lift_data, longest=max_norm)),
    ]
    samples = [
        transform(
            _sample_vectors(
                df, row_count, num_pivots * _SAMPLED_ROWS_PER_PIVOT, dimensions
            )
        )
        for df, row_count, transform in inputs
    ]
    pivots = spark.sparkContext.broadcast(
        voronoi.choose_pivots(np.concatenate(samples), num_pivots)
    )
    queries, data = (
        _assign_cells(df, transform, pivots) for df, _, transform in inputs
    )

    cell_stats = _collect_cell_stats(
        queries, data, len(pivots.value), _SLOTS_PER_NEIGHBOUR * num_neighbours
    )
    num_tasks = session.get_shuffle_partitions(spark)
    tile_plan = _plan_tiles(
        pivots.value, cell_stats, num_neighbours, group_rows, slab_rows, num_tasks
    )
    broadcast_plan = spark.sparkContext.broadcast(vars(tile_plan))

    @F.arrow_udf("array<long>")
    def assign_query_tiles(cell: pa.Array, row: pa.Array) -> pa.Array:
        return TilePlan(**broadcast_plan.value).of_queries(
            cell.to_numpy(), _hash_row_numbers(row)
        )

    @F.arrow_udf("array<long>")
    def assign_data_tiles(
        cell: pa.Array, distance: pa.Array, row: pa.Array
    ) -> pa.Array:
        plan = TilePlan(**broadcast_plan.value)
        columns = (cell.to_numpy(), distance.to_numpy(), _hash_row_numbers(row))
        chunks = voronoi.iter_row_slices(len(row), plan.parts.sum())
        return pa.concat_arrays(
            [plan.of_data(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    routed_df = queries.withColumns(
        {"is_query": F.lit(True), "tiles": assign_query_tiles("cell", "row")}
    ).union(
        data.withColumns(
            {
                "is_query": F.lit(False),
                "tiles": assign_data_tiles("cell", "distance", "row"),
            }
        )
    )
    replicated_df = routed_df.selectExpr(
        "explode(tiles) AS tile", "is_query", "row", "vec_id", "embedding"
    )
    # Consecutive tiles share the same queries, so a task can merge their results before the final shuffle.
    return (
        replicated_df.selectExpr(
            f"int(tile * {num_tasks} DIV {tile_plan.parts @ tile_plan.slabs}) AS task",
            "*",
        ),
        dimensions,
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, dimensions: int
) -> np.ndarray:
    """Randomly sample up to ``sample_size`` vectors, falling back to the first row if the sample is empty."""
    sample = (
        vectors.sample(min(1.0, sample_size / row_count), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    return as_matrix(
        (sample if len(sample) else vectors.limit(1).toArrow())["embedding"], dimensions
    )


def _assign_cells(
    vectors: DataFrame, transform: VectorTransform, pivots: Broadcast
) -> DataFrame:
    """Materialize the vectors with a unique ``row`` id, their Voronoi ``cell`` and the ``distance`` to its pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = transform(as_matrix(batch["embedding"], pivots.value.shape[1] - 1))
            cells, distances = voronoi.assign_to_pivots(points, pivots.value)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    assigned_df = vectors.mapInArrow(
        assign_batches,
        vectors.schema.toNullable().add("cell", "integer").add("distance", "double"),
    )
    return materialize(assigned_df.withColumn("row", F.monotonically_increasing_id()))


def _collect_cell_stats(
    queries: DataFrame, data: DataFrame, num_cells: int, num_slots: int
) -> voronoi.CellStats:
    """Collect cell statistics to the driver: one row per cell for queries, one per (cell, hash slot) for data."""
    stats = voronoi.CellStats(
        *np.zeros((4, num_cells)), np.full((num_cells, num_slots), np.inf)
    )
    for cell, row_count, max_distance in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.queries[cell], stats.query_radius[cell] = row_count, max_distance
    by_slot = data.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(num_slots)))
    slot_stats_df = by_slot.agg(F.count("*"), F.min("distance"), F.max("distance"))
    for cell, slot, row_count, min_distance, max_distance in slot_stats_df.collect():
        stats.rows[cell] += row_count
        stats.nearest[cell, slot], stats.radius[cell] = min_distance, max(
            stats.radius[cell], max_distance
        )
    return stats


def _plan_tiles(
    pivots: np.ndarray,
    cell_stats: voronoi.CellStats,
    num_neighbours: int,
    group_rows: int,
    slab_rows: int,
    num_tasks: int,
) -> TilePlan:
    """Group the cells and split each group into size-bounded tiles, aiming for at least one tile per task."""
    groups = voronoi.group_cells(pivots, cell_stats.queries, group_rows)
    bounds = voronoi.needed_from(pivots, cell_stats, num_neighbours)
    cell_to_group = np.zeros(len(pivots), np.int64)
    for group_id, members in enumerate(groups):
        cell_to_group[members] = group_id
    group_bounds = np.stack([bounds[members].min(axis=0) for members in groups], axis=1)
    candidate_counts = cell_stats.rows @ (cell_stats.radius[:, None] >= group_bounds)
    parts = np.ceil(np.bincount(cell_to_group, cell_stats.queries) / group_rows)
    slab_rows = min(
        slab_rows, max(candidate_counts @ parts / num_tasks, _MIN_SLAB_ROWS)
    )
    return TilePlan(
        cell_to_group,
        group_bounds,
        parts.astype(np.int64),
        np.ceil(candidate_counts / slab_rows).astype(np.int64),
    )


def _hash_row_numbers(row_numbers: pa.Array) -> np.ndarray:
    return (splitmix64(row_numbers.to_numpy()) >> np.uint64(1)).astype(np.int64)


def _tile_top_k(
    k: int, skip_own_id: bool, dimensions: int, dtype: type, tile: pa.Table
) -> pa.Table:
    """Return the ``k`` highest-scoring data rows for each query in a tile."""
    tile = tile.sort_by([("is_query", "descending"), ("vec_id", "ascending")])
    query_count = int(tile["is_query"].to_numpy().sum())
    vectors = as_matrix(tile["embedding"], dimensions, dtype)
    # float64 is much faster, and is exact for integers as long as no sum can exceed 2**53.
    if (
        dtype is np.int64
        and np.abs(vectors, dtype=float).max(initial=0) ** 2 * dimensions < 2**53
    ):
        vectors = vectors.astype(np.float64)
    ids = tile["vec_id"].fill_null(0).to_numpy()
    has_id = tile["vec_id"].is_valid().to_numpy()

    matches = []
    for chunk in voronoi.iter_row_slices(query_count, len(tile) - query_count):
        query_rows = np.arange(query_count)[chunk]
        scores = vectors[query_rows] @ vectors[query_count:].T
        is_self_match = (
            (ids[query_rows, None] == ids[query_count:])
            & (has_id[query_rows, None] & skip_own_id)
            & has_id[query_count:]
        )
        query_idx, data_idx = np.nonzero(_top_k_mask(scores, is_self_match, k))
        matches.append(
            (
                query_rows[query_idx],
                data_idx + query_count,
                scores[query_idx, data_idx].astype(dtype),
            )
        )
    query_idx, data_idx, scores = map(np.concatenate, zip(*matches))
    query_columns = {
        "query": tile["row"].take(query_idx),
        "query_id": tile["vec_id"].take(query_idx),
    }
    return pa.table(
        query_columns | {"vec_id": tile["vec_id"].take(data_idx), "score": scores}
    )


def _top_k_mask(scores: np.ndarray, is_excluded: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest non-excluded scores per row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return ~is_excluded
    kth_score = np.partition(
        np.where(is_excluded, scores.min(initial=0), scores), -k, axis=1
    )[:, [-k]]
    is_above = (scores > kth_score) & ~is_excluded
    is_tied = (scores == kth_score) & ~is_excluded
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )

"""Pivot-based Voronoi partitioning, and distance bounds derived from per-cell statistics (Lu et al., VLDB 2012).

The state here scales with the number of pivots, not with the data. ``citeweave.llm.knn_join`` applies it to tables.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DISTANCES_PER_BATCH = 1 << 20
_KMEANS_ITERATIONS = 5
# Computed distances between points on the unit sphere are accurate to about 1e-8.
_ROUNDING_MARGIN = 1e-6


class CellStats(NamedTuple):
    """Summary statistics for each Voronoi cell.

    ``queries`` and ``query_radius`` are the number of queries and their maximum distance from the pivot; ``rows``
    and ``radius`` are the same for data rows. Ids are hashed into slots, and ``nearest[cell, slot]`` is the minimum
    distance in a slot, or infinity if the slot is empty.
    """

    queries: np.ndarray
    query_radius: np.ndarray
    rows: np.ndarray
    radius: np.ndarray
    nearest: np.ndarray


def lift_data(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Map data vectors onto the unit sphere so that maximum inner product search becomes nearest neighbour search.

    This is the reduction of Bachrach et al., 2014: an extra coordinate gives all vectors the same norm as the
    ``longest``. Queries must be mapped with ``lift_queries``.
    """
    scaled = vectors / (longest or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalize queries and append a zero coordinate. A zero vector stays at the origin, equidistant from all data."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1)[:, None], np.zeros(len(vectors))]
    )


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between points and pivots."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that bound the size of a matrix with ``num_columns`` columns. Always yields at least one."""
    batch_size = _DISTANCES_PER_BATCH // max(num_columns, 1) + 1
    return (
        slice(start, start + batch_size)
        for start in range(0, max(num_rows, 1), batch_size)
    )


def assign_to_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell index and its distance from that cell's pivot."""
    cells = np.zeros(len(points), np.int32)
    for batch in iter_row_slices(len(points), len(pivots)):
        cells[batch] = distances(points[batch], pivots).argmin(axis=1)
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots with a few k-means iterations, initialized from distinct sample points."""
    pivots = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :max_pivots
    ]
    for _ in range(_KMEANS_ITERATIONS):
        cells, _ = assign_to_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def needed_from(pivots: np.ndarray, cell_stats: CellStats, k: int) -> np.ndarray:
    """Return pruning thresholds: ``[i, j]`` is the minimum distance from pivot j of a candidate row for cell i.

    By the triangle inequality, every query in a cell has rows from ``k`` slots, and hence ``k`` distinct ids, within
    the cell's kNN distance bound. A row of cell j exceeds that bound if it is too close to its distant pivot. The
    whole cell is pruned if the bisecting hyperplane between the two pivots is beyond the bound.
    """
    pivot_distances = distances(pivots, pivots)
    slot_bounds = np.array(
        [(row[:, None] + cell_stats.nearest).min(axis=0) for row in pivot_distances]
    )
    knn_bound = np.sort(slot_bounds, axis=1)[:, k - 1] + cell_stats.query_radius
    search_radius = (knn_bound + cell_stats.query_radius + _ROUNDING_MARGIN)[:, None]
    return np.where(
        pivot_distances / 2 > search_radius, np.inf, pivot_distances - search_radius
    )


def group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, max_group_rows: int
) -> list[np.ndarray]:
    """Greedily group nearby cells that have queries. Only a single-cell group may exceed ``max_group_rows`` queries."""
    remaining = np.flatnonzero(query_counts)
    groups = []
    while len(remaining):
        seed = pivots[remaining[query_counts[remaining].argmax()]]
        remaining = remaining[
            np.linalg.norm(pivots[remaining] - seed, axis=1).argsort()
        ]
        num_cells = max(
            1,
            np.searchsorted(query_counts[remaining].cumsum(), max_group_rows, "right"),
        )
        groups.append(remaining[:num_cells])
        remaining = remaining[num_cells:]
    return groups

"""Tests for the Voronoi kNN join, checked against brute-force scoring of every pair."""

import numpy as np
import pytest

from citeweave.llm import knn_join
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(queries, data, k, skip_own_id=True):
    neighbors = []
    for query_id, query in queries:
        candidates = [
            row
            for row in data
            if not (skip_own_id and row[0] == query_id and query_id is not None)
        ]
        scored = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in candidates
        ]
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
        neighbors += [(query_id, rank, *row) for rank, row in enumerate(scored[:k], 1)]
    return neighbors


def make_clustered_vectors(num_rows, num_clusters, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(num_clusters, size=num_rows)] + rng.normal(
        0, 5, (num_rows, 8)
    )
    return list(enumerate(vectors.astype(int).tolist()))


def make_skewed_vectors(num_rows):
    """Generate vectors with widely varying norms, frequent score ties and one hot vector in a third of the rows."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (num_rows, 4)) * rng.choice([1, 1, 5], (num_rows, 1))
    vectors[::3] = [4, 4, 0, -4]
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize(
    "records",
    [make_clustered_vectors(900, 12), make_skewed_vectors(600)],
    ids=["clustered", "scattered"],
)
def test_small_tiles_match_brute_force(spark, records):
    data = make_df(spark, records, INTEGER_VECTORS_SCHEMA)
    result = knn_join.top_k(
        data.filter("vec_id % 5 = 0"), data, 7, group_rows=16, slab_rows=50
    )
    assert_rows_equal(result, brute_force_knn(records[::5], records, 7))


def test_clustered_data_has_low_replication_factor(spark):
    data = make_df(spark, make_clustered_vectors(4000, 16), INTEGER_VECTORS_SCHEMA)
    tiled, _ = knn_join.replicate_to_tiles(
        data.filter("vec_id % 10 = 0"), data, 6, 1024, group_rows=32, slab_rows=10_000
    )
    assert tiled.filter("is_query").select("tile").distinct().count() >= 13
    assert tiled.filter("NOT is_query").count() < 3 * 4000


def test_hot_vector_is_distributed_across_tiles(spark):
    data = make_df(spark, make_skewed_vectors(3000), INTEGER_VECTORS_SCHEMA)
    tiled, _ = knn_join.replicate_to_tiles(
        data.filter("vec_id % 2 = 0"), data, 6, 1024, group_rows=100, slab_rows=200
    )
    assert max(size for _, size in tiled.groupBy("tile").count().collect()) < 400


@pytest.mark.parametrize("k, skip_own_id", [(3, True), (50, True), (2, False)])
def test_edge_case_rows(spark, k, skip_own_id):
    valid = [(1, [1.0, 2.0])] * 6 + [
        (2, [0.0, 0.0]),
        (3, []),
        (4, [3.0]),
        (5, [-1.0, 0.5, 9.0]),
        (0, [1.0, 1.0]),
    ]
    valid += [(None, [1.0, 2.0]), (None, [2.0, -2.0]), (4, [-3.0, -3.0])]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan"), 1.0]),
        (9, [float("inf"), 1.0]),
    ]
    data = with_conflicting_columns(
        make_df(spark, valid + invalid, DOUBLE_VECTORS_SCHEMA)
    )
    expected = [
        (*row, float(score))
        for *row, score in brute_force_knn(valid, valid, k, skip_own_id)
    ]
    assert_rows_equal(
        knn_join.top_k(
            data, data, k, skip_own_id=skip_own_id, group_rows=1, slab_rows=5
        ),
        expected,
    )


def test_large_integer_scores_are_exact(spark):
    records = [
        (vec_id, [2**30 + vec_id % 3, 2**30 - vec_id, 1]) for vec_id in range(12)
    ]
    data = make_df(spark, records, INTEGER_VECTORS_SCHEMA)
    assert_rows_equal(
        knn_join.top_k(data, data, 4), brute_force_knn(records, records, 4)
    )


def test_empty_and_single_row_inputs(spark):
    single_row_df = make_df(spark, [(1, [0])], INTEGER_VECTORS_SCHEMA)
    empty_df = make_df(spark, [], INTEGER_VECTORS_SCHEMA)
    for queries, data in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result = knn_join.top_k(queries, data, 3)
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]
        assert result.isEmpty()
    with pytest.raises(ValueError, match="positive"):
        knn_join.top_k(single_row_df, single_row_df, 0)

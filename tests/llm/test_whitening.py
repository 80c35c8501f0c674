"""Tests for block-matrix whitening against an in-memory SVD of the full matrix."""

import numpy as np
from numpy.testing import assert_allclose

from citeweave.llm import whitening
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_matrix(df):
    return np.array([embedding for _, embedding in sorted(df.collect())])


def test_matches_svd_with_many_blocks_and_large_mean(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1e7
    vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA).repartition(3)
    model, whitened = whitening.whiten(vectors, components=4, block_entries=100)

    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    actual = collect_matrix(whitened)
    expected = left_vectors[:, :4] * np.sqrt(len(points))
    assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-6
    )
    assert_allclose(
        model.explained, singular_values[:4] ** 2 / (singular_values**2).sum()
    )
    assert_allclose(
        whitening.covariance(whitened, block_entries=100), np.eye(4), atol=1e-9
    )

    longer_vectors = make_df(
        spark,
        [(i, [*row, 5.0]) for i, row in enumerate(points[:9].tolist())],
        VECTORS_SCHEMA,
    )
    assert_allclose(
        collect_matrix(whitening.apply_whitening(longer_vectors, model)),
        actual[:9],
        atol=1e-12,
    )


def test_matrix_product_limits_blocks_per_task(spark):
    vectors = spark.range(400, numPartitions=2).selectExpr(
        "id AS vec_id", "array(id, id % 7) AS embedding"
    )
    with whitening._CentredRows(vectors, block_entries=8) as centred:
        blocks_per_task = centred.product(np.eye(2)).blocks.glom().map(len).collect()
    assert sum(blocks_per_task) == 100 and max(blocks_per_task) == 4


def test_drops_invalid_rows_and_zero_variance_components(spark):
    valid = [(1, [2.0, 0.0]), (1, [2.0, 0.0]), (None, []), (2, [0.0])]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan"), 1.0]),
        (9, [float("-inf"), 1.0]),
    ]
    model, whitened = whitening.whiten(
        with_conflicting_columns(make_df(spark, valid + invalid, VECTORS_SCHEMA))
    )
    assert (model.rows, model.explained.tolist()) == (4, [1.0])
    assert_rows_equal(whitened, [(1, [1.0]), (1, [1.0]), (None, [-1.0]), (2, [-1.0])])


def test_identical_vectors_and_empty_input(spark):
    duplicates = make_df(
        spark, [(vec_id, [0.1, 0.7]) for vec_id in range(30)], VECTORS_SCHEMA
    )
    assert_rows_equal(
        whitening.whiten(duplicates).vectors, [(vec_id, []) for vec_id in range(30)]
    )
    model, whitened = whitening.whiten(duplicates.limit(0))
    assert model.rows == 0 and whitened.isEmpty()

"""Tests for embedding near-duplicate detection against a double-precision all-pairs baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeweave.llm import embedding_dedup
from citeweave.llm.components import connected_components
from tests.llm.corpora import smallest_reachable, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(rng, count, dimensions):
    """Generate clusters with cosine similarities above and below 0.98; one cluster holds a third of the vectors."""
    centres = rng.normal(size=(count // 6, dimensions))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centres), size=count)
    )
    return centres[cluster_ids] + rng.normal(size=(count, dimensions)) * rng.uniform(
        0.08, 0.2, (count, 1)
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_error_bound_has_no_false_negatives_and_few_false_positives(dimensions):
    vectors = make_clustered_vectors(np.random.default_rng(dimensions), 600, dimensions)
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    quantised = embedding_dedup.quantise(vectors)
    is_candidate = np.zeros(cosines.shape, bool)
    for pairs in embedding_dedup.iter_candidate_pairs(quantised, quantised, 0.98):
        is_candidate[pairs] = True
    assert quantised.codes.dtype == np.int8
    assert is_candidate[np.triu(cosines >= 0.98, 1)].all()
    assert cosines[is_candidate].min() > 0.94


@pytest.mark.parametrize("block_rows", [40, 2048])
def test_matches_all_pairs_baseline(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = make_clustered_vectors(rng, 400, 16)[rng.integers(400, size=500)]
    labels = rng.integers(3, size=500)
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    roots = smallest_reachable(range(500), np.argwhere(adjacency).tolist())
    df = make_df(
        spark, list(zip(range(500), vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    assert_rows_equal(
        embedding_dedup.find_near_duplicates(df, 0.98, block_rows),
        [
            (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    records += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 1),
        (4, [1.0, 1.0], 2),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (5, [1e300, 1e300], 1),
        (6, [1e-300, 1e-300], 1),
        (7, [1.0, 1.0], 1),
        (7, [1.0, 1.0], 1),
    ]
    records += [(None, [1.0, 1.01], 1), (None, [-1.0, 1.0], 1)]
    expected_duplicates = [(vec_id, 4, 5, vec_id == 5) for vec_id in (5, 6, 7, 7, None)]
    df = with_conflicting_columns(make_df(spark, records, VECTORS_SCHEMA))
    assert_rows_equal(
        embedding_dedup.find_near_duplicates(df, 0.98),
        [*expected_singletons, *expected_duplicates, (None, 0, None, True)],
    )
    assert embedding_dedup.find_near_duplicates(
        make_df(spark, [], VECTORS_SCHEMA), 0.98
    ).isEmpty()


def test_connected_components_of_long_chains_and_large_star(spark):
    chains = spark.range(30_000).selectExpr("id AS a", "id + 3 AS b")
    star = spark.range(40_000, 60_000).selectExpr("id AS a", "99999L AS b")
    labels = connected_components(
        chains.union(star).selectExpr("xxhash64(a) AS a", "xxhash64(b) AS b"),
        slab_links=5000,
    )
    component_stats = (
        labels.groupBy("label")
        .agg(F.count("*"), F.min("node") == F.col("label"))
        .drop("label")
    )
    assert_rows_equal(component_stats, [(10_001, True)] * 3 + [(20_001, True)])

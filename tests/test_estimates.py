"""Tests that approximate results stay within their stated error bounds."""

import pytest

from citeweave.estimates.closure import approx_closure_rate
from citeweave.estimates.frequent import approx_most_cited
from citeweave.queries.inputs import CITATION_CTES, load_citation_graph
from tests.support import fetch_rows, rows

EXACT_RATE_SQL = (
    f"WITH {CITATION_CTES} SELECT count(*), avg(is_closed::INT) FROM flagged"
)


def test_approx_closure_rate_interval_contains_exact_rate(spark, medium_dir):
    [(edge_count, exact_rate)] = fetch_rows(medium_dir, EXACT_RATE_SQL)
    [(total, estimate, low, high)] = rows(
        approx_closure_rate(load_citation_graph(spark, medium_dir), sample_size=10_000)
    )
    assert total == edge_count
    assert low < estimate < high and low < exact_rate < high and high - low < 0.02


def test_approx_most_cited_when_cardinality_exceeds_sketch_capacity(spark):
    size = 1_000_000
    skewed_dst = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 900 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 ELSE id END AS dst"
    actual = dict(rows(approx_most_cited(spark.range(size).selectExpr(skewed_dst))))
    assert actual == pytest.approx({-1: size / 3, -2: size / 900}, abs=0.00025 * size)

"""Tests for the corpus queries, run on the sample tables."""

import duckdb
import pytest

from citeweave.llm import queries
from citeweave.llm.__main__ import main
from citeweave.llm.tokens import load_encoding
from citeweave.sources import snapshots
from citeweave.sources.tables import table_path
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.top_k_search, queries.TOP_K_SEARCH_SQL),
    ],
    ids=["warc_round_trip", "exact_dedup", "top_k_search"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(medium_dir, name)}'"
        )
    actual = query(spark, medium_dir)
    expected = connection.sql(sql)
    assert actual.columns == list(expected.columns)
    assert_rows_equal(actual, expected.fetchall())


def test_resampling_keeps_documents_labelled_high_quality(spark, medium_dir):
    predictions = queries.quality_resampling(spark, medium_dir).join(
        queries.read(spark, medium_dir, "labels"), "doc_id"
    )
    assert predictions.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97


def test_packing_preserves_token_counts(spark, small_dir):
    encoding = load_encoding()
    docs = queries.read(spark, small_dir, "documents").collect()
    token_counts = (
        queries.best_fit_packing(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows_equal(
        token_counts,
        [(row.doc_id, len(encoding.encode_ordinary(row.text)) + 1) for row in docs],
    )


def test_cli_writes_complete_result(spark, small_dir, tmp_path):
    main(["secret_scan", small_dir, str(tmp_path)])
    assert (
        snapshots.read_table(spark, str(tmp_path)).count()
        == queries.read(spark, small_dir, "documents").count()
    )

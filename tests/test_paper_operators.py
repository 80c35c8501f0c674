"""Tests for cleaning and read operator options that the built-in queries do not use."""

import pytest
from pyspark.errors import PySparkException

from citeweave import CitationGraph
from citeweave.operators import adjacency, keyed_reads
from citeweave.operators.papers import normalize_ids
from citeweave.queries.inputs import load_stored_papers
from tests.support import assert_rows_equal, make_df, get_physical_plan

PAPERS_SCHEMA = "id STRING, refs ARRAY<STRING>"


def test_invalid_ids_raise_in_strict_mode_and_are_dropped_otherwise(spark):
    papers_df = make_df(
        spark,
        [("007", ["+1", "", None]), (None, ["x"]), ("8", None), ("9", [" 1"])],
        PAPERS_SCHEMA,
    )
    assert_rows_equal(
        normalize_ids(papers_df, "int", strict=False), [(7, [1]), (8, [])]
    )
    assert_rows_equal(
        normalize_ids(papers_df.filter("NOT id <=> '9'"), "int"), [(7, [1]), (8, [])]
    )
    with pytest.raises(PySparkException, match="bad_ref in paper 9"):
        normalize_ids(papers_df, "int").collect()


def test_lookups_and_range_scans_use_predicate_pushdown(spark, awkward_dir):
    papers_df = load_stored_papers(spark, awkward_dir)
    lookup_df = keyed_reads.get_papers(papers_df, ["10", "missing"])
    assert "In(row_key" in get_physical_plan(lookup_df)
    assert_rows_equal(lookup_df, [("10", ["9"])])
    page_df = keyed_reads.scan_range(papers_df, "1", limit=4, as_sets=True)
    assert "GreaterThanOrEqual(row_key,1)" in get_physical_plan(page_df)
    assert page_df.collect() == [
        ("10", ["9"]),
        ("9", ["10", "9"]),
        ("K5", ["k5", "k4"]),
        ("a,b", ["k6", "k5"]),
    ]


def test_paged_adjacency_lists_are_sorted_and_keep_duplicates(spark):
    papers_df = make_df(
        spark,
        [("c", ["x"]), ("a", ["x", "y", "x"]), ("b", ["x"]), ("d", ["x"])],
        PAPERS_SCHEMA,
    )
    pages_df = adjacency.build_paged_adjacency_lists(
        CitationGraph.from_papers(papers_df), "dst", "citers", page_size=2
    )
    assert_rows_equal(
        pages_df,
        [("x", 1, ["a", "a"]), ("x", 2, ["b", "c"]), ("x", 3, ["d"]), ("y", 1, ["a"])],
    )

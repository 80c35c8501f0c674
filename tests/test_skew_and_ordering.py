"""Tests that skewed keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from citeweave import CitationGraph, session
from citeweave.operators import (
    adjacency,
    cocitation,
    ordering,
    skew,
    strategies,
    two_hop,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    make_graph,
    largest_partition_share,
    get_physical_plan,
    rows,
)


@pytest.fixture
def plain_shuffles(spark):
    """Disable broadcast joins and AQE partition coalescing to mimic execution on large inputs."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.temporary_settings(spark, settings):
        yield


@pytest.fixture
def short_lists(spark):
    """Lower the list size limit to force small join tiles, leaving the lookup chunk size at its default."""
    with session.temporary_settings(spark, {session.LIST_LIMIT_KEY: "6"}):
        yield


def make_skewed_facts_df(spark):
    return spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


def test_hot_keys_are_counted_per_column(spark, tiny_limits):
    hot_keys, hot_ids = skew.find_hot_keys(make_skewed_facts_df(spark), "key", "id")
    assert (hot_keys.heaviest, hot_ids.heaviest) == ({7: 301, None: 300}, {})
    assert_rows_equal(hot_keys.counts.union(hot_ids.counts), hot_keys.heaviest.items())


def test_long_reference_list_is_split_despite_many_highly_cited_papers(
    spark, short_lists
):
    highly_cited_df = spark.range(9000 * 70).selectExpr(
        "id + 1 AS src", "id % 9000 AS dst"
    )
    graph = CitationGraph(
        highly_cited_df.union(spark.range(60).selectExpr("0L", "-id")), distinct=True
    )
    pairs_df = cocitation.generate_co_reference_pairs(graph)
    assert pairs_df.count() == 60 * 59
    assert largest_partition_share(pairs_df) < 0.25


def test_hot_key_is_salted_even_when_not_among_the_heaviest(spark, short_lists):
    heavier_keys_df = spark.range(8200 * 100).selectExpr("id % 8200 AS key", "id AS a")
    left_df = heavier_keys_df.union(spark.range(60).selectExpr("-1L", "id"))
    right_df = make_df(spark, [(-1, b) for b in range(6)], "key BIGINT, b BIGINT")
    [hot_left], [hot_right] = skew.find_hot_keys(left_df, "key"), skew.find_hot_keys(
        right_df, "key"
    )
    assert -1 not in hot_left.heaviest
    assert (
        largest_partition_share(
            skew.salted_many_to_many_join(left_df, right_df, "key", hot_left, hot_right)
        )
        < 0.5
    )


@pytest.mark.parametrize(
    "join",
    [strategies.two_hop_lookup, strategies.two_hop_merge, strategies.two_hop_grouped],
)
def test_two_hop_joins_distribute_paper_with_high_in_and_out_degree(
    spark, short_lists, join
):
    reference_lists = [
        (0, list(range(-90, 0))),
        *((citer, [0]) for citer in range(1, 81)),
    ]
    papers_df = make_df(spark, reference_lists, "id BIGINT, refs ARRAY<BIGINT>")
    graph = CitationGraph.from_papers(papers_df)
    pairs_df = join(
        (
            adjacency.build_paged_adjacency_lists(graph, "dst", "citers")
            if join is strategies.two_hop_grouped
            else graph
        ),
        papers_df,
    )
    assert_rows_equal(
        pairs_df, [(citer, cited) for citer in range(1, 81) for cited in range(-90, 0)]
    )
    assert largest_partition_share(pairs_df) < 0.25


def test_large_two_hop_set_is_sorted_in_pages(spark, tiny_limits):
    two_hop_df = two_hop.build_two_hop_sets(
        make_graph(spark, [(0, -1), (0, -2), *((-1 - n % 2, n) for n in range(1, 40))])
    )
    assert "page" in get_physical_plan(two_hop_df)
    assert_rows_equal(two_hop_df, [(0, list(range(1, 40)))])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_distributes_hot_and_null_keys(
    spark, tiny_limits, plain_shuffles, how
):
    facts_df = make_skewed_facts_df(spark)
    lookup_df = spark.range(450).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_lookup_join(facts_df, lookup_df, "key", how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.25


def test_salted_many_to_many_join_distributes_key_skewed_on_both_sides(
    spark, tiny_limits
):
    left_df = spark.range(90).selectExpr("IF(id < 60, 0, id) AS key", "id AS a")
    right_df = spark.range(70).selectExpr("IF(id < 40, 0, id) AS key", "id AS b")
    joined_df = skew.salted_many_to_many_join(
        left_df,
        right_df,
        "key",
        *skew.find_hot_keys(left_df, "key"),
        *skew.find_hot_keys(right_df, "key")
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, plain_shuffles
):
    values_df = spark.range(1000).selectExpr("id * 7 % 1000 AS value")
    assert_rows_equal(
        ordering.add_row_index(values_df, [F.desc("value")], "n"),
        [(v, 999 - v) for v in range(1000)],
    )
    totals_df = ordering.add_running_total(
        values_df, ["value"], F.col("value"), "before"
    )
    assert_rows_equal(totals_df, [(v, sum(range(v))) for v in range(1000)])


def test_slot_range_join_handles_cross_block_and_out_of_bounds_ranges(spark):
    ranges = [(0, 0), (60, 200), (295, 400), (500, 510)]
    ranges_df = make_df(spark, ranges, "first_slot BIGINT, last_slot BIGINT")
    joined_df = ordering.join_slot_ranges(ranges_df, spark.range(300).toDF("slot"))
    assert_rows_equal(
        joined_df,
        [
            (first, last, slot)
            for first, last in ranges
            for slot in range(first, min(last + 1, 300))
        ],
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = ordering.top_n_per_group(
        make_skewed_facts_df(spark), "key", [F.desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_rows_equal(top_df.filter("key = 7"), [(7, 897, 1), (7, 894, 2)])

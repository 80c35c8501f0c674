"""Tests for the shared join helpers, which mitigate key skew and prefilter rows to reduce shuffling."""

import pytest
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm import rows
from tests.support import assert_rows_equal, largest_partition_share


def test_salted_join_distributes_skewed_group_across_partitions(spark):
    members = rows.with_salt(
        spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS team"), "id"
    )
    teams = members.groupBy("team").agg(F.count("*").alias("size"), rows.used_salts())
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.temporary_settings(spark, shuffle_join_conf):
        joined = rows.join_salted_groups(members, teams, "team")
        assert_rows_equal(
            joined.select("id", "size"),
            [(n, 1 if n % 3 else 1000) for n in range(3000)],
        )
        assert largest_partition_share(joined) < 0.2


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_prefiltered_join_is_exact_even_if_filter_is_saturated(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(rows, "_MAX_FILTER_WORDS", filter_words)
    large_df = spark.range(9000).selectExpr("id % 3000 AS id")
    keys_df = spark.range(0, 4000, 7)
    assert_rows_equal(
        rows.prefiltered_join(large_df, keys_df, "id"),
        [(n,) for n in range(0, 3000, 7)] * 3,
    )
    assert_rows_equal(
        rows.prefiltered_join(large_df, keys_df, "id", once=True),
        [(n,) for n in range(0, 3000, 7)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_splits_hot_key_in_small_table(spark, how):
    facts = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS team"
    )
    teams = spark.range(0, 3000, 2).selectExpr("id AS team", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.temporary_settings(spark, shuffle_join_conf):
        joined = rows.balanced_join(facts, teams, ["team"], ["id"], how)
        assert_rows_equal(joined, map(tuple, facts.join(teams, "team", how).collect()))
        assert largest_partition_share(joined) < 0.25

"""Test regression models against direct solutions and predictive models against held-out ground truth."""

import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from citeweave.models import catalog_gaps, fitting, topics
from citeweave.models.closure_effects import closure_year_trend
from citeweave.models.holdout import is_test_paper
from citeweave.queries.inputs import catalog, load_citation_graph
from citeweave.sources import tables
from tests.support import (
    assert_rows_equal,
    fetch_rows,
    make_df,
    make_graph,
    fetch_non_loop_edges,
    rows,
)


def fetch_valid_years(data_dir):
    return dict(
        fetch_rows(
            data_dir,
            "SELECT paper_id, pub_year FROM papers WHERE pub_year BETWEEN 1936 AND 2011",
        )
    )


def split_train_test_edges(data_dir):
    edges = fetch_non_loop_edges(data_dir)
    test_edges = {edge for edge in edges if sum(edge) % 10 == 0}
    return edges - test_edges, test_edges


def test_year_trend_without_unique_solution(spark):
    papers_df = make_df(spark, [(1, 2001), (2, 2002)], "paper_id BIGINT, pub_year INT")
    trend_df = closure_year_trend(make_graph(spark, "1>8 2>8 2>9"), papers_df)
    assert_rows_equal(
        trend_df,
        [
            ("year", 2, 0.0, 0.0, None, None),
            ("year_and_length", 2, None, None, None, None),
        ],
    )


def test_fitting_raises_if_not_converged_within_max_steps(spark, small_dir):
    train_df = spark.range(100).selectExpr(
        "double(id % 7 < id / 15) AS label", "double(id) AS x"
    )
    with pytest.raises(fitting.NotConvergedError):
        fitting.fit_logistic_regression(train_df, ["x"], max_steps=2)
    with pytest.raises(fitting.NotConvergedError):
        topics.assign_topics(catalog(spark, small_dir), max_steps=1)


@pytest.mark.parametrize(
    ("infer", "column", "altered"),
    [
        (
            catalog_gaps.infer_pub_year,
            "pub_year",
            "IF(pub_year BETWEEN 1936 AND 2011, 1940, pub_year)",
        ),
        (
            catalog_gaps.infer_venue,
            "venue",
            "IF(trim(venue) != '', 'elsewhere', venue)",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tiny_limits, infer, column, altered
):
    graph = load_citation_graph(spark, awkward_dir)
    papers_df = catalog(spark, awkward_dir)
    is_test = is_test_paper()
    altered_df = papers_df.withColumn(
        column, F.when(is_test, F.expr(altered)).otherwise(F.col(column))
    ).repartition(3)
    assert rows(infer(graph, altered_df, is_test)) == rows(
        infer(graph, papers_df, is_test)
    )


def test_closure_by_topic_separates_disjoint_vocabularies(spark):
    rng = random.Random(0)
    vocabularies = [[f"{field}{n}" for n in range(6)] for field in ("graph", "protein")]
    records = [
        (n, " ".join(rng.sample(vocabularies[n % 2], 4)), None, 1999 + n % 3)
        for n in range(60)
    ]
    records.append((60, None, "", None))
    papers_df = make_df(
        spark, records, "paper_id BIGINT, title STRING, abstract STRING, pub_year INT"
    )
    result = topics.closure_by_topic(
        make_graph(spark, "0>2 0>4 2>4 1>3"), papers_df, topics=2
    ).collect()
    topic_totals = {
        row.top_words and row.top_words[:5]: row[-4:-1]
        for row in result
        if row.grain == "topic"
    }
    assert topic_totals == {"graph": (30, 1, 3), "prote": (30, 0, 1), None: (1, 0, 0)}
    for grain in ("topic_decade", "topic_year"):
        assert sum(row.paper_count for row in result if row.grain == grain) == 61


def test_intra_topic_citation_rate_exceeds_random_baseline(spark, medium_dir):
    topic_by_paper = dict(
        rows(topics.assign_topics(catalog(spark, medium_dir)).drop("words"))
    )
    intra_topic_rate = mean(
        topic_by_paper[src] == topic_by_paper[dst]
        for src, dst in fetch_non_loop_edges(medium_dir)
        if src in topic_by_paper and dst in topic_by_paper
    )
    baseline_rate = sum(
        (size / len(topic_by_paper)) ** 2
        for size in Counter(topic_by_paper.values()).values()
    )
    assert intra_topic_rate > 2 * baseline_rate


def test_models_handle_minimal_input(spark):
    records = [
        (1, "aa", ["x"], 2003, "v", None),
        (2, None, None, 2002, None, None),
        (5, "bb", [], None, "w", ""),
    ]
    graph = make_graph(spark, "1>2 1>5 2>5")
    papers_df = make_df(spark, records, tables.SCHEMAS["papers"])
    assert (
        1936
        <= catalog_gaps.infer_pub_year(graph, papers_df).first().predicted_year
        <= 2011
    )
    assert_rows_equal(topics.assign_topics(papers_df).drop("words"), [(1, 0), (5, 0)])

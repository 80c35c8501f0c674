"""Imputation of missing years and venues, so that the affected papers can be included in the studies.

Papers matching ``is_test`` are held out: their values are treated as missing. Comparing their predictions with
the true values estimates the accuracy on papers whose values really are missing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave import session
from citeweave.functions.catalog import (
    PLAUSIBLE_YEARS,
    normalize_authors,
    normal_name,
    extract_words,
)
from citeweave.models.fitting import fit_predict_random_forest
from citeweave.network.messaging import to_bidirectional_links
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_lookup_join
from citeweave.sources.scratch import WorkingTable, materialize

# Neighbours are down-weighted because they far outnumber authors and are less informative.
_FEATURE_WEIGHTS = {"word": 1.0, "author": 1.0, "neighbour": 0.15}
_MIN_SHARE = 0.05


def infer_pub_year(
    graph: CitationGraph,
    papers: DataFrame,
    is_test: Column | None = None,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Return ``(paper_id, is_test, predicted_year)`` for test papers and papers without a plausible year.

    A paper is typically slightly newer than its references and slightly older than its citers. A random forest
    learns these offsets from the known years of its neighbours and of its authors' other papers.
    """
    valid_year = F.when(F.col("pub_year").between(*years), F.col("pub_year"))
    catalog = materialize(
        _mask_test_labels(papers, valid_year, is_test).select(
            "paper_id", "label", "is_test", "authors"
        )
    )
    known_years = catalog.select("paper_id", "label").dropna()
    graph = graph.without_self_citations()

    def aggregate_years(neighbour_years: DataFrame, prefix: str) -> DataFrame:
        aggregates = [
            F.expr(f"{name}(year) AS {prefix}_{name}")
            for name in ("min", "avg", "max", "count")
        ]
        return (
            neighbour_years.toDF("paper_id", "year")
            .groupBy("paper_id")
            .agg(*aggregates)
        )

    year_stats = [
        aggregate_years(
            graph.join_at("dst", graph.edges, known_years).select("src", "label"),
            "references",
        ),
        aggregate_years(
            graph.join_at("src", graph.edges, known_years).select("dst", "label"),
            "citers",
        ),
        aggregate_years(_author_mean_years(catalog), "authors"),
    ]
    features_df = catalog.drop("authors")
    for stats_df in year_stats:
        features_df = features_df.join(stats_df, "paper_id", "left")
    feature_cols = features_df.columns[3:]
    features_df = materialize(features_df.fillna(0, feature_cols))
    predictions = fit_predict_random_forest(
        features_df.filter("label IS NOT NULL"),
        features_df.filter("label IS NULL"),
        feature_cols,
        default=sum(years) // 2,
    )
    clamped_year = f"least(greatest(int(prediction + 0.5), {years[0]}), {years[1]})"
    return predictions.selectExpr(
        "paper_id", "is_test", f"{clamped_year} AS predicted_year"
    )


def _author_mean_years(catalog: DataFrame) -> DataFrame:
    """Return ``(paper_id, year)`` per paper and author, with the mean known year of that author's other papers."""
    paper_authors = materialize(
        catalog.select("paper_id", "label", F.explode("authors").alias("author"))
    )
    author_totals = paper_authors.groupBy("author").agg(
        F.sum("label").alias("year_sum"), F.count("label").alias("dated")
    )
    leave_one_out_mean = (
        "(year_sum - coalesce(label, 0)) DIV nullif(dated - int(label IS NOT NULL), 0)"
    )
    return salted_lookup_join(paper_authors, author_totals, "author").selectExpr(
        "paper_id", leave_one_out_mean
    )


def infer_venue(
    graph: CitationGraph, papers: DataFrame, is_test: Column | None = None
) -> DataFrame:
    """Return ``(paper_id, is_test, predicted_venue)`` for test papers and papers without a venue.

    Each word, author and linked paper is a feature (the ``clue`` column). A feature's vote for a venue is the
    squared excess of that venue's share of the feature's papers over ``_MIN_SHARE``, so specific features outweigh
    common ones. The model is a DataFrame because it grows with the number of authors. Papers with no votes fall
    back to the most frequent venue. Features and votes are aggregated in fixed-size tasks regardless of input size.
    """
    catalog = _mask_test_labels(papers, normal_name(F.col("venue")), is_test)
    undirected_graph = graph.undirected().in_small_tasks(rows_per_edge=2)
    features_df = WorkingTable(
        _extract_features(undirected_graph, catalog), runner=undirected_graph.spark
    ).frame

    counts = (
        features_df.filter("label IS NOT NULL")
        .groupBy("clue", F.col("label").alias("venue"))
        .count()
    )
    excess = (
        F.col("count") / (F.sum("count").over(Window.partitionBy("clue")) + 1)
        - _MIN_SHARE
    )
    model = counts.select("clue", "venue", excess.alias("excess")).filter("excess > 0")
    votes = salted_lookup_join(
        features_df.filter("label IS NULL"), model, "clue"
    ).groupBy("paper_id", "venue")
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    scores = votes.agg(F.expr("sum(bigint(1e9 * weight * excess * excess)) AS score"))
    top_venues = scores.groupBy("paper_id").agg(
        F.max_by("venue", F.struct("score", "venue")).alias("venue")
    )
    top_venues = WorkingTable(
        top_venues,
        runner=session.create_small_task_session(graph.spark, features_df.count()),
    ).frame

    fallback_venue = catalog.select(F.mode("label", deterministic=True)).first()[0]
    unlabelled = (
        catalog.filter("label IS NULL")
        .select("paper_id", "is_test")
        .join(top_venues, "paper_id", "left")
    )
    return unlabelled.select(
        "paper_id",
        "is_test",
        F.coalesce("venue", F.lit(fallback_venue)).alias("predicted_venue"),
    )


def _extract_features(undirected_graph: CitationGraph, catalog: DataFrame) -> DataFrame:
    """Return ``(paper_id, label, clue, weight)``, one row per paper and feature. The graph must be materialized."""

    def to_feature_rows(feature_type: str, df: DataFrame) -> DataFrame:
        feature = F.concat(F.lit(f"{feature_type}:"), "value").alias("clue")
        return df.select(
            "paper_id",
            "label",
            feature,
            F.lit(_FEATURE_WEIGHTS[feature_type]).alias("weight"),
        )

    words = F.array_distinct(extract_words(F.col("title"), F.col("abstract")))
    links = to_bidirectional_links(undirected_graph.edges).selectExpr(
        "id AS paper_id", "string(to) AS value"
    )
    return (
        to_feature_rows("word", catalog.withColumn("value", F.explode(words)))
        .union(
            to_feature_rows("author", catalog.withColumn("value", F.explode("authors")))
        )
        .union(
            to_feature_rows(
                "neighbour",
                salted_lookup_join(
                    links, catalog.select("paper_id", "label"), "paper_id"
                ),
            )
        )
    )


def _mask_test_labels(
    papers: DataFrame, target: Column, is_test: Column | None
) -> DataFrame:
    """Return the catalog with ``target`` as its ``label`` (null for test papers), without year or venue columns."""
    is_held_out = target.isNotNull() & (F.lit(False) if is_test is None else is_test)
    return papers.select(
        "paper_id",
        F.when(~is_held_out, target).alias("label"),
        is_held_out.alias("is_test"),
        normalize_authors(F.col("authors")).alias("authors"),
        "title",
        "abstract",
    )

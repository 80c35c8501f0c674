"""Link prediction and citation count forecasting. Self-citations are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave import session
from citeweave.functions.catalog import PLAUSIBLE_YEARS
from citeweave.models.fitting import fit_predict_random_forest, fit_logistic_regression
from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import (
    join_slot_ranges,
    add_row_index,
    top_n_per_group,
)
from citeweave.operators.routes import find_uncited_candidates
from citeweave.operators.skew import (
    HotKeys,
    salted_lookup_join,
    get_salt_count,
    add_salt,
)
from citeweave.sources.scratch import materialize

_LINK_FEATURES = {"log_routes": "ln(1 + path_count)", "log_citers": "ln(citers)"}
_MIN_WEIGHT = 0.01
# Weights are rounded because their last digits depend on the summation order across tasks.
_WEIGHT_DECIMALS = 6


def predict_citations(
    graph: CitationGraph, count: int = 10, examples_per_feature: int = 20
) -> DataFrame:
    """Return ``(src, place, dst, score)``: the ``count`` most likely missing references of each citing paper.

    The score is the log-odds, up to a constant, of a logistic regression on the two-hop path count and the
    candidate's popularity. The model is trained to recover a held-out 10% of the edges from the rest, using each
    paper's top ``examples_per_feature`` candidates by either feature. Weights are clamped to be positive, which
    makes the ranking exact over all cited papers even though few candidates without a two-hop path are scored.
    """
    spark = graph.spark
    graph = graph.without_self_citations().in_small_tasks(rows_per_edge=8)
    weights = _fit_link_weights(graph, examples_per_feature)
    score = sum(F.col(name) * weight for name, weight in zip(_LINK_FEATURES, weights))
    scored = _generate_link_candidates(graph, count).select(
        "src", "dst", score.alias("score")
    )
    top_candidates = top_n_per_group(
        scored, "src", [F.desc("score"), "dst"], count
    ).select("src", "place", "dst", "score")
    return session.bind_to_session(materialize(top_candidates), spark)


def _fit_link_weights(graph: CitationGraph, count: int) -> list[float]:
    is_held_out = F.pmod(F.xxhash64("src", "dst"), F.lit(10)) == 0
    held_out_edges = graph.edges.filter(is_held_out).withColumn("label", F.lit(1.0))
    candidates = _generate_link_candidates(
        CitationGraph(graph.edges.filter(~is_held_out), distinct=True), count
    )
    train_df = _top_candidates_by_either_feature(
        candidates, count, graph.hot["src"]
    ).join(held_out_edges, ["src", "dst"], "left")
    _, *weights = fit_logistic_regression(
        train_df.fillna(0.0), list(_LINK_FEATURES), ridge=1e-4
    ) or [0.0, 1.0, 1.0]
    return [max(round(weight, _WEIGHT_DECIMALS), _MIN_WEIGHT) for weight in weights]


def _top_candidates_by_either_feature(
    candidates: DataFrame, count: int, hot_keys: HotKeys
) -> DataFrame:
    """Keep each paper's top ``count`` candidates by path count or by citer count. Both rankings share one shuffle."""
    by_citers = [F.desc("log_citers"), "dst"]

    def filter_top_ranked(df: DataFrame, *partition_cols: str) -> DataFrame:
        orderings = ([F.desc("log_routes"), *by_citers], by_citers)
        ranks = (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*ordering))
            for ordering in orderings
        )
        return (
            df.withColumn("place", F.least(*ranks))
            .filter(F.col("place") <= count)
            .drop("place")
        )

    # Salt papers with very many references and prune each salt bucket first to limit skew.
    salt_count = get_salt_count(
        "src", hot_keys, session.get_rows_per_salt(candidates.sparkSession)
    )
    if salt_count is not None:
        candidates = filter_top_ranked(
            add_salt(candidates, salt_count, "piece", ["dst"]), "src", "piece"
        ).drop("piece")
    return filter_top_ranked(candidates, "src")


def _generate_link_candidates(graph: CitationGraph, count: int) -> DataFrame:
    """Return uncited pairs with their features: two-hop pairs, plus the ``count`` most cited remaining papers."""
    popularity = add_row_index(
        graph.edge_counts("dst", "citers"), [F.desc("citers"), "id"], "slot"
    )
    citer_counts = popularity.select("id", "citers")
    # This rank range leaves enough candidates even if the paper itself and all its references rank highest.
    rank_ranges = graph.edge_counts("src", "listed").selectExpr(
        "id AS src", "0L AS first_slot", f"listed + {count} AS last_slot"
    )
    popular_pairs = join_slot_ranges(
        materialize(rank_ranges), popularity.selectExpr("slot", "id AS dst")
    )
    candidates = materialize(
        find_uncited_candidates(
            graph, count, priority=citer_counts, also=[popular_pairs]
        )
    )
    features_df = salted_lookup_join(
        candidates, citer_counts.toDF("dst", "citers"), "dst"
    )
    return features_df.selectExpr(
        "src", "dst", *(f"{expr} AS {name}" for name, expr in _LINK_FEATURES.items())
    )


def forecast_citations(
    graph: CitationGraph,
    papers: DataFrame,
    last_year: int,
    horizon: int = 5,
    first_year: int = PLAUSIBLE_YEARS[0],
) -> DataFrame:
    """Return ``(paper_id, predicted_citers)``: each paper's new citers in the ``horizon`` years after ``last_year``.

    Only papers up to ``last_year`` and the edges between them are used. A random forest is trained on features
    as of ``horizon`` years earlier and the citations received since, then applied to features as of ``last_year``.
    The target is ``log1p`` of the count, so the prediction is a typical value rather than a mean.
    """
    past_papers = papers.filter(
        F.col("pub_year").between(first_year, last_year)
    ).select("paper_id", "pub_year")
    graph = graph.without_self_citations()
    edges = materialize(graph.with_both_ends(graph.edges, past_papers, "inner"))
    graph = CitationGraph(edges, distinct=True)

    def build_features_as_of(year: int) -> DataFrame:
        citer_stats = edges.groupBy(F.col("dst").alias("paper_id")).agg(
            F.expr(f"ln(1 + count_if(src_pub_year > {year})) AS label"),
            F.expr(f"count_if(src_pub_year <= {year}) AS citers"),
            F.expr(
                f"count_if(src_pub_year BETWEEN {year - horizon + 1} AND {year}) AS recent_citers"
            ),
            F.expr(
                f"count_if(src_pub_year BETWEEN {year - 1} AND {year}) AS latest_citers"
            ),
        )
        reference_edges = graph.join_at(
            "dst", edges.filter(f"dst_pub_year <= {year}"), citer_stats
        )
        reference_stats = reference_edges.groupBy(F.col("src").alias("paper_id")).agg(
            F.count("*").alias("references"),
            F.count_if(F.col("latest_citers") > 1).alias("lively_references"),
        )
        published = past_papers.filter(f"pub_year <= {year}").selectExpr(
            "paper_id", f"{year} - pub_year AS age"
        )
        features_df = (
            published.join(citer_stats, "paper_id", "left")
            .join(reference_stats, "paper_id", "left")
            .fillna(0)
        )
        return features_df.withColumn(
            "citers_per_year", F.expr(f"recent_citers / least(age + 0.5D, {horizon})")
        )

    current_df = build_features_as_of(last_year).drop("label")
    forecast = fit_predict_random_forest(
        build_features_as_of(last_year - horizon),
        current_df,
        current_df.columns[1:],
        default=0.0,
    )
    return forecast.select(
        "paper_id",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_citers"),
    )

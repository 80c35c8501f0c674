"""Regressions of citation closure on year, reference count, popularity and citation age."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.catalog import PLAUSIBLE_YEARS
from citeweave.models.fitting import NotConvergedError, fit_logistic_regression
from citeweave.operators.closure import (
    closure_by_source,
    closure_rate,
    flag_closed_edges,
)
from citeweave.operators.graph import CitationGraph

BASE_YEAR = 2000
_COLLINEARITY_TOLERANCE = 1e-12

logger = logging.getLogger(__name__)


def _filter_plausible_years(papers: DataFrame, years: tuple[int, int]) -> DataFrame:
    return papers.filter(F.col("pub_year").between(*years)).select(
        "paper_id", "pub_year"
    )


def closure_year_trend(
    graph: CitationGraph, papers: DataFrame, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Fit two least-squares models of per-paper closure rate: ``year`` and ``year_and_length``.

    Year is relative to ``BASE_YEAR`` and length is the log of the reference count. Both fits are derived from a
    single aggregation of means and covariances. The estimates are null if there is no unique solution.
    """
    observations = (
        _filter_plausible_years(papers, years)
        .join(closure_by_source(graph), "paper_id")
        .select(
            (F.col("pub_year") - BASE_YEAR).alias("x"),
            F.log("total_edges").alias("z"),
            closure_rate().alias("y"),
        )
    )
    moments = observations.agg(
        F.count("*").alias("paper_count"),
        *(F.avg(name).alias(name) for name in "xzy"),
        # Use null for the variance of a constant column, since floating-point error can make it non-zero.
        *(
            F.when(F.min(name) < F.max(name), F.var_pop(name)).alias(name * 2)
            for name in "xzy"
        ),
        *(F.covar_pop(*pair).alias(pair) for pair in ("xz", "xy", "zy")),
    )
    x, z, y, xx, zz, yy, xz, xy, zy = (F.col(name) for name in moments.columns[1:])

    def build_fit_struct(name: str, year_slope: Column, length_slope: Column) -> Column:
        length_term = F.coalesce(length_slope, F.lit(0.0))
        return F.struct(
            F.lit(name).alias("model_name"),
            "paper_count",
            (y - year_slope * x - length_term * z).alias("intercept"),
            year_slope.alias("year_slope"),
            length_slope.alias("length_slope"),
            F.try_divide(year_slope * xy + length_term * zy, yy).alias("r_squared"),
        )

    determinant = F.when(
        xz * xz < (1 - _COLLINEARITY_TOLERANCE) * xx * zz, xx * zz - xz * xz
    )
    fits = F.array(
        build_fit_struct("year", F.try_divide(xy, xx), F.lit(None).cast("double")),
        build_fit_struct(
            "year_and_length",
            (xy * zz - zy * xz) / determinant,
            (zy * xx - xy * xz) / determinant,
        ),
    )
    return moments.select(F.inline(fits))


def closed_edge_model(
    graph: CitationGraph, papers: DataFrame, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return ``(term, odds_ratio)`` from an unregularized logistic regression of whether an edge is closed.

    The terms are the citing paper's log reference count, the cited paper's log citer count, the citing year in
    decades from ``BASE_YEAR``, and the citation age in decades. The model is trained on edges with a plausible
    year at both endpoints. The odds ratios are null if the fit finds no finite optimum, for example when only
    one class is present.
    """
    paper_attrs = _filter_plausible_years(papers, years).join(
        graph.degrees().withColumnRenamed("id", "paper_id"), "paper_id"
    )
    terms = {
        "log_refs": "ln(src_out_degree)",
        "log_citers": "ln(dst_in_degree)",
        "year": f"(src_pub_year - {BASE_YEAR}) / 10",
        "age": "(src_pub_year - dst_pub_year) / 10",
    }
    train_df = graph.with_both_ends(
        flag_closed_edges(graph), paper_attrs, "inner"
    ).selectExpr(
        "double(is_closed) AS label",
        *(f"{expr} AS {name}" for name, expr in terms.items()),
    )
    term_names = ["intercept", *terms]
    try:
        coefficients = fit_logistic_regression(train_df, list(terms))
    except NotConvergedError as error:
        logger.warning(
            "%s The terms seem to separate open edges from closed ones.", error
        )
        coefficients = None
    rows = [
        F.struct(
            F.lit(name).alias("term"),
            F.exp(F.lit(coefficient).cast("double")).alias("odds_ratio"),
        )
        for name, coefficient in zip(
            term_names, coefficients or [None] * len(term_names)
        )
    ]
    return graph.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

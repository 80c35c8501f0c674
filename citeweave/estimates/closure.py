"""Closure estimates based on sampling and sketches."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.closure import closure_by_source, closure_rate
from citeweave.operators.graph import CitationGraph
from citeweave.sources.scratch import materialize

# The sample is broadcast, so its size is capped regardless of the graph size.
MAX_SAMPLE_SIZE = 1_000_000
PERCENTILES = (10, 25, 50, 75, 90)


def approx_closure_rate(
    graph: CitationGraph, sample_size: int = 50_000, confidence: float = 0.99
) -> DataFrame:
    """Estimate the closure rate from a sample of the edges.

    Returns one row ``(total_edges, rate_estimate, rate_low, rate_high)``. Edges are sampled by hash, so
    the result is deterministic. The bounds are a Wilson interval with a finite population correction,
    which narrows to a point as the sample approaches the whole graph. The default sample size keeps
    them within 0.006 of the estimate.
    """
    if not 0 < sample_size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"sample_size must be from 1 to {MAX_SAMPLE_SIZE}.")
    graph = graph.materialized()
    total_edges = graph.edges.count()
    uniform_hash = F.shiftrightunsigned(F.xxhash64("src", "dst"), 11) / float(2**53)
    sample = materialize(
        graph.edges.filter(uniform_hash * total_edges < sample_size).hint("rebalance")
    )
    n_sampled = sample.count()

    closed_count_df = _find_closed_sample_edges(graph, sample).agg(
        F.count("*").alias("closed_edges")
    )
    rate = closure_rate(F.lit(n_sampled))
    z2_over_n = (
        NormalDist().inv_cdf((1 + confidence) / 2) ** 2
        * (1 / n_sampled - 1 / total_edges)
        if n_sampled
        else 0.0
    )
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4) / (1 + z2_over_n)
    return closed_count_df.select(
        F.lit(total_edges).cast("long").alias("total_edges"),
        rate.alias("rate_estimate"),
        F.when(rate == 0, 0.0).otherwise(centre - margin).alias("rate_low"),
        F.when(rate == 1, 1.0).otherwise(centre + margin).alias("rate_high"),
    )


def _find_closed_sample_edges(graph: CitationGraph, sample: DataFrame) -> DataFrame:
    """Return the closed edges in a sample small enough to broadcast.

    A witness is a paper that is cited by ``src`` and cites ``dst``. For each sampled edge, candidate
    witnesses come from the shorter of those two adjacency lists.
    """
    with_degrees = sample
    for endpoint in ("src", "dst"):
        incident_edges = graph.edges.join(
            F.broadcast(sample.select(endpoint).distinct()), endpoint
        )
        with_degrees = with_degrees.join(
            F.broadcast(
                incident_edges.groupBy(endpoint).agg(
                    F.count("*").alias(f"{endpoint}_edges")
                )
            ),
            endpoint,
        )
    with_degrees = materialize(with_degrees)
    by_references = graph.edges.toDF("src", "witness").join(
        F.broadcast(with_degrees.filter("src_edges <= dst_edges")), "src"
    )
    by_citers = graph.edges.toDF("witness", "dst").join(
        F.broadcast(with_degrees.filter("src_edges > dst_edges")), "dst"
    )
    required_edges = by_references.selectExpr(
        "src", "dst", "witness AS a", "dst AS b"
    ).union(by_citers.selectExpr("src", "dst", "src AS a", "witness AS b"))
    return (
        required_edges.join(graph.edges.toDF("a", "b"), ["a", "b"], "left_semi")
        .select("src", "dst")
        .distinct()
    )


def approx_closure_quantiles(
    graph: CitationGraph, papers: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of the per-paper closure rate for each publication year.

    Returns ``(pub_year, percentile_no, paper_count, closure_rate)`` over papers with at least one reference.
    Each value is the rate of an actual paper from that year, with a relative rank error of at most
    1 / ``accuracy``.
    """
    paper_closure = papers.select("paper_id", "pub_year").join(
        closure_by_source(graph), "paper_id"
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    yearly_stats = paper_closure.groupBy("pub_year").agg(
        F.count("*").alias("paper_count"),
        F.percentile_approx(closure_rate(), quantiles, accuracy).alias("rates"),
    )
    percentile_cols = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "rates")
    ).alias("percentile_no", "closure_rate")
    return yearly_stats.select("*", percentile_cols).select(
        "pub_year", "percentile_no", "paper_count", "closure_rate"
    )

"""Resample sources to target mixture weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4 is a
fixed-size sample: documents are ranked by the ratio of their random odds to their inclusion odds, and selected
in that order until the sample size is reached. Only sizes and ranking keys are sorted, not the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import balanced_join, wrap_row, unwrap_row, uniform
from citeweave.llm.words import word_count
from citeweave.operators.ordering import add_row_index, add_running_total
from citeweave.sources.scratch import WorkingTable, materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = add_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return sources_df.select("source", weight.alias("weight"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, inclusion, copies, taken`` to documents with a ``source`` column.

    A budget of ``total`` times the corpus size is allocated to sources according to ``weights (source, weight)``.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. Each source ends up within half a document of its target. ``inclusion`` is the probability of one
    extra copy beyond the guaranteed copies.

    ``size`` is an integer expression that defaults to the word count; pass ``lit(1)`` to sample a fixed number of
    documents. Inclusion probability is proportional to ``priority`` (default ``log(1 + size)``), and is shrunk
    towards the mean just enough to avoid exceeding 1. Null and negative priorities are treated as 0.

    A null source is treated like any other, and a source with no weight gets no copies. Documents of size 0, such
    as null texts, also get no copies. Rows with the same id and text share a random draw and are selected together.
    Texts are never truncated. Other columns pass through unless an output column has the same name, and an empty
    input returns no rows.
    """
    doc_size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    sized_df = wrap_row(
        docs,
        F.struct("source").alias("stratum"),
        doc_size.alias("size"),
        F.greatest(
            F.log1p(doc_size) if priority is None else priority.cast("double"),
            F.lit(0.0),
        ).alias("priority"),
        uniform(seed, "doc_id", "text").alias("draw"),
    )
    sizes_table = WorkingTable(sized_df.drop("row"))
    quotas_df = materialize(
        _compute_quotas(sizes_table.frame, weights, total, max_copies)
    )
    plan_df = sizes_table.replaced_by(
        quotas_df.join(
            _compute_cutoffs(sizes_table.frame, quotas_df), "stratum", "left"
        )
    ).frame

    keyed_df = _with_pareto_keys(
        balanced_join(sized_df, plan_df, ["stratum"], ["draw"])
    )
    extra_copy = F.when(F.col("pareto_key") <= F.col("cutoff"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("certain") + extra_copy).otherwise(0)
    mixed_df = keyed_df.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return unwrap_row(
        mixed_df, "size", "source_size", "target", "inclusion", "copies", "taken"
    )


def _compute_quotas(
    sizes_df: DataFrame, weights: DataFrame, total: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies, sample size, and slope of inclusion against priority."""
    stratum_weights_df = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = sizes_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.expr("try_divide(sum(priority * size), sum(size)) AS mean_priority"),
        F.max("priority").alias("top_priority"),
    )
    sources_df = materialize(
        sources_df.join(stratum_weights_df, "stratum", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    )
    target = F.least(
        F.col("weight") * _solve_size_per_weight(sources_df, total, max_copies),
        F.col("source_size") * max_copies,
    )
    rates_df = sources_df.withColumn("target", target).withColumn(
        "rate", F.expr("nvl(try_divide(target, source_size), 0)")
    )
    return rates_df.selectExpr(
        "stratum",
        "source_size",
        "target",
        "mean_priority",
        "int(rate) AS certain",
        "rate % 1 AS mean_inclusion",
        "target - int(rate) * source_size AS sample_size",
        "nvl(least(try_divide(rate % 1, mean_priority),"
        " try_divide(1 - rate % 1, greatest(top_priority - mean_priority, 0))), 0) AS slope",
    )


def _solve_size_per_weight(
    sources_df: DataFrame, total: float, max_copies: int
) -> float:
    """Find the target size per unit of weight by water-filling: raise it until uncapped sources absorb the excess."""
    size_per_weight = 0.0
    cap = F.col("source_size") * max_copies
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        remaining_budget = F.sum("source_size") * total - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [next_estimate] = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _with_pareto_keys(df: DataFrame) -> DataFrame:
    inclusion = F.expr(
        "greatest(0D, least(1D, mean_inclusion + slope * nvl(priority - mean_priority, 0)))"
    )
    pareto_key = F.expr(
        "nvl(try_divide(draw * (1 - inclusion), (1 - draw) * inclusion), double('inf'))"
    )
    return df.withColumn("inclusion", inclusion).withColumn("pareto_key", pareto_key)


def _compute_cutoffs(sizes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Return, per source, the largest Pareto key whose selection moves the sample closer to ``sample_size``.

    All sources share one range-partitioned sort, so a large source is spread across tasks. A sentinel row after
    each source resets the running total to 0.
    """
    sample_quotas_df = quotas_df.filter("sample_size > 0")
    keyed_df = _with_pareto_keys(
        balanced_join(
            sizes_df.filter("size > 0"), sample_quotas_df, ["stratum"], ["draw"]
        )
    )
    increments_df = keyed_df.groupBy("stratum", "pareto_key", "sample_size").agg(
        F.sum("size").alias("size")
    )
    increments_df = increments_df.union(
        sample_quotas_df.selectExpr("stratum", "NULL", "NULL", "-source_size")
    )
    cumulative_df = add_running_total(
        increments_df,
        ["stratum", F.asc_nulls_last("pareto_key")],
        F.col("size"),
        "before",
    )
    return (
        cumulative_df.filter("before + size / 2 <= sample_size")
        .groupBy("stratum")
        .agg(F.max("pareto_key").alias("cutoff"))
    )

"""Approximate heavy hitters: the most frequently cited papers in a raw citation feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def approx_most_cited(citations: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(paper_id, row_estimate)`` for ``dst`` values that occur in at least ``min_share`` of the rows.

    Values below half of ``min_share`` are never reported, and the estimation error is under a quarter of
    ``min_share``. A single pass builds a frequent-items sketch per task, so citation rows are not shuffled.
    The sketches are merged in two stages so that no single task has to read them all.
    """
    cited_ids = citations.select("dst").dropna()
    # A sketch's error is at most 3.5 / slots of the row count, and it has 4 slots for every 3 items tracked.
    max_items_tracked = math.ceil(11 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        cited_ids.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(dst, {max_items_tracked}) AS sketch"),
            F.count("*").alias("row_count"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no rows for an empty feed.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("row_count").alias("row_count"),
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "row_count"
    )
    frequent_items = top_items.filter(
        F.col("count") >= F.col("row_count") * (0.75 * min_share)
    )
    return frequent_items.selectExpr("item AS paper_id", "count AS row_estimate")

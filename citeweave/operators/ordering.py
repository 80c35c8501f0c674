"""Row indexes, running totals and rankings that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.skew import salted_lookup_join
from citeweave.sources.scratch import materialize

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33
_BLOCK_ROWS = 64


def partition_offset(df: DataFrame, partition_col: str, amount: Column) -> Column:
    """Return a column with the sum of ``amount`` over all partitions before the row's own.

    ``partition_col`` is the zero-based partition or file index. One total per partition is collected to the driver.
    """
    totals = dict(df.groupBy(partition_col).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.col(partition_col),
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort into range partitions and materialize the result, because every job resamples the range bounds."""
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    return materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_position": position}
        )
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order."""
    sorted_df = _materialize_range_partitions(df, order_by)
    row_index = partition_offset(sorted_df, "_part", F.lit(1)) + F.col("_position")
    return sorted_df.withColumn(output_col, row_index).drop("_part", "_position")


def add_running_total(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of an integer ``amount`` in the given sort order, excluding the current row."""
    sorted_df = _materialize_range_partitions(df, order_by)
    running_window = (
        Window.partitionBy("_part")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (
        partition_offset(sorted_df, "_part", amount)
        + F.sum(amount).over(running_window)
        - amount
    )
    return sorted_df.withColumn(output_col, total).drop("_part", "_position")


def join_slot_ranges(requests: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Range-join each request to the ``indexed_df`` rows whose ``slot`` is between ``first_slot`` and ``last_slot``.

    Slots must be unique, as produced by ``add_row_index``. Rows are binned into blocks of consecutive slots,
    which turns the range join into an equi-join and expands the requests to rows only after the shuffle.
    """
    blocks = indexed_df.groupBy(F.expr(f"slot DIV {_BLOCK_ROWS}").alias("_block")).agg(
        F.collect_list(F.struct(*indexed_df.columns)).alias("_rows")
    )
    block_ids = F.expr(
        f"sequence(first_slot DIV {_BLOCK_ROWS}, last_slot DIV {_BLOCK_ROWS})"
    )
    joined = salted_lookup_join(
        requests.withColumn("_block", F.explode(block_ids)), blocks, "_block"
    )
    return joined.select(*requests.columns, F.inline("_rows")).filter(
        "slot BETWEEN first_slot AND last_slot"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups are never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)

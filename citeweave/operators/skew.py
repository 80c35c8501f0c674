"""Salted joins for skewed data, where a few hot keys account for most of the rows.

Adaptive query execution splits a skewed partition only when both join inputs come directly from a shuffle,
which is not the case when one of them is an aggregate. These joins salt hot keys explicitly. The salt is
a deterministic hash of the row, so a retried task sends every row to the same partition.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.sources.scratch import materialize

_MAX_COLLECTED_KEYS = 8192
_SAMPLED_ROWS_AT_LIMIT = 64
_TILES_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts for a column's hot keys. They affect only the query plan, never the result.

    ``counts`` holds ``(key, rows)`` for every hot key. ``heaviest`` holds the top few thousand, collected to
    the driver. Every other key has under 0.1% of the rows, so only these can skew work that is linear in
    a key's row count.
    """

    counts: DataFrame
    heaviest: Mapping[Any, int]

    @property
    def most_rows(self) -> int:
        """Estimated row count of the most frequent key, or 0 if there are no hot keys."""
        return max(self.heaviest.values(), default=0)


def find_hot_keys(df: DataFrame, *columns: str) -> list[HotKeys]:
    """Find each column's keys whose estimated row count exceeds the list limit. The columns must share a type.

    This evaluates ``df``, so pass a scan or a materialized DataFrame. Counts come from a sample in which a key
    at the limit has about 64 rows, so the chance of missing one with twice the limit is below one in a billion.
    """
    limit = session.get_list_limit(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sampled_keys = df.sample(fraction, seed=0).select(
        F.posexplode(F.array(*columns)).alias("column", "key")
    )
    key_counts = sampled_keys.groupBy("column", "key").agg(
        (F.count("*") / fraction).cast("long").alias("rows")
    )
    hot_counts = key_counts.filter(F.col("rows") > limit)
    top_keys = hot_counts.orderBy(F.desc("rows")).limit(_MAX_COLLECTED_KEYS).collect()
    if len(top_keys) == _MAX_COLLECTED_KEYS and len(columns) > 1:
        # One column's keys may have used up the collect limit, so rerun for each column separately.
        return [hot for column in columns for hot in find_hot_keys(df, column)]
    return [
        HotKeys(
            hot_counts.filter(F.col("column") == index).drop("column"),
            {
                key: row_count
                for column_index, key, row_count in top_keys
                if column_index == index
            },
        )
        for index in range(len(columns))
    ]


def get_salt_count(key: str, hot: HotKeys, rows_per_salt: int) -> Column | None:
    """Return the number of salts per key for work linear in its row count, or None if no key needs salting.

    Counts are powers of two, which limits the expression to a few set lookups however many keys are hot.
    """
    keys_by_salt_count = defaultdict(list)
    for value, row_count in hot.heaviest.items():
        if row_count > rows_per_salt:
            keys_by_salt_count[
                1 << ((row_count - 1) // rows_per_salt).bit_length()
            ].append(value)
    if not keys_by_salt_count:
        return None
    salt_count = F.lit(1)
    for count, values in keys_by_salt_count.items():
        matches_key = F.col(key).isin([value for value in values if value is not None])
        if None in values:
            matches_key |= F.col(key).isNull()
        salt_count = F.when(matches_key, count).otherwise(salt_count)
    return salt_count


def add_salt(
    df: DataFrame, salt_count: Column, salt_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add a salt in ``[0, salt_count)`` by hashing the ``spread_by`` columns, or the whole row by default."""
    return df.withColumn(
        salt_col, F.pmod(F.xxhash64(*(spread_by or df.columns)), salt_count).cast("int")
    )


def replicate_across_salts(
    df: DataFrame, salt_count: Column, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value in ``[0, salt_count)``."""
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1)))


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    hot_in_all: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``lookup_df`` with few rows per key (inner, left, left_semi or left_anti).

    ``hot`` gives the hot keys of the first join column in ``fact_df``. If omitted, they are detected in an
    extra pass, so ``fact_df`` should be a scan or a materialized DataFrame. With ``hot_in_all``, a composite
    key is salted only if all its columns hold hot values.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        [hot] = find_hot_keys(fact_df, join_keys[0])
    rows_per_salt = session.get_rows_per_salt(fact_df.sparkSession)
    salt_count = get_salt_count(join_keys[0], hot, rows_per_salt)
    if salt_count is None:
        return fact_df.join(lookup_df, join_keys, how)
    if hot_in_all:
        salt_count = F.least(
            *(get_salt_count(key, hot, rows_per_salt) for key in join_keys)
        )
    salted = add_salt(fact_df, salt_count, "_piece", spread_by)
    return salted.join(
        replicate_across_salts(lookup_df, salt_count, "_piece"),
        [*join_keys, "_piece"],
        how,
    ).drop("_piece")


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: HotKeys | None,
    hot_right: HotKeys,
) -> DataFrame:
    """Inner-join on a key that may be skewed on both sides. Pass None for ``hot_left`` if the left is not skewed.

    Each hot key's cross product is split into a grid of tiles with about the list limit of rows per side,
    and the task count scales with the expected output. Each side is replicated once per salt of the other,
    so the row counts must not be large overestimates.
    """
    spark = left.sparkSession
    tile_size = session.get_list_limit(spark)
    hot_left = hot_left or HotKeys(hot_right.counts.limit(0), {})
    if (
        max(hot_left.most_rows, tile_size) * max(hot_right.most_rows, tile_size)
        <= _TILES_PER_TASK * tile_size**2
    ):
        return left.join(right, key)

    heights = hot_left.counts.select(
        F.col("key").alias(key), F.ceil(F.col("rows") / tile_size).alias("_height")
    )
    widths = hot_right.counts.select(
        F.col("key").alias(key), F.ceil(F.col("rows") / tile_size).alias("_width")
    )
    grid_sizes = materialize(heights.join(widths, key, "full"))
    [num_full_tiles] = grid_sizes.selectExpr("nvl(sum(_height * _width), 0)").first()
    num_partitions = max(
        session.get_shuffle_partitions(spark), num_full_tiles // _TILES_PER_TASK
    )

    height, width = (
        F.coalesce(F.col(name).cast("int"), F.lit(1)) for name in ("_height", "_width")
    )
    left = salted_lookup_join(left, grid_sizes, key, "left", hot=hot_left)
    right = salted_lookup_join(right, grid_sizes, key, "left", hot=hot_right)
    left = replicate_across_salts(
        add_salt(left, height, "_row"), width, "_column"
    ).drop("_height", "_width")
    right = replicate_across_salts(
        add_salt(right, width, "_column"), height, "_row"
    ).drop("_height", "_width")
    join_keys = [key, "_row", "_column"]
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )

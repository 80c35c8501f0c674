"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.skew import (
    HotKeys,
    get_salt_count,
    replicate_across_salts,
    add_salt,
)

_SALTS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_PIECE = 16
# Maximum number of 64-bit words in the Bloom filter table that ``bloom_prefilter`` broadcasts.
_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_FILTER_WORD = 6


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in (0, 1) derived only from the seed and columns, so reruns are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even if ids are null or duplicated.

    Keys are null-safe in joins and sort by id with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def wrap_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields of the same name in place."""
    field_names = df.schema["row"].dataType.names
    row_cols = [
        name.lower() if name.lower() in result_cols else F.col("row")[name].alias(name)
        for name in field_names
    ]
    return df.select(
        *row_cols,
        *(name for name in result_cols if name not in map(str.lower, field_names)),
    )


def apply_to_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a callable that has no type hints of its own, such as a ``partial``."""

    def apply(table: pa.Table) -> pa.Table:
        return func(table)

    return grouped.applyInArrow(apply, schema)


def with_salt(df: DataFrame, *spread_by: Column | str) -> DataFrame:
    """Add a ``salt`` column that distributes each group's rows across all tasks.

    Aggregate the groups with ``used_salts()`` and join the results back with ``join_salted_groups``.
    """
    num_salts = _SALTS_PER_PARTITION * session.get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )


def used_salts() -> Column:
    """Collect a group's distinct salts as ``salts``. The array size is bounded by the number of tasks."""
    return F.collect_set("salt").alias("salts")


def join_salted_groups(
    salted_df: DataFrame, groups_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join each salted row to its group's row, which is replicated only across the salts that the group uses."""
    return salted_df.join(
        groups_df.withColumn("salt", F.explode("salts")).drop("salts"),
        [*keys, "salt"],
        how,
    )


def balanced_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows: int | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``table`` with few rows per key. Supports inner, left, left_semi and left_anti.

    Hot keys are salted into buckets of about a quarter of the average task's rows, regardless of input size. Key
    frequencies are estimated from a sample of a few dozen rows per task, so ``facts`` should be a scan or a
    materialized table. It is also counted, unless its row count is passed as ``rows``.
    """
    sample_size = (
        _SAMPLED_ROWS_PER_PIECE
        * _SALTS_PER_PARTITION
        * session.get_shuffle_partitions(facts.sparkSession)
    )
    facts, table = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (facts, table)
    )
    sample = facts.select("_hash").sample(
        sample_size / max(rows or facts.count(), sample_size), seed=0
    )
    hot_keys = (
        sample.groupBy("_hash").count().filter(F.col("count") > _SAMPLED_ROWS_PER_PIECE)
    )
    salt_count = get_salt_count(
        "_hash", HotKeys(hot_keys, dict(hot_keys.collect())), _SAMPLED_ROWS_PER_PIECE
    )
    if salt_count is not None:
        facts, table = add_salt(
            facts, salt_count, "_piece", spread_by
        ), replicate_across_salts(table, salt_count, "_piece")
        keys = [*keys, "_piece"]
    return facts.drop("_hash").join(table.drop("_hash"), list(keys), how).drop("_piece")


def first_row_per_key(
    df: DataFrame, *keys: str, order: Column | None = None
) -> DataFrame:
    """Return the first row per key in the given ``order``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(keys[0] if order is None else order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def bloom_prefilter(large_df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most ``large_df`` rows whose keys are not in the materialized ``keys_df``, without shuffling them.

    Matching rows are never dropped. Key types must be the same on both sides. The Bloom filter has a bounded size,
    so its false positive rate rises beyond roughly ten million keys.
    """
    num_words = min(keys_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_idx = F.expr(f"shiftrightunsigned({hash_expr}, 18) % {num_words}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return large_df.join(
        bloom_filter,
        (F.col("_word") == word_idx) & (F.col("_bits").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def prefiltered_join(
    large_df: DataFrame, keys_df: DataFrame, *keys: str, once: bool = False
) -> DataFrame:
    """Join large rows, such as texts, to the materialized ``keys_df``, using ``bloom_prefilter`` to cut the shuffle.

    With ``once``, ``large_df`` rows with equal keys are assumed to be equivalent and are deduplicated before the join.
    """
    candidates = bloom_prefilter(large_df, keys_df, *keys)
    return (first_row_per_key(candidates, *keys) if once else candidates).join(
        keys_df.hint("shuffle_hash"), list(keys)
    )

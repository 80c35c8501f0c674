"""Range-partitioned and bucketed layouts of the keyed table, and reads that use file pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators import keyed_reads
from citeweave.sources import keyed_table


def order_table(
    spark: SparkSession, table: str, target: str, files: int = 16
) -> DataFrame:
    """Rewrite the keyed table as key-sorted files of roughly equal size, with an index of their key ranges.

    Returns the rows as read back, with their file's ``file_no``, ``first_key`` and ``last_key``.
    """
    rows = keyed_table.write_rows(
        keyed_table.read_rows(spark, table, years=True), target, files
    )
    key_ranges = keyed_table.load_key_range_index(spark, target).as_frame(spark)
    return (
        rows.withColumn("file", F.col("_metadata.file_name"))
        .join(key_ranges, "file")
        .drop("file")
    )


def bucket_table(
    spark: SparkSession, table: str, target: str, files: int | None = None
) -> DataFrame:
    """Copy the keyed table into sorted buckets, so that counts and sort-merge joins do not need to shuffle it.

    Each bucket is one file and one join task. The bucket count defaults to the number of shuffle partitions.
    """
    rows = keyed_table.read_rows(spark, table, years=True)
    return keyed_table.write_buckets(
        rows, target, files or session.get_shuffle_partitions(spark)
    )


def get_papers(spark: SparkSession, table: str, ids: Sequence[str]) -> DataFrame:
    """Return the stored papers that match a small list of ids."""
    rows = keyed_table.read_candidate_rows_for_keys(
        spark, table, _keys_to_df(spark, ids)
    )
    return keyed_reads.get_papers(keyed_table.unpack_refs(rows), ids)


def lookup_papers(spark: SparkSession, table: str, requests: DataFrame) -> DataFrame:
    """Look up any number of requests by ``id``, returning ``is_stored`` and ``refs`` for each."""
    rows = keyed_table.read_candidate_rows_for_keys(spark, table, requests.select("id"))
    return keyed_reads.lookup_papers(keyed_table.unpack_refs(rows), requests)


def scan_range(
    spark: SparkSession, table: str, start: str, limit: int = keyed_reads.PAGE_SIZE
) -> DataFrame:
    """Return up to ``limit`` stored papers in key order, beginning at the key ``start``."""
    rows = keyed_table.read_candidate_rows_for_pages(
        spark, table, _keys_to_df(spark, [start]), limit
    )
    return keyed_reads.scan_range(keyed_table.unpack_refs(rows), start, limit)


def _keys_to_df(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(keys)).cast("array<string>"))
    )

"""Parquet exports with a guaranteed sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.ordering import partition_offset
from citeweave.operators.skew import salted_lookup_join
from citeweave.sources import snapshots

DEFAULT_MAX_FILES = 200


def export_range_sorted(
    df: DataFrame, sort_cols: Sequence[str], output_dir: str, files: int | None = None
) -> DataFrame:
    """Write at most ``files`` files whose rows are globally sorted when read in file name order.

    Rows are range-partitioned on all ``sort_cols``, so a skewed leading key spans several files. Returns the
    written rows with ``row_no``, their 1-based position across all files, and ``file_no``.
    """
    files = files or min(
        DEFAULT_MAX_FILES, session.get_shuffle_partitions(df.sparkSession)
    )
    partitioned_df = df.repartitionByRange(files, *sort_cols)
    written_df = _write_and_read_back(
        partitioned_df.sortWithinPartitions(*sort_cols), output_dir
    )
    row_no = (
        partition_offset(written_df, "file_no", F.lit(1)) + F.col("row_in_file") + 1
    )
    return written_df.select(*df.columns, row_no.alias("row_no"), "file_no")


def export_clustered(
    df: DataFrame, key: str, sort_col: str, output_dir: str, files: int | None = None
) -> DataFrame:
    """Write at most ``files`` files, clustered by ``key`` and sorted by ``sort_col`` within each key.

    Each key goes to a single task, which sorts on disk and streams the rows out. If one key may be too large for
    a file, use ``export_range_sorted``. If ``files`` is omitted, adaptive query execution sizes the files.
    Returns the written rows with ``place``, their 1-based position within their key, and ``file_no``.
    """
    partitioned_df = df.repartition(files, key) if files else df.repartition(key)
    written_df = _write_and_read_back(
        partitioned_df.sortWithinPartitions(key, sort_col), output_dir
    )
    key_offsets_df = written_df.groupBy(key).agg(
        F.min("row_in_file").alias("first_row")
    )
    position_in_key = F.col("row_in_file") - F.col("first_row") + 1
    return salted_lookup_join(written_df, key_offsets_df, key).select(
        *df.columns, position_in_key.alias("place"), "file_no"
    )


def _write_and_read_back(sorted_df: DataFrame, output_dir: str) -> DataFrame:
    spark = sorted_df.sparkSession
    one_file_per_partition = sorted_df.write.option("maxRecordsPerFile", 0)
    snapshot_path = snapshots.publish_snapshot(
        spark, output_dir, one_file_per_partition.parquet
    )
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    written_df = spark.read.schema(sorted_df.schema).parquet(snapshot_path)
    return written_df.select(
        "*", file_no.alias("file_no"), F.col("_metadata.row_index").alias("row_in_file")
    )

"""The keyed paper table: one row per ``row_key``, with comma-separated references in ``refs_csv``.

Rows from keyed writes also have ``written_at`` and ``put_id``. Rows loaded from a dump have neither, so
any write overwrites their reference list. They may have a ``pub_year``, which writes preserve.

Batch jobs store the table as files with disjoint key ranges, plus a key range index. Key lookups read only the
matching files, and updates rewrite only the affected files; the new snapshot references the rest in place. Streaming
jobs write the table in micro-batches, and a copy that is joined repeatedly can be bucketed and sorted. All readers
support each of these layouts, as well as plain Parquet.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.functions.reference_lists import join_refs, split_refs
from citeweave.operators.papers import deduplicate_by_id
from citeweave.sources import buckets, filesystem, snapshots
from citeweave.sources.key_directory import (
    KeyRangeIndex,
    KeyRange,
    compute_key_ranges,
    sort_by_key_range,
)
from citeweave.sources.merged_table import MergeOnReadTable

SCHEMA = "row_key STRING, refs_csv STRING, written_at TIMESTAMP_NTZ, put_id BIGINT"
SCHEMA_WITH_YEARS = f"{SCHEMA}, pub_year INT"


def unpack_refs(df: DataFrame) -> DataFrame:
    """Convert stored rows to papers ``(id, refs)``."""
    return df.select(
        F.col("row_key").alias("id"), split_refs(F.col("refs_csv")).alias("refs")
    )


def pack_refs(papers_df: DataFrame, *, reject_commas: bool = False) -> DataFrame:
    """Convert papers ``(id, refs)`` to stored rows, keeping ``pub_year`` if present.

    A reference containing a comma is read back as multiple references; ``reject_commas`` fails the job instead.
    """
    row_key = F.col("id").cast("string")
    refs_csv = join_refs(F.col("refs"))
    if reject_commas:
        has_comma = F.exists(
            F.col("refs").cast("array<string>"), lambda ref: ref.contains(",")
        )
        error = F.raise_error(
            F.concat(F.lit("A comma would split a reference of paper "), row_key)
        )
        refs_csv = F.when(has_comma, error).otherwise(refs_csv)
    return papers_df.select(
        row_key.alias("row_key"),
        refs_csv.alias("refs_csv"),
        *{"pub_year"}.intersection(papers_df.columns),
    )


def read_rows(spark: SparkSession, table: str, *, years: bool = False) -> DataFrame:
    """The current rows of a table, or of a streaming job's folder. A folder that holds something else is refused."""
    streaming_table = _open_streaming_table(spark, table)
    df = (
        _read_snapshot_rows(spark, table)
        if streaming_table is None
        else streaming_table.read()
    )
    return df.drop("line_no") if years else df.drop("line_no", "pub_year")


def _read_snapshot_rows(spark: SparkSession, table: str) -> DataFrame:
    bucketed_df = buckets.read(
        spark,
        snapshots.resolve_snapshot_path(spark, table),
        "row_key",
        SCHEMA_WITH_YEARS,
    )
    return (
        snapshots.read_table(spark, table, SCHEMA_WITH_YEARS)
        if bucketed_df is None
        else bucketed_df
    )


def read_candidate_rows_for_keys(
    spark: SparkSession, table: str, keys_df: DataFrame
) -> DataFrame:
    """Read a superset of the rows whose key is in ``keys_df``, a single-column DataFrame."""
    if (streaming_table := _open_streaming_table(spark, table)) is not None:
        return streaming_table.merge(streaming_table.unmerged(keys_df)).drop(
            "line_no", "pub_year"
        )
    return _read_selected_files(spark, table, lambda index: index.for_keys(keys_df))


def read_candidate_rows_for_pages(
    spark: SparkSession, table: str, start_keys_df: DataFrame, limit: int
) -> DataFrame:
    """Read a superset of the first ``limit`` rows at or after each start key. A null start key sorts first."""
    return _read_selected_files(
        spark, table, lambda index: index.for_pages(start_keys_df.fillna(""), limit)
    )


def _read_selected_files(
    spark: SparkSession,
    table: str,
    select_files: Callable[[KeyRangeIndex], list[KeyRange]],
) -> DataFrame:
    if (index := load_key_range_index(spark, table)) is None:
        return read_rows(spark, table)
    return snapshots.read_manifest_files(
        spark, index.snapshot, select_files(index), SCHEMA
    )


def load_key_range_index(spark: SparkSession, table: str) -> KeyRangeIndex | None:
    """Load the key range index of the current snapshot, or return None if the table's layout has no index."""
    snapshot_path = snapshots.resolve_snapshot_path(spark, table)
    entries = (
        None
        if is_streaming_table(spark, table)
        else snapshots.read_manifest(spark, snapshot_path)
    )
    return (
        None
        if entries is None
        else KeyRangeIndex(snapshot_path, [KeyRange(*entry) for entry in entries])
    )


def write_rows(df: DataFrame, table: str, files: int | None = None) -> DataFrame:
    """Overwrite the table with ``df`` and return the written rows.

    Writes at most ``files`` files or, if that is omitted, caps each file at ``session.get_max_rows_per_file`` rows.
    """
    partitioned_df = (
        df.repartitionByRange(files, "row_key")
        if files
        else df.repartitionByRange("row_key")
    )
    max_rows_per_file = 0 if files else session.get_max_rows_per_file(df.sparkSession)
    return _publish(
        df,
        partitioned_df.sortWithinPartitions("row_key").write.option(
            "maxRecordsPerFile", max_rows_per_file
        ),
        table,
    )


def write_buckets(df: DataFrame, table: str, num_buckets: int) -> DataFrame:
    """Like ``write_rows``, but write sorted buckets so key joins avoid a shuffle. The next update drops the bucketing."""
    spark = df.sparkSession
    check_writable(spark, table)
    snapshots.publish_snapshot(
        spark,
        table,
        lambda snapshot_path: buckets.write(df, snapshot_path, "row_key", num_buckets),
    )
    return _read_snapshot_rows(spark, table).select(*df.columns)


def update_rows(
    spark: SparkSession,
    table: str,
    keys_df: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Rewrite the files affected by ``keys_df``; return their new rows and the rows of all unchanged files.

    ``update_fn`` maps those files' existing rows, including ``pub_year``, to new rows and may insert only the given keys.
    A file that exceeds ``session.get_max_rows_per_file`` is split. An unindexed table is fully rewritten and indexed.
    """
    index = load_key_range_index(spark, table)
    if index is None or not index.files:
        existing_df = read_rows(spark, table, years=True)
        return write_rows(update_fn(existing_df), table), existing_df.limit(0)

    estimated_rows = {
        file_idx: index.files[file_idx].rows + key_count
        for file_idx, key_count in index.owners(keys_df).items()
    }
    affected_files = [index.files[file_idx] for file_idx in estimated_rows]
    unchanged_files = [
        file
        for file_idx, file in enumerate(index.files)
        if file_idx not in estimated_rows
    ]
    updated_df = update_fn(
        snapshots.read_manifest_files(
            spark, index.snapshot, affected_files, SCHEMA_WITH_YEARS
        )
    )
    unchanged_df = snapshots.read_manifest_files(
        spark, index.snapshot, unchanged_files, SCHEMA_WITH_YEARS
    )
    if not affected_files:
        return updated_df, unchanged_df

    # Partition by original file so no new file overlaps an unchanged key range. Only oversized files are split.
    max_rows_per_file = session.get_max_rows_per_file(spark)
    is_oversized = F.col("owner").isin(
        [
            file_idx
            for file_idx, row_count in estimated_rows.items()
            if row_count > max_rows_per_file
        ]
    )
    num_partitions = max(
        2 * sum(estimated_rows.values()) // max_rows_per_file,
        min(len(estimated_rows), session.get_shuffle_partitions(spark)),
    )
    assigned_df = updated_df.withColumn("owner", index.owner(F.col("row_key")))
    partitioned_df = assigned_df.repartitionByRange(
        num_partitions, "owner", F.when(is_oversized, F.col("row_key"))
    )
    writer = partitioned_df.sortWithinPartitions("owner", "row_key").write.option(
        "maxRecordsPerFile", max_rows_per_file
    )
    return (
        _publish(updated_df, writer.partitionBy("owner"), table, unchanged_files),
        unchanged_df,
    )


def _publish(
    df: DataFrame,
    writer: DataFrameWriter,
    table: str,
    unchanged_files: Sequence[KeyRange] = (),
) -> DataFrame:
    """Write ``df`` using ``writer``, commit it together with ``unchanged_files``, and return the newly written rows."""
    spark = df.sparkSession
    check_writable(spark, table)

    def write_snapshot(snapshot_path: str) -> None:
        writer.parquet(snapshot_path)
        snapshots.write_listing(
            spark,
            snapshot_path,
            sort_by_key_range(
                [*unchanged_files, *compute_key_ranges(spark, snapshot_path)]
            ),
        )

    return spark.read.schema(df.schema).parquet(
        snapshots.publish_snapshot(spark, table, write_snapshot),
        recursiveFileLookup=True,
    )


def is_streaming_table(spark: SparkSession, table: str) -> bool:
    """Whether a streaming job keeps the table."""
    return _open_streaming_table(spark, table) is not None


def check_writable(spark: SparkSession, table: str) -> None:
    """Reject batch writes to a streaming table, where the micro-batches would shadow them."""
    if is_streaming_table(spark, table):
        raise FileExistsError(
            f"The table {table} belongs to a streaming job, which alone may write it."
        )


def _open_streaming_table(spark: SparkSession, table: str) -> MergeOnReadTable | None:
    """Open the table if a streaming job manages it. Versions are ordered by write time, put id, then dump line number."""

    def get_latest_rows(versions_df: DataFrame) -> DataFrame:
        latest_version = F.max(
            F.struct("written_at", "put_id", "line_no", "refs_csv")
        ).alias("winner")
        latest_df = versions_df.groupBy("row_key").agg(
            latest_version, F.max("pub_year").alias("pub_year")
        )
        return latest_df.select("row_key", "pub_year", "winner.*").select(
            *versions_df.columns
        )

    path = filesystem.join(table, *filesystem.list_names(spark, table, "papers"))
    streaming_table = MergeOnReadTable(
        spark,
        path,
        f"{SCHEMA_WITH_YEARS}, line_no BIGINT",
        get_latest_rows,
        key="row_key",
    )
    return None if streaming_table.last_batch() is None else streaming_table


def scan_papers(spark: SparkSession, table: str) -> DataFrame:
    """Read the table's current rows as papers ``(id, refs)``."""
    return unpack_refs(read_rows(spark, table))


def replace_papers(
    papers_df: DataFrame, table: str, order_by: str | None = None
) -> DataFrame:
    """Overwrite the table with ``papers_df`` and return the written rows.

    Papers are deduplicated by id, keeping the one with the highest ``order_by`` value. If ``order_by`` is
    omitted, ids must be unique.
    """
    if order_by:
        papers_df = deduplicate_by_id(
            papers_df.select("id", "refs", order_by), order_by
        )
    return write_rows(pack_refs(papers_df), table)


def write_papers(
    papers_df: DataFrame, table: str, order_by: str | None = None
) -> DataFrame:
    """Run an initial load: like ``replace_papers``, but fail if the table already exists."""
    if snapshots.latest(papers_df.sparkSession, table):
        raise FileExistsError(f"The table {table} exists already.")
    return replace_papers(papers_df, table, order_by)

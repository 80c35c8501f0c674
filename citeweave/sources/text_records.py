"""Read text files as records, each tagged with its position in the input.

The position is a struct that sorts records by file name and then by order within the file. It lets a
job determine which of two records came last without relying on DataFrame row order.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.sources import filesystem
from citeweave.sources.scratch import materialize
from citeweave.sources.separators import group_files_by_separator

Paths = str | Sequence[str]


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(position, text)`` per line of files, directories or globs. Large files are split across tasks."""
    return _scan_by_separator(spark, {None: _as_list(paths)}).drop("separator")


def scan_blocks(
    spark: SparkSession, paths: Paths, separator: str | None = None
) -> DataFrame:
    """Return ``(position, text, separator)`` per blank-line-separated record of files, directories or globs.

    If ``separator`` is omitted, it is detected per file; see ``citeweave.sources.separators``. Large files are split
    across tasks, and a record at a split boundary may be read twice in a row (see ``read_blocks``). This is harmless
    when records are deduplicated downstream.
    """
    paths = _as_list(paths)
    return _scan_by_separator(
        spark,
        {separator: paths} if separator else group_files_by_separator(spark, paths),
    )


def read_blocks(
    spark: SparkSession,
    paths: Paths,
    separator: str | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda blocks: blocks,
) -> DataFrame:
    """Return ``(position, text)`` for each ``scan_blocks`` record exactly once, backed by a temporary table.

    In a run of three newlines the separator matches at two offsets. If a split boundary falls right after the
    first newline, the adjacent tasks disagree about where the next record starts and both read it.
    Another scan might split the files differently, so the records are materialized first and deduplicated
    afterwards. ``parse`` runs before materialization; it may add columns and shrink ``text``, but must keep all rows.
    """
    newline = F.expr("left(separator, length(separator) DIV 2)")
    text = F.col("text")
    stripped_text = F.substr(text, F.length(newline) + 1)
    hashes = {
        "_whole": F.xxhash64(text),
        "_rest": F.when(text.startswith(newline), F.xxhash64(stripped_text)),
    }
    blocks = materialize(
        parse(scan_blocks(spark, paths, separator).withColumns(hashes))
    )
    duplicate_ids = [
        row.serial
        for row in _find_boundary_duplicate_candidates(blocks)
        if _is_split_inside_newline_run(spark, row)
    ]
    return blocks.filter(~F.col("position.serial").isin(duplicate_ids)).drop(
        "separator", *hashes
    )


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scan_by_separator(
    spark: SparkSession, paths_by_separator: Mapping[str | None, list[str]]
) -> DataFrame:
    columns = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    ]
    scans = (
        spark.read.text(paths, lineSep=separator)
        .selectExpr(*columns)
        .withColumn("separator", F.lit(separator))
        for separator, paths in paths_by_separator.items()
    )
    position = (
        "struct(file, split, monotonically_increasing_id() AS serial) AS position"
    )
    return reduce(DataFrame.union, scans).selectExpr(position, "text", "separator")


def _find_boundary_duplicate_candidates(blocks: DataFrame) -> list[Row]:
    """Collect one row per split whose last record, minus its leading newline, matches the next split's first."""
    splits = blocks.groupBy("position.file", "position.split", "separator").agg(
        F.min_by("_whole", "position.serial").alias("opening"),
        F.max_by("_rest", "position.serial").alias("closing"),
        F.max("position.serial").alias("serial"),
    )
    next_split = F.lead(F.struct("split", "opening")).over(
        Window.partitionBy("file").orderBy("split")
    )
    candidates = splits.withColumn("following", next_split).filter(
        "closing = following.opening"
    )
    return candidates.select(
        "file", "serial", "separator", F.col("following.split").alias("boundary")
    ).collect()


def _is_split_inside_newline_run(spark: SparkSession, candidate: Row) -> bool:
    """Check the bytes at the split boundary to distinguish a record read twice from a duplicate in the source."""
    separator = candidate.separator.encode()
    width = len(separator) // 2
    if separator[:width] != separator[width:]:
        return False
    boundary_bytes = filesystem.read_bytes(
        spark,
        unquote(candidate.file),
        4 * width - 1,
        max(candidate.boundary - width, 0),
    )
    return separator[:width] * 3 in boundary_bytes

"""Detect the record separator, an LF or CRLF blank line, of each file in a dump.

A file with two consecutive line feeds anywhere is an *LF file*. Only that sequence separates its records, whose lines
(including blank ones) may still end with CRLF. Any other file in which most lines end with CRLF is a *CRLF file*, and
blank CRLF lines separate its records. Record boundaries never depend on field values.
"""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import SplitResult, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from citeweave.sources import filesystem

LF_SEPARATOR = "\n\n"
CRLF_SEPARATOR = "\r\n\r\n"

_HEAD_BYTES = 1 << 17
_MAX_CONCURRENT_HEAD_READS = 16
_MOST_HEADS = 4096


def group_files_by_separator(
    spark: SparkSession, paths: list[str]
) -> dict[str, list[str]]:
    """Map each detected separator to the paths that cover all files using it.

    Nearly all LF files can be identified from their first bytes, so only the rest need a full distributed scan. Above
    a few thousand files, all are scanned in full, since opening each on the driver would become a bottleneck.
    """
    files = filesystem.list_input_files(spark.read.text(paths))
    crlf_uris = _find_crlf_files(
        spark,
        paths if len(files) > _MOST_HEADS else _find_ambiguous_paths(spark, files),
    )
    crlf_files = {file for file in files if urlsplit(file) in crlf_uris}
    if not crlf_files or len(crlf_files) == len(files):
        return {CRLF_SEPARATOR if crlf_files else LF_SEPARATOR: paths}
    files_by_separator = {
        LF_SEPARATOR: set(files) - crlf_files,
        CRLF_SEPARATOR: crlf_files,
    }
    return {
        separator: sorted(map(filesystem.exact_path, group))
        for separator, group in files_by_separator.items()
    }


def _find_ambiguous_paths(spark: SparkSession, files: list[str]) -> list[str]:
    """Return the paths of files whose first bytes do not contain two consecutive line feeds."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEAD_READS) as pool:
        lf_matches = pool.map(
            filesystem.head_search(spark, LF_SEPARATOR.encode(), _HEAD_BYTES), files
        )
        return [
            filesystem.exact_path(file)
            for file, is_lf in zip(files, lf_matches)
            if not is_lf
        ]


def _find_crlf_files(spark: SparkSession, paths: list[str]) -> set[SplitResult]:
    """Return the URIs of CRLF files, collecting at most one row per file.

    URIs are parsed because Spark reports local file URIs in two different formats.
    """
    if not paths:
        return set()
    lines_df = spark.read.text(paths, lineSep="\n")
    is_crlf = F.expr(
        r"NOT any(value = '') AND 2 * count_if(endswith(value, '\r')) >= count(*)"
    ).alias("is_crlf")
    line_endings_df = lines_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        is_crlf
    )
    return {urlsplit(row.file) for row in line_endings_df.filter("is_crlf").collect()}

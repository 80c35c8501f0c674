"""Streaming file sources for Parquet and text input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from citeweave.sources import filesystem


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory. ``path`` may also be a single file."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_source_path(spark, path))
    )


def read_text_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of text files as ``(file, split, line_text)``; ``split`` is the input split's start offset."""
    lines = _create_stream_reader(spark, files_per_batch).text(
        _to_source_path(spark, path)
    )
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a matching glob, since the file source accepts only directories and globs."""
    return f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path

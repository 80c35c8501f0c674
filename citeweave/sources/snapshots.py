"""Versioned outputs that can be overwritten atomically.

An output is a directory of numbered snapshots. A write creates a new snapshot and then adds a commit
marker; readers use the latest committed snapshot. A job can therefore read and overwrite the same table, and
a job that fails midway leaves the previous data intact. This module never deletes old snapshots.

A snapshot with a *manifest* consists of the files listed in it, which may be stored in earlier snapshots.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citeweave.sources import filesystem

_SNAPSHOT_PREFIX = "snapshot-"
_SNAPSHOT_ID_DIGITS = 8
_COMMIT_MARKER = "_COMMITTED"
_MANIFEST_FILE = "_files.json"


def _list_snapshot_names(spark: SparkSession, output: str) -> list[str]:
    return filesystem.list_names(
        spark, output, _SNAPSHOT_PREFIX + "[0-9]" * _SNAPSHOT_ID_DIGITS
    )


def publish_snapshot(
    spark: SparkSession, output: str, write: Callable[[str], None], label: str = ""
) -> str:
    """Call ``write`` with the next snapshot directory of ``output``, commit the snapshot, and return its path."""
    snapshot_names = _list_snapshot_names(spark, output)
    snapshot_id = (
        int(snapshot_names[-1].removeprefix(_SNAPSHOT_PREFIX)) + 1
        if snapshot_names
        else 1
    )
    snapshot_dir = filesystem.join(
        output, f"{_SNAPSHOT_PREFIX}{snapshot_id:0{_SNAPSHOT_ID_DIGITS}d}"
    )
    write(snapshot_dir)
    filesystem.create_text_atomically(
        spark, filesystem.join(snapshot_dir, _COMMIT_MARKER), label
    )
    return snapshot_dir


def latest(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest committed snapshot, or None if there is none."""
    for name in reversed(_list_snapshot_names(spark, output)):
        if filesystem.exists(spark, filesystem.join(output, name, _COMMIT_MARKER)):
            return filesystem.join(output, name)
    return None


def get_latest_label(spark: SparkSession, output: str) -> str | None:
    """Return the label of the latest committed snapshot, or None if nothing has been committed."""
    snapshot_dir = latest(spark, output)
    return snapshot_dir and filesystem.read_text(
        spark, filesystem.join(snapshot_dir, _COMMIT_MARKER)
    )


def resolve_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed snapshot under ``path``, or ``path`` itself if it has no snapshots."""
    snapshot_dir = latest(spark, path)
    if snapshot_dir is None and _list_snapshot_names(spark, path):
        raise FileNotFoundError(f"No write to {path} has finished yet.")
    return snapshot_dir or path


def write_listing(
    spark: SparkSession, snapshot: str, entries: Sequence[Sequence]
) -> None:
    """Write a snapshot's manifest. Each entry is a path relative to the output directory, then optional metadata."""
    filesystem.write_text(
        spark, filesystem.join(snapshot, _MANIFEST_FILE), json.dumps(entries)
    )


def read_manifest(spark: SparkSession, snapshot: str) -> list[list] | None:
    """Return the manifest entries written by ``write_listing``, or None if the snapshot has no manifest."""
    if not filesystem.list_names(spark, snapshot, _MANIFEST_FILE):
        return None
    return json.loads(
        filesystem.read_text(spark, filesystem.join(snapshot, _MANIFEST_FILE))
    )


def read_manifest_files(
    spark: SparkSession, snapshot: str, entries: Iterable[Sequence], schema: str | None
) -> DataFrame:
    """Read the Parquet files referenced by the given entries of a snapshot's manifest."""
    paths = [
        filesystem.join(snapshot.rstrip("/").rpartition("/")[0] or ".", path)
        for path, *_ in entries
    ]
    df = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    ).parquet(*paths)
    return df if paths else df.limit(0)


def write_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a Parquet table and return a DataFrame that reads the new snapshot."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_snapshot(spark, table, df.write.parquet)
    )


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read a table written by ``write_table``, or a plain Parquet file or directory. Other layouts raise an error."""
    resolved_path = resolve_snapshot_path(spark, table)
    if entries := read_manifest(spark, resolved_path):
        return read_manifest_files(spark, resolved_path, entries, schema)
    df = (spark.read.schema(schema) if schema else spark.read).parquet(resolved_path)
    if (
        resolved_path == table
        and not df.inputFiles()
        and filesystem.list_names(spark, table, "[!._]*")
    ):
        raise FileNotFoundError(
            f"The folder {table} holds neither snapshots nor Parquet files."
        )
    return df

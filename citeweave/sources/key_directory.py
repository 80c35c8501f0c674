"""Key range index for pruning the files of a keyed table.

Files hold disjoint key ranges, and each snapshot's manifest lists them in order with their min and max key. The index
has one entry per file, like the file listing Spark keeps for any table it reads. Lookup keys stay distributed: each
task maps its keys to files by binary search, and at most one row per file is collected to the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class KeyRange(NamedTuple):
    """Statistics for one file: its ``path`` relative to the table directory, min and max key, and key count."""

    path: str
    first_key: str
    last_key: str
    rows: int


def compute_key_ranges(spark: SparkSession, snapshot_path: str) -> list[KeyRange]:
    """Compute the key range of each file in a snapshot directory, reading only the key column."""
    keys_df = spark.read.schema("row_key STRING").parquet(
        snapshot_path, recursiveFileLookup=True
    )
    file_stats = (
        keys_df.groupBy("_metadata.file_path")
        .agg(F.min("row_key"), F.max("row_key"), F.count("row_key"))
        .collect()
    )
    snapshot_name = snapshot_path.rpartition("/")[2]
    return [
        KeyRange(
            uri[uri.rindex(snapshot_name) :], min_key or "", max_key or "", row_count
        )
        for uri, min_key, max_key, row_count in file_stats
    ]


def sort_by_key_range(files: Sequence[KeyRange]) -> list[KeyRange]:
    """Sort files by first key. Python's code point ordering of strings matches Spark's UTF-8 byte ordering."""
    return sorted(files, key=lambda file: (file.first_key, file.rows))


@dataclass(frozen=True)
class KeyRangeIndex:
    """The ``files`` of a ``snapshot`` in key order. Lookups take a single-column DataFrame of keys and ignore nulls."""

    snapshot: str
    files: Sequence[KeyRange]

    def owner(self, key: Column) -> Column:
        """Return the index of the file a key is assigned to: the last that starts at or before it, or else 0."""
        return F.greatest(self._last_begun(key), F.lit(0))

    def owners(self, keys_df: DataFrame) -> dict[int, int]:
        """Count the distinct keys assigned to each file, by file index."""
        distinct_keys_df = keys_df.toDF("key").dropna().distinct()
        return dict(
            distinct_keys_df.groupBy(self.owner(F.col("key"))).count().collect()
        )

    def for_keys(self, keys_df: DataFrame) -> list[KeyRange]:
        """Return the files whose range contains at least one of the keys."""
        return [
            self.files[file_idx]
            for file_idx, min_key, _ in self._extremes(keys_df)
            if self._reaches(file_idx, min_key)
        ]

    def for_pages(self, start_keys_df: DataFrame, limit: int) -> list[KeyRange]:
        """Return the files that may contain any of the first ``limit`` rows at or after each start key."""
        selected_indices = set()
        for file_idx, min_key, max_key in self._extremes(start_keys_df):
            if self._reaches(file_idx, min_key):
                selected_indices.add(file_idx)
            # In the file where a page starts, only the last row is guaranteed to be at or after the start key.
            remaining_rows = limit - self._reaches(file_idx, max_key)
            while remaining_rows > 0 and (file_idx := file_idx + 1) < len(self.files):
                selected_indices.add(file_idx)
                remaining_rows -= self.files[file_idx].rows
        return [self.files[file_idx] for file_idx in sorted(selected_indices)]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the index as ``(file_no, file, first_key, last_key)``, where ``file`` is the path's basename."""
        entries = [
            file._asdict() | {"file": file.path.rpartition("/")[2]}
            for file in self.files
        ]
        entries_array = _array_literal(
            entries, "ARRAY<STRUCT<file: STRING, first_key: STRING, last_key: STRING>>"
        )
        return (
            spark.range(1, numPartitions=1)
            .select(F.posexplode(entries_array))
            .selectExpr("pos AS file_no", "col.*")
        )

    def _reaches(self, file_idx: int, key: str) -> bool:
        return file_idx >= 0 and key <= self.files[file_idx].last_key

    def _extremes(self, keys_df: DataFrame) -> list[Row]:
        """Collect the min and max lookup key between each file's first key and the next file's first key."""
        keys_by_file = (
            keys_df.toDF("key").dropna().groupBy(self._last_begun(F.col("key")))
        )
        return sorted(keys_by_file.agg(F.min("key"), F.max("key")).collect())

    def _last_begun(self, key: Column) -> Column:
        """Binary search for the index of the last file whose first key is at most ``key``; -1 if there is none."""
        first_keys = _array_literal(
            [file.first_key for file in self.files], "ARRAY<STRING>"
        )
        steps = F.lit([1 << bit for bit in range(len(self.files).bit_length(), -1, -1)])

        def advance(file_idx: Column, step: Column) -> Column:
            return F.when(
                F.get(first_keys, file_idx + step) <= key, file_idx + step
            ).otherwise(file_idx)

        return F.aggregate(steps, F.lit(-1), advance)


def _array_literal(values: list, schema: str) -> Column:
    """Build an array from a single JSON literal, since ``lit`` sends a list to the JVM one element at a time."""
    return F.from_json(F.lit(json.dumps(values)), schema)

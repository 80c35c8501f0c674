"""A merge-on-read Parquet table with exactly-once batch updates, at a cost proportional to the batch size."""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.sources import filesystem, snapshots

# For each bucket, the segments (data directories) that hold its rows.
Manifest = list[list[str]]


class MergeOnReadTable:
    """A table where each batch writes only its own rows, which ``merge`` combines with earlier rows at read time.

    ``merge`` reduces rows of ``schema`` to fewer rows of the same schema, and its result must not depend on batch
    boundaries. Without it, rows are simply appended. With a ``key``, rows are hash-bucketed so that key lookups
    read only the matching buckets; ``merge`` must then never combine rows with different keys.

    A bucket with more than ``compact_every`` segments is compacted into one. Segments written by this instance are
    deleted one batch after being superseded, so DataFrames read from the table should be consumed before then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.key = key
        self.compact_every = compact_every
        self._own_pieces: set[str] = set()

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        *,
        replace: bool = False,
        merged: bool = False,
    ) -> None:
        """Upsert one batch, or overwrite the table if ``replace`` is set. A replayed batch replaces its earlier attempt.

        Replays cannot be skipped, because a streaming query's state only advances when the rows are computed.
        Pass ``merged=True`` if ``df`` has no rows left for ``merge`` to combine, which avoids a shuffle.
        """
        previous_manifest = self._manifest(before=batch_id)
        batch_manifest = self._write(
            df if merged else self._merged(df), len(previous_manifest)
        )
        manifest = (
            batch_manifest
            if replace
            else [old + new for old, new in zip(previous_manifest, batch_manifest)]
        )
        if self.merge and (
            buckets_to_compact := [
                segments for segments in manifest if len(segments) > self.compact_every
            ]
        ):
            compacted_manifest = self._write(
                self.merge(self._read(buckets_to_compact)), len(manifest)
            )
            manifest = [
                new if len(old) > self.compact_every else old
                for old, new in zip(manifest, compacted_manifest)
            ]
        snapshots.publish_snapshot(
            self.spark,
            self._batch_folder(batch_id),
            lambda _: None,
            json.dumps(manifest),
        )

        for segment in self._own_pieces.difference(*previous_manifest, *manifest):
            fs, hadoop_path = filesystem.get_fs_and_path(
                self.spark, filesystem.join(self.path, segment)
            )
            fs.delete(hadoop_path, True)
            self._own_pieces.remove(segment)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, below ``before`` if given, or None if there is none."""
        for dir_name in reversed(
            filesystem.list_names(self.spark, self.path, "batch-*")
        ):
            batch_id = int(dir_name.removeprefix("batch-"))
            if (before is None or batch_id < before) and snapshots.latest(
                self.spark, self._batch_folder(batch_id)
            ):
                return batch_id
        return None

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        manifest = self._manifest()
        df = self._read(manifest)
        return self._merged(df) if max(map(len, manifest)) > 1 else df

    def unmerged(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read unmerged rows, from batches earlier than ``before`` if given, so callers can filter before merging.

        If ``keys_df``, a single-column DataFrame, is given, only the buckets for those keys are read.
        """
        manifest = self._manifest(before)
        if keys_df is not None:
            bucket_rows = (
                keys_df.toDF(self.key)
                .select(self._bucket(len(manifest)))
                .distinct()
                .collect()
            )
            manifest = [manifest[bucket] for [bucket] in bucket_rows]
        return self._read(manifest)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(self.key), F.lit(num_buckets)) if self.key else F.lit(0)
        )

    def _batch_folder(self, batch_id: int) -> str:
        return filesystem.join(self.path, f"batch-{batch_id:010d}")

    def _manifest(self, before: int | None = None) -> Manifest:
        """Load the latest manifest. The first batch fixes the bucket count, regardless of later session config."""
        if (batch_id := self.last_batch(before)) is None:
            return [
                []
                for _ in range(session.get_table_buckets(self.spark) if self.key else 1)
            ]
        return json.loads(
            snapshots.get_latest_label(self.spark, self._batch_folder(batch_id))
        )

    def _write(self, df: DataFrame, num_buckets: int) -> Manifest:
        dir_name = f"rows-{uuid.uuid4().hex}"
        df = df.withColumn("bucket", self._bucket(num_buckets))
        if self.key:
            df = df.hint("rebalance", "bucket").sortWithinPartitions("bucket", self.key)
        df.write.partitionBy("bucket").parquet(filesystem.join(self.path, dir_name))
        written_partitions = set(
            filesystem.list_names(
                self.spark, filesystem.join(self.path, dir_name), "bucket=*"
            )
        )
        manifest = [
            (
                [f"{dir_name}/bucket={bucket}"]
                if f"bucket={bucket}" in written_partitions
                else []
            )
            for bucket in range(num_buckets)
        ]
        self._own_pieces.update(*manifest)
        return manifest

    def _read(self, buckets: Iterable[list[str]]) -> DataFrame:
        segment_paths = [
            filesystem.join(self.path, segment)
            for segments in buckets
            for segment in segments
        ]
        df = self.spark.read.schema(self.schema).parquet(*segment_paths)
        return df if segment_paths else df.limit(0)

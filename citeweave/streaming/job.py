"""What all streaming jobs have in common."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeweave import session
from citeweave.sources import filesystem
from citeweave.sources.merged_table import MergeOnReadTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamingJob(ABC):
    """A job that stores its tables, checkpoint and state in one ``folder`` on shared storage.

    A job restarted on the same folder resumes from its checkpoint without losing or duplicating rows. Late
    data is never dropped, so results do not depend on arrival order or batch boundaries.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before micro-batches are passed to ``process``."""
        return feed

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted.

        State is never evicted, so it is stored in RocksDB unless the session configures another state store.
        """
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = writer.option(
            "checkpointLocation", filesystem.join(self.folder, "progress")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        with session.temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data currently available in ``feed`` and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> MergeOnReadTable:
        """Return a merge-on-read table in the job's folder. Without ``merge``, the table is append-only."""
        return MergeOnReadTable(
            self.spark, filesystem.join(self.folder, name), schema, merge, key
        )

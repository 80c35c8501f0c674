"""Streaming jobs that upsert into the keyed paper table. Batch jobs use the job's folder as the table path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeweave.functions.reference_lists import join_refs
from citeweave.operators.keyed_writes import latest_rows, puts_to_rows
from citeweave.operators.ordering import add_row_index
from citeweave.sources import keyed_table, records
from citeweave.sources.scratch import temporary_tables
from citeweave.streaming.job import StreamingJob

_LINES_PER_BATCH = 10**12


class JsonLoadJob(StreamingJob):
    """Loads numbered JSON lines ``(line_no, line_text)``, keeping the record with the highest ``line_no`` per id.

    The result is ``(row_key, line_no, refs_csv, record_count)``. Invalid lines are written to the
    dead-letter table ``rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "row_key STRING, line_no BIGINT, refs_csv STRING, record_count BIGINT"
        self.papers = self.table("papers", schema, _get_latest_records, key="row_key")
        self.rejected = self.table(
            "rejected", "line_no BIGINT, verdict STRING, text STRING"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        parsed = records.parse_json(feed.withColumnRenamed("line_text", "text"))
        return parsed.withColumn(
            "text", F.when(F.col("verdict") != records.VERDICT_OK, F.col("text"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected_rows = batch.filter(F.col("verdict") != records.VERDICT_OK)
            self.rejected.upsert(
                rejected_rows.select("line_no", "verdict", "text"), batch_id
            )
            valid_rows = records.filter_valid_records(batch).select(
                F.col("id").alias("row_key"),
                "line_no",
                join_refs(F.col("refs")).alias("refs_csv"),
                F.lit(1).alias("record_count"),
            )
            self.papers.upsert(valid_rows, batch_id)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.papers.read()


class JsonFilesJob(JsonLoadJob):
    """A ``JsonLoadJob`` for plain JSON Lines files read with ``read_text_feed``.

    The input has no line numbers, so they are assigned here, ordered by batch, file name and position in the file.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("serial", F.monotonically_increasing_id())
        with temporary_tables():
            indexed_lines = add_row_index(lines, ["file", "split", "serial"], "place")
            super().process(
                indexed_lines.withColumn(
                    "line_no", F.col("place") + batch_id * _LINES_PER_BATCH
                ),
                batch_id,
            )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_key").agg(
        F.max("line_no").alias("line_no"),
        F.max_by("refs_csv", "line_no").alias("refs_csv"),
        F.sum("record_count").alias("record_count"),
    )


class UpsertJob(StreamingJob):
    """Upserts keyed writes into a table, optionally seeded from the keyed table ``initial``.

    The result is ``(row_key, refs_csv, written_at, put_id)``. Late or redelivered writes never overwrite newer ones.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: str | None = None):
        super().__init__(spark, folder)
        self.papers = self.table(
            "papers", keyed_table.SCHEMA_WITH_YEARS, latest_rows, key="row_key"
        )
        self.initial = initial

    def load(self, rows: DataFrame) -> None:
        """Seed the table with ``rows`` as batch 0, unless it already has a committed batch."""
        if self.papers.last_batch() is None:
            self.papers.upsert(
                self.papers.read().unionByName(rows, allowMissingColumns=True), 0
            )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        if self.initial and self.papers.last_batch() is None:
            self.load(keyed_table.read_rows(self.spark, self.initial, years=True))
        return super().start(feed, interval)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return puts_to_rows(feed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.papers.upsert(batch, batch_id + 1)

    def result(self) -> DataFrame:
        return self.papers.read().drop("pub_year")

"""Streaming aggregations over a citation feed ``(citation_id, src, dst, seen_at)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators.ordering import top_n_per_group
from citeweave.streaming.job import StreamingJob


def select_valid_citations(feed: DataFrame) -> DataFrame:
    """Select ``(src, dst, seen_at)``, dropping rows where any of them is null."""
    return feed.select("src", "dst", "seen_at").filter(
        "src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL"
    )


class DistinctEdgesJob(StreamingJob):
    """Deduplicates citations into ``(src, dst, first_seen, last_seen, sighting_count)``.

    A redelivered event has the same ``citation_id`` and does not increase ``sighting_count``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "src BIGINT, dst BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, sighting_count BIGINT"
        self.edges = self.table("edges", schema, _merge_edge_observations, key="src")

    def prepare(self, feed: DataFrame) -> DataFrame:
        unique_events = feed.filter(
            "src IS NOT NULL AND dst IS NOT NULL"
        ).dropDuplicates(["citation_id"])
        return unique_events.selectExpr(
            "src",
            "dst",
            "seen_at AS first_seen",
            "seen_at AS last_seen",
            "1L AS sighting_count",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.edges.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.edges.read()


def _merge_edge_observations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sighting_count").alias("sighting_count"),
    )


class MostCitedJob(StreamingJob):
    """Counts distinct citers per paper, excluding self-citations, in windows of ``days`` days that slide daily.

    The result is the top ``count`` per window: ``(window_start, place, paper_id, citer_count)``. The state holds one
    row per citation with the dates it was seen; a batch counts it only in windows where it was not yet counted.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, count: int = 10
    ):
        super().__init__(spark, folder)
        self.days, self.count = days, count
        self.counts = self.table(
            "counts",
            "window_start DATE, paper_id BIGINT, citer_count BIGINT",
            _sum_citer_counts,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        def get_window_starts(events: Column) -> Column:
            return F.flatten(
                F.transform(
                    events["day"],
                    lambda day: F.sequence(F.date_sub(day, self.days - 1), day),
                )
            )

        # current_timestamp() is constant within a micro-batch and differs between batches, so it identifies the batch.
        event = F.struct(
            F.to_date("seen_at").alias("day"), F.current_timestamp().alias("batch")
        )
        citations = (
            select_valid_citations(feed)
            .filter("src != dst")
            .withColumn("sighting", event)
        )
        state = citations.groupBy("dst", "src").agg(
            F.collect_set("sighting").alias("sightings")
        )
        prior_events = F.filter(
            "sightings", lambda x: x["batch"] != F.current_timestamp()
        )
        new_windows = F.explode(
            F.array_except(
                get_window_starts(F.col("sightings")), get_window_starts(prior_events)
            )
        )
        return state.select(new_windows, "dst", F.lit(1)).toDF(
            "window_start", "paper_id", "citer_count"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        top_papers = top_n_per_group(
            self.counts.read(),
            "window_start",
            [F.desc("citer_count"), "paper_id"],
            self.count,
        )
        return top_papers.select("window_start", "place", "paper_id", "citer_count")


def _sum_citer_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "paper_id").agg(
        F.sum("citer_count").alias("citer_count")
    )


class ReferenceListsJob(StreamingJob):
    """Sessionizes each paper's citation events and builds one reference list per session.

    A gap of more than ``gap_minutes`` ends a session. The result, ``(src, started_at, ended_at, refs)``,
    includes open sessions, and a late event may merge two sessions. Spark's session windows support
    neither without emitting their full state on every batch, so sessions are merged as intervals instead.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap = f"{gap_minutes} minutes"
        schema = "src BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, refs ARRAY<BIGINT>"
        self.sittings = self.table("sittings", schema, self._merge_sittings, key="src")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return select_valid_citations(feed).selectExpr(
            "src", "seen_at AS started_at", "seen_at AS ended_at", "array(dst) AS refs"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.sittings.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.sittings.read()

    def _merge_sittings(self, sessions: DataFrame) -> DataFrame:
        aggregates = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("refs")))).alias(
                "refs"
            ),
        ]
        # Sessions that start in the same gap-sized tumbling window always merge. Pre-aggregating them limits
        # the window functions below to one row per time bucket, however many events a paper has.
        buckets = sessions.groupBy("src", F.window("started_at", self.gap)).agg(
            *aggregates
        )
        src_window = Window.partitionBy("src").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            src_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_start_flags = buckets.withColumn(
            "opens", F.col("started_at") > previous_end + F.expr(f"INTERVAL {self.gap}")
        )
        with_session_ids = with_start_flags.withColumn(
            "sitting", F.count_if("opens").over(src_window)
        )
        return (
            with_session_ids.groupBy("src", "sitting").agg(*aggregates).drop("sitting")
        )

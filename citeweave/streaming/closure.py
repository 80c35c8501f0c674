"""Incremental computation of edge closure over a citation stream."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators.closure import closure_rate
from citeweave.operators.graph import CitationGraph
from citeweave.operators.neighbourhood import read_edges_for_papers, expand_with_citers
from citeweave.operators.skew import salted_lookup_join
from citeweave.operators.triplets import triplets
from citeweave.sources.scratch import materialize, temporary_tables
from citeweave.streaming.citations import select_valid_citations
from citeweave.streaming.job import StreamingJob

_OLD_TIMESTAMP_COLUMNS = ("old_first_seen", "old_closed_at")


class ClosureJob(StreamingJob):
    """Tracks when each citation was first seen and when it became closed.

    An edge's timestamp is its minimum ``seen_at``. A witness closes it at the latest of the triplet's three
    timestamps, and the earliest witness is used. New rows can only move these timestamps earlier, so a batch only
    recomputes the papers whose edges it changes and the papers that cite them. Edges are bucketed by ``src`` and,
    separately, by ``dst``, so a batch reads only those papers' buckets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        edge_schema = (
            "src BIGINT, dst BIGINT, first_seen TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ"
        )
        self.edges = self.table(
            "edges", edge_schema, _merge_earliest_timestamps, key="src"
        )
        self.citers = self.table(
            "citers",
            "src BIGINT, dst BIGINT",
            lambda edges: edges.distinct(),
            key="dst",
        )
        self.days = self.table(
            "days",
            "seen_day DATE, new_edges BIGINT, newly_closed BIGINT",
            _sum_daily_counts,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return select_valid_citations(feed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Collect the batch's dates as an observed metric while its edges are written, avoiding an extra pass.
        observation = Observation()
        observed_batch = batch.observe(
            observation, F.expr("collect_set(unix_date(date(seen_at))) AS days")
        )
        with temporary_tables():
            existing_edges, affected_papers = self._neighbourhood(batch, batch_id)
            edges = materialize(_merge_edge_timestamps(observed_batch, existing_edges))
            changes = self._store_changes(edges, affected_papers, batch_id)
            self.citers.upsert(
                changes.filter("old_first_seen IS NULL").select("src", "dst"),
                batch_id,
                merged=True,
            )
            # Spark drops the observation when it optimizes away an empty stage.
            days = [] if edges.isEmpty() else observation.get["days"]
            # Add zero deltas so that days with no new edges still get a row.
            self.days.upsert(
                _compute_daily_deltas(changes).union(
                    _build_zero_daily_deltas(self.spark, days)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the closed edges as ``(src, dst, first_seen, closed_at)``."""
        return self.edges.read().filter("closed_at IS NOT NULL")

    def daily_rate(self) -> DataFrame:
        """Return cumulative ``(seen_day, closed_edges, total_edges, closure_rate)`` as of each day."""
        # An unpartitioned window is safe here because there is only one row per day.
        cumulative_window = Window.orderBy("seen_day")
        totals = self.days.read().select(
            "seen_day",
            F.sum("newly_closed").over(cumulative_window).alias("closed_edges"),
            F.sum("new_edges").over(cumulative_window).alias("total_edges"),
        )
        return totals.withColumn("closure_rate", closure_rate())

    def _neighbourhood(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the existing edges a batch needs and the papers whose closure may change (None means all)."""
        if self.edges.last_batch(before=batch_id) is None:
            return self.edges.unmerged(before=batch_id), None
        endpoints = batch.selectExpr("stack(2, src, true, dst, false) AS (id, cites)")
        papers = materialize(endpoints.groupBy("id").agg(F.max("cites").alias("cites")))
        affected_papers = expand_with_citers(
            self.citers, papers.filter("cites").select("id"), batch_id
        )
        neighbours = (
            read_edges_for_papers(self.edges, affected_papers, batch_id)
            .select("dst")
            .union(papers.select("id"))
        )
        return (
            read_edges_for_papers(
                self.edges,
                materialize(affected_papers.union(neighbours).distinct()),
                batch_id,
            ),
            affected_papers,
        )

    def _store_changes(
        self, edges: DataFrame, affected_papers: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Compute a batch's changes, upsert them into the edge table and return them as read back from storage."""
        if affected_papers is None:
            # Every edge in the first batch is new, so the table itself serves as the change set.
            self.edges.upsert(
                _compute_edge_changes(_with_null_old_timestamps(edges), None).drop(
                    *_OLD_TIMESTAMP_COLUMNS
                ),
                batch_id,
                merged=True,
            )
            return _with_null_old_timestamps(self.edges.unmerged(before=batch_id + 1))
        changes = materialize(_compute_edge_changes(edges, affected_papers))
        self.edges.upsert(changes.drop(*_OLD_TIMESTAMP_COLUMNS), batch_id, merged=True)
        return changes


def _merge_earliest_timestamps(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(
        *(F.min(name).alias(name) for name in ("first_seen", "closed_at"))
    )


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("seen_day").agg(
        *(F.sum(name).alias(name) for name in ("new_edges", "newly_closed"))
    )


def _merge_edge_timestamps(batch: DataFrame, existing_edges: DataFrame) -> DataFrame:
    """Merge a batch with ``existing_edges`` into ``(src, dst, first_seen, old_first_seen, old_closed_at)``."""
    batch_edges = batch.selectExpr(
        "src",
        "dst",
        "seen_at AS first_seen",
        "CAST(NULL AS TIMESTAMP_NTZ) AS closed_at",
    )
    all_edges = batch_edges.withColumn("is_known", F.lit(False)).union(
        existing_edges.select(*batch_edges.columns, F.lit(True))
    )
    return all_edges.groupBy("src", "dst").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("min(IF(is_known, first_seen, NULL)) AS old_first_seen"),
        F.expr("min(closed_at) AS old_closed_at"),
    )


def _with_null_old_timestamps(edges: DataFrame) -> DataFrame:
    """Set the old timestamp columns to null. As literals, they are neither read nor shuffled."""
    return edges.withColumns(
        dict.fromkeys(_OLD_TIMESTAMP_COLUMNS, F.lit(None).cast("timestamp_ntz"))
    )


def _compute_edge_changes(
    edges: DataFrame, affected_papers: DataFrame | None
) -> DataFrame:
    """Return the edges whose timestamps change in a batch, with both the new and the old values."""
    # Spark infers this filter for the hop lookups. Adding it lets the join of new edges reuse their scan and shuffle.
    edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    updated_edges = edges.join(
        _find_earliest_two_hop_paths(edges, affected_papers), ["src", "dst"], "left"
    ).selectExpr(
        "src",
        "dst",
        "first_seen",
        "IF(route_at IS NULL, old_closed_at, greatest(first_seen, route_at)) AS closed_at",
        "old_first_seen",
        "old_closed_at",
    )
    return updated_edges.filter(
        "NOT (first_seen <=> old_first_seen AND closed_at <=> old_closed_at)"
    )


def _find_earliest_two_hop_paths(
    edges: DataFrame, sources: DataFrame | None
) -> DataFrame:
    """Return ``(src, dst, route_at)``: the earliest time a two-hop path connected each edge's endpoints."""
    graph = CitationGraph(edges, distinct=True)
    # Rename the path columns to match the edges, not the reverse, because Spark reuses only identical shuffles.
    edge_timestamps = edges.select("src", "dst", "first_seen")
    paths = triplets(graph, sources).selectExpr("a AS src", "b AS dst", "c")
    paths = salted_lookup_join(
        paths, edge_timestamps, ["src", "dst"], hot=graph.hot["src"], hot_in_all=True
    )
    paths = paths.selectExpr(
        "src AS a", "dst AS src", "c AS dst", "first_seen AS first_hop"
    )
    paths = salted_lookup_join(
        paths, edge_timestamps, ["src", "dst"], hot=graph.hot["dst"], hot_in_all=True
    )
    paths = paths.selectExpr(
        "a AS src", "dst", "greatest(first_hop, first_seen) AS complete_at"
    )
    return paths.groupBy("src", "dst").agg(F.min("complete_at").alias("route_at"))


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Emit +1 for each changed edge on its new first-seen and closed dates, and -1 on its old ones."""
    deltas = changes.selectExpr(
        "stack(4, first_seen, 1, 0, old_first_seen, -1, 0, closed_at, 0, 1, old_closed_at, 0, -1)"
        " AS (moment, new_edges, newly_closed)"
    )
    return deltas.filter("moment IS NOT NULL").selectExpr(
        "date(moment) AS seen_day", "new_edges", "newly_closed"
    )


def _build_zero_daily_deltas(spark: SparkSession, days: list[int]) -> DataFrame:
    """Build a zero-delta row for each of ``days``, given as days since the Unix epoch."""
    epoch_days = spark.sql(
        f"SELECT explode(CAST(array({', '.join(map(str, days))}) AS ARRAY<INT>)) AS day"
    )
    return epoch_days.selectExpr(
        "date_from_unix_date(day) AS seen_day", "0 AS new_edges", "0 AS newly_closed"
    )

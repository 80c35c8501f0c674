"""The streaming jobs run over tables until they have caught up, each in a new folder of the checkpoint area."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.queries.inputs import (
    JSON_RECORD_CTES,
    VERSION_CTES,
    catalog,
    get_store_path,
)
from citeweave.sources import tables
from citeweave.sources.scratch import new_scratch_path
from citeweave.streaming.citations import (
    DistinctEdgesJob,
    MostCitedJob,
    ReferenceListsJob,
)
from citeweave.streaming.closure import ClosureJob
from citeweave.streaming.feeds import read_feed
from citeweave.streaming.keyed_table import JsonLoadJob, UpsertJob

_TIMED_CTES = """
timed AS (SELECT src, dst, seen_at FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL),
edges AS (SELECT src, dst, min(seen_at) AS first_seen FROM timed GROUP BY src, dst),
closed AS (
    SELECT e.*, min(greatest(e.first_seen, x.first_seen, y.first_seen)) AS closed_at
    FROM edges e JOIN edges x ON x.src = e.src JOIN edges y ON y.src = x.dst AND y.dst = e.dst GROUP BY ALL)
"""


def _read_feed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, tables.table_path(data_dir, name), tables.SCHEMAS[name])


def stream_load_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table from a stream of JSON lines."""
    return JsonLoadJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_feed_table(spark, data_dir, "dump_json_lines")
    )


STREAM_LOAD_JSON_SQL = f"""
WITH {JSON_RECORD_CTES}
SELECT id AS row_key, line_no, coalesce(array_to_string(refs, ','), '') AS refs_csv,
    (SELECT count(*) FROM records WHERE id = kept.id) AS record_count
FROM last_records kept
"""


def stream_upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of puts into a copy of the keyed table and return the result."""
    job = UpsertJob(
        spark, new_scratch_path(spark, "stream"), initial=get_store_path(data_dir)
    )
    return job.catch_up(_read_feed_table(spark, data_dir, "paper_puts"))


STREAM_UPSERT_STORE_SQL = (
    f"WITH {VERSION_CTES} SELECT row_key, refs_csv, written_at, put_id FROM winners"
)


def stream_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's citations, recording when each was first and last seen, and how many times."""
    return DistinctEdgesJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_feed_table(spark, data_dir, "citations")
    )


STREAM_DISTINCT_EDGES_SQL = """
SELECT src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT citation_id) AS sighting_count
FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""


def stream_closed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's closed citations with the event time at which each became closed."""
    return ClosureJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_feed_table(spark, data_dir, "citations")
    )


STREAM_CLOSED_EDGES_SQL = (
    f"WITH {_TIMED_CTES} SELECT src, dst, first_seen, closed_at FROM closed"
)


def stream_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's cumulative closure rate as of each day."""
    job = ClosureJob(spark, new_scratch_path(spark, "stream"))
    job.start(_read_feed_table(spark, data_dir, "citations")).awaitTermination()
    return job.daily_rate()


STREAM_CLOSURE_RATE_SQL = f"""
WITH {_TIMED_CTES},
days AS (
    SELECT seen_day, (SELECT count(*) FROM closed WHERE closed_at::DATE <= seen_day) AS closed_edges,
        (SELECT count(*) FROM edges WHERE first_seen::DATE <= seen_day) AS total_edges
    FROM (SELECT DISTINCT seen_at::DATE AS seen_day FROM timed))
SELECT *, closed_edges / total_edges AS closure_rate FROM days
"""


def stream_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten papers by distinct citers in each seven-day sliding window, with their titles."""
    top_papers = MostCitedJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_feed_table(spark, data_dir, "citations")
    )
    with_titles = top_papers.join(catalog(spark, data_dir), "paper_id", "left")
    return with_titles.select(
        "window_start", "place", "paper_id", "title", "citer_count"
    )


STREAM_MOST_CITED_SQL = f"""
WITH {_TIMED_CTES},
counts AS (
    SELECT window_start, dst AS paper_id, count(DISTINCT src) AS citer_count
    FROM (SELECT *, seen_at::DATE - unnest(range(7))::INT AS window_start FROM timed WHERE src <> dst) GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY citer_count DESC, paper_id)::INT AS place,
    paper_id, title, citer_count
FROM counts LEFT JOIN papers USING (paper_id) QUALIFY place <= 10
"""


def stream_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed by citing paper and return one reference list per session window."""
    return ReferenceListsJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_feed_table(spark, data_dir, "citations")
    )


STREAM_REFERENCE_LISTS_SQL = f"""
WITH {_TIMED_CTES},
gaps AS (SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY src ORDER BY seen_at) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY src ORDER BY seen_at) AS sitting FROM gaps)
SELECT src, min(seen_at) AS started_at, max(seen_at) AS ended_at, list(DISTINCT dst ORDER BY dst) AS refs
FROM numbered GROUP BY src, sitting
"""

"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, ordering, failures and replays."""

import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from citeweave import session
from citeweave.plans import closure_reports, loads
from citeweave.queries import streams
from citeweave.queries.inputs import get_store_path
from citeweave.sources import keyed_table, tables
from citeweave.sources.merged_table import MergeOnReadTable
from citeweave.streaming.citations import (
    DistinctEdgesJob,
    MostCitedJob,
    ReferenceListsJob,
)
from citeweave.streaming.closure import ClosureJob
from citeweave.streaming.feeds import read_feed, read_text_feed
from citeweave.streaming.keyed_table import JsonFilesJob, JsonLoadJob, UpsertJob
from tests import awkward_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    recorded_stages,
    rows,
)


class FileFeed:
    """A streaming file source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.schema = tables.SCHEMAS[table]
        folder.mkdir()

    def deliver(self, records):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(records, self.schema),
            self.folder / f"{file_index}.parquet",
        )

    def stream(self):
        return read_feed(self.spark, str(self.folder), self.schema, files_per_batch=1)


def run_with_failure_and_replay(spark, tmp_path, table, job_class, **options):
    """Stream randomly ordered rows from three files. The second micro-batch fails after writing and is replayed."""
    records = awkward_tables.build_tables()[table]
    random.Random(0).shuffle(records)
    feed = FileFeed(spark, tmp_path / "feed", table)
    job_dir = str(tmp_path / "job")

    class FailingJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated crash")

    feed.deliver(records[10::2])
    feed.deliver(records[11::2])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        FailingJob(spark, job_dir, **options).catch_up(feed.stream())
    feed.deliver(records[:10])
    job = job_class(spark, job_dir, **options)
    job.catch_up(feed.stream())
    return job


def test_json_load(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(spark, tmp_path, "dump_json_lines", JsonLoadJob)
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_LOAD_JSON_SQL)
    loaded_count = job.result().agg(F.sum("record_count")).first()[0]
    assert loaded_count + job.rejected.read().count() == len(
        awkward_tables.build_tables()["dump_json_lines"]
    )


def test_plain_json_files_load_in_arrival_order(spark, tmp_path):
    # All records, including the truncated one, are synthetic.
    input_dir = tmp_path / "arrivals"
    job = JsonFilesJob(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    (input_dir / "b.json").write_text(
        '{"id":"x","references":[1]}\n{"id":"y"}\n{"id":"x","references":[2]}\n{cut'
    )
    loaded_df = job.catch_up(read_text_feed(spark, str(input_dir)))
    assert_rows_equal(loaded_df, [("x", 2, "2", 2), ("y", 1, "", 1)])
    (input_dir / "a.json").write_text('{"id":"x","references":[3]}')
    loaded_df = job.catch_up(read_text_feed(spark, str(input_dir)))
    assert_rows_equal(loaded_df.drop("line_no"), [("x", "3", 3), ("y", "", 1)])
    assert_rows_equal(job.rejected.read(), [(3, "bad_json", "{cut")])


def test_batch_jobs_read_table_written_by_streaming_job(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    job = JsonFilesJob(spark, str(tmp_path / "a job"))
    input_dir.mkdir()
    # The records are synthetic.
    for file_index, reference_lists in enumerate(
        [{"a": [2], 2: [3]}, {"a": [2, 3, 3]}]
    ):
        lines = (
            json.dumps({"id": paper_id, "references": refs})
            for paper_id, refs in reference_lists.items()
        )
        (input_dir / f"{file_index}.json").write_text("\n".join(lines))
        job.catch_up(read_text_feed(spark, str(input_dir)))
    loads.load_dump(spark, str(input_dir), "json", str(tmp_path / "loaded"))
    for table_path in (job.papers.path, str(tmp_path / "loaded")):
        assert (
            closure_reports.closure_from_table(spark, table_path).first().summary_line
            == "Count: 1, Total: 4"
        )
        assert_rows_equal(
            closure_reports.closure_via_pair_files(
                spark, table_path, str(tmp_path / "pairs")
            ),
            [(1, 1, 1, 4)],
        )
    with pytest.raises(FileExistsError, match="streaming job"):
        loads.load_dump(spark, str(input_dir), "json", job.papers.path)


def test_upserts(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(
        spark, tmp_path, "paper_puts", UpsertJob, initial=get_store_path(awkward_dir)
    )
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_UPSERT_STORE_SQL)
    assert rows(keyed_table.read_rows(spark, job.papers.path)) == rows(job.result())


def test_distinct_edges(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(spark, tmp_path, "citations", DistinctEdgesJob)
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_DISTINCT_EDGES_SQL)


def test_most_cited(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(spark, tmp_path, "citations", MostCitedJob)
    assert_matches_sql(
        job.result(),
        awkward_dir,
        f"SELECT * EXCLUDE (title) FROM ({streams.STREAM_MOST_CITED_SQL})",
    )


def test_most_cited_keeps_one_state_row_per_citation(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "citations")
    job = MostCitedJob(spark, str(tmp_path / "job"))
    feed.deliver([(1, 7, 3, datetime(2024, 1, 10)), (2, 7, 3, datetime(2024, 1, 12))])
    feed.deliver([(3, 7, 3, datetime(2024, 1, 9)), (1, 7, 3, datetime(2024, 1, 10))])
    query = job.start(feed.stream())
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1, 1]
    assert_rows_equal(
        job.result(), [(date(2024, 1, day), 1, 3, 1) for day in range(3, 13)]
    )


def test_reference_lists(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(spark, tmp_path, "citations", ReferenceListsJob)
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_REFERENCE_LISTS_SQL)


def test_closure(spark, tmp_path, awkward_dir):
    job = run_with_failure_and_replay(spark, tmp_path, "citations", ClosureJob)
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_CLOSED_EDGES_SQL)
    assert_matches_sql(job.daily_rate(), awkward_dir, streams.STREAM_CLOSURE_RATE_SQL)


def test_closure_keeps_duplicate_only_days_and_ignores_incomplete_rows(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "citations")
    job = ClosureJob(spark, str(tmp_path / "job"))
    day1, day2, day3, day4 = (datetime(1969, 12, day, 23, 59) for day in (1, 2, 3, 4))
    incomplete_rows = [(1, None, 2, day4), (2, 1, None, day4), (3, 1, 4, None)]
    feed.deliver(incomplete_rows)
    assert job.catch_up(feed.stream()).isEmpty() and job.daily_rate().isEmpty()

    complete_rows = [
        (4, 1, 2, day1),
        (5, 1, 3, day1),
        (6, 1, 2, day2),
        (7, 1, 2, day3),
        (8, 2, 3, day3),
    ]
    feed.deliver([*incomplete_rows, *complete_rows, *complete_rows])
    feed.deliver([])
    assert_rows_equal(job.catch_up(feed.stream()), [(1, 3, day1, day3)])
    assert_rows_equal(
        job.daily_rate(),
        [
            (day1.date(), 0, 2, 0.0),
            (day2.date(), 0, 2, 0.0),
            (day3.date(), 1, 3, 1 / 3),
        ],
    )


def count_batch_scans(job, edges, batch_id):
    """Process a micro-batch with the closure job and return how many times it was scanned."""
    rows_read = job.spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    records = [(*edge, datetime(2024, 1, 1)) for edge in edges]
    batch_df = make_df(
        job.spark, records, "src BIGINT, dst BIGINT, seen_at TIMESTAMP_NTZ"
    )
    job.process(batch_df.rdd.map(count_row).toDF(batch_df.schema), batch_id)
    return rows_read.value / len(edges)


def test_closure_scans_first_batch_once(spark, tmp_path):
    job = ClosureJob(spark, str(tmp_path))
    assert count_batch_scans(job, [(1, 2), (1, 3), (2, 3)], 0) == 1
    assert_rows_equal(job.daily_rate(), [(date(2024, 1, 1), 1, 3, 1 / 3)])


def test_closure_scans_later_batch_once_for_papers_and_once_for_edges(spark, tmp_path):
    job = ClosureJob(spark, str(tmp_path))
    count_batch_scans(job, [(1, 2), (1, 3)], 0)
    assert count_batch_scans(job, [(2, 3), (2, 3), (4, 1), (4, 2)], 1) == 2
    assert_rows_equal(job.result().select("src", "dst"), [(1, 3), (4, 2)])


def test_closure_shuffles_new_edges_once_for_all_three_triplet_sides(spark, tmp_path):
    job = ClosureJob(spark, str(tmp_path))
    num_edges = 300
    edges_df = spark.range(num_edges).selectExpr(
        "id DIV 2 AS src", "id DIV 2 + 1 + id % 2 AS dst"
    )
    batch_df = edges_df.union(edges_df).selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS seen_at"
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session.temporary_settings(spark, no_broadcast_conf), recorded_stages(
        spark
    ) as stages:
        job.process(batch_df, 0)
    # Expect two stages: besides the triplet shuffle, another scan shuffles every edge to store it by cited paper.
    assert (
        sum(
            stage.inputRecords() == stage.shuffleWriteRecords() == num_edges
            for stage in stages
        )
        == 2
    )
    assert job.result().count() == num_edges // 2 - 1


def test_late_event_merges_two_sessions(spark, tmp_path):
    start = datetime(2024, 1, 1, 9)
    middle = datetime(2024, 1, 1, 9, 30)
    end = datetime(2024, 1, 1, 10)
    feed = FileFeed(spark, tmp_path / "feed", "citations")
    job = ReferenceListsJob(spark, str(tmp_path / "job"))
    assert job.catch_up(feed.stream()).isEmpty()
    feed.deliver([(1, 7, 3, start), (2, 7, 1, end)])
    assert_rows_equal(
        job.catch_up(feed.stream()), [(7, start, start, [3]), (7, end, end, [1])]
    )
    feed.deliver([(3, 7, 2, middle)])
    assert_rows_equal(job.catch_up(feed.stream()), [(7, start, end, [1, 2, 3])])


def test_merge_on_read_table_compacts_and_is_idempotent_on_replay(spark, tmp_path):
    def sum_ids(df):
        return df.selectExpr("sum(id) AS id")

    table = MergeOnReadTable(
        spark, str(tmp_path), "id BIGINT", sum_ids, compact_every=3
    )
    for batch_id in (0, 1, 1, 2, 3, 3):
        table.upsert(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert_rows_equal(table.unmerged(before=3), [(1,), (10,), (100,)])
    table.upsert(spark.range(10000, 10001), 4)
    assert_rows_equal(table.read(), [(11111,)])
    assert_rows_equal(table.unmerged(before=5), [(1111,), (10000,)])


def test_small_batches_read_and_rewrite_only_affected_buckets(spark, tmp_path):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "key BIGINT, n BIGINT", sum_by_key, key="key"
    )
    table.upsert(spark.range(1000).selectExpr("id AS key", "1L AS n"), 0)
    initial_files = set(table.read().inputFiles())
    key_df = spark.range(7, 8)
    [bucket_file] = table.unmerged(key_df).inputFiles()
    for batch_id in range(1, 19):
        table.upsert(key_df.selectExpr("id AS key", "1L AS n"), batch_id)

    assert_rows_equal(
        table.read(), [(key, 19 if key == 7 else 1) for key in range(1000)]
    )
    current_files = set(table.read().inputFiles())
    assert len(initial_files) == 16 and initial_files - current_files == {bucket_file}
    assert current_files - initial_files == set(table.unmerged(key_df).inputFiles())
    assert len(list(tmp_path.rglob("*.parquet"))) == len(current_files) == 18

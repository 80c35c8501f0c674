"""Tests for streaming exact deduplication."""

import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from citeweave.llm import exact_dedup, queries
from citeweave.llm.exact_dedup import ExactDeduplication
from citeweave.llm.queries import EXACT_DEDUP_SQL
from tests.llm.corpora import documents
from tests.support import assert_rows_equal


def expected_rows(source):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{source}/*.parquet'")
    return connection.sql(EXACT_DEDUP_SQL).fetchall()


def test_deduplicates_across_batches_with_crash_and_hash_collisions(spark, tmp_path):
    rng = random.Random(0)
    source = str(tmp_path / "source")
    job_dir = str(tmp_path / "job")

    def append_documents(ids):
        separators = rng.choices([" ", "  ", "\n", " \t"], k=len(ids))
        texts = [
            f"text{separator}{rng.choice([0, rng.randrange(300)])}"
            for separator in separators
        ]
        documents(spark, zip(ids, texts)).coalesce(1).write.mode("append").parquet(
            source
        )

    class CrashingDeduplication(ExactDeduplication):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was committed")

    append_documents(range(400, 600))
    append_documents(range(200, 400))
    crashing_job = CrashingDeduplication(spark, job_dir, source, key_bytes=1)
    with pytest.raises(StreamingQueryException):
        crashing_job.catch_up(crashing_job.feed(files_per_batch=1))

    append_documents(range(200))
    job = ExactDeduplication(spark, job_dir, source, key_bytes=1)
    query = job.start(job.feed(files_per_batch=1))
    query.awaitTermination()
    assert_rows_equal(job.result(), expected_rows(source))
    assert job.decisions.read().filter("colliding_text IS NOT NULL").count() > 20
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def expected_dedup_results(records):
    """Compute the expected deduplication output, assuming unique document ids."""
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_query_matches_python_reference(spark, small_dir):
    records = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        queries.exact_dedup(spark, small_dir), expected_dedup_results(records)
    )


def test_each_batch_deduplicates_against_state_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_FILES_AT_ONCE", 1)
    source = str(tmp_path / "source")
    batches = [[(5, "a"), (6, "a"), (7, "b")], [(1, "a"), (8, "b"), (9, "c")]]
    job = ExactDeduplication(spark, str(tmp_path / "job"), source)
    for batch_id, records in enumerate(batches):
        # Use a fresh groups table per batch so that earlier batches are visible only through the state store.
        job.groups = job.table(f"groups {batch_id}", job.groups.schema)
        documents(spark, records).coalesce(1).write.mode("append").parquet(source)
        job.start(job.feed()).awaitTermination()
    assert_rows_equal(job.verdicts(0), expected_dedup_results(batches[0]))
    assert_rows_equal(
        job.verdicts(1),
        [
            row
            for row in expected_dedup_results(sum(batches, []))
            if row[0] in dict(batches[1])
        ],
    )


def test_hash_collisions_merge_texts_without_byte_comparison(spark, tmp_path):
    class HashOnlyDeduplication(ExactDeduplication):
        def _collisions(self, hits):
            return super()._collisions(hits.limit(0))

    documents(spark, map(str, range(300))).write.parquet(str(tmp_path / "source"))
    job = HashOnlyDeduplication(
        spark, str(tmp_path / "job"), str(tmp_path / "source"), key_bytes=1
    )
    assert job.catch_up(job.feed()).filter("kept").count() <= 256


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    source = str(tmp_path / "odd source")
    extra_docs = documents(
        spark,
        [
            (50, "a b"),
            (51, " a b"),
            (52, "A b"),
            (53, "a\xa0b"),
            (54, "a\v\fb"),
            (None, "a b"),
        ],
    )
    odd_docs.unionByName(extra_docs, allowMissingColumns=True).write.parquet(source)
    job = ExactDeduplication(spark, str(tmp_path / "job"), source)
    assert_rows_equal(job.catch_up(job.feed()), expected_rows(source))


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "source"))
    job = ExactDeduplication(spark, str(tmp_path / "job"), str(tmp_path / "source"))
    assert job.catch_up(job.feed()).isEmpty()

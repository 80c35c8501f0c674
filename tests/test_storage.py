"""Tests for snapshots, scratch tables, keyed tables, pair files and exports."""

import os
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from citeweave import session
from citeweave.queries import reports, store_writes
from citeweave.sources import (
    exports,
    filesystem,
    keyed_table,
    pair_files,
    scratch,
    snapshots,
)
from tests.support import assert_rows_equal, fetch_rows, make_df, rows


def fetch_stored_reference_lists(data_dir):
    stored_rows = fetch_rows(data_dir, "SELECT row_key, refs_csv FROM paper_store")
    return {
        key: {ref for ref in refs_csv.split(",") if ref}
        for key, refs_csv in stored_rows
    }


def test_interrupted_write_preserves_previous_snapshot(spark, tmp_path):
    table_path = str(tmp_path)

    def fail_before_commit(snapshot_dir):
        spark.range(5).write.parquet(snapshot_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        snapshots.publish_snapshot(spark, table_path, fail_before_commit)
    with pytest.raises(FileNotFoundError):
        snapshots.read_table(spark, table_path)
    snapshots.write_table(spark.range(2), table_path)
    with pytest.raises(InterruptedError):
        snapshots.publish_snapshot(spark, table_path, fail_before_commit)
    snapshots.write_table(
        snapshots.read_table(spark, table_path).selectExpr("id + 10 AS id"), table_path
    )
    assert_rows_equal(snapshots.read_table(spark, table_path), [(10,), (11,)])


def test_latest_snapshot_lookup_avoids_per_snapshot_py4j_calls(spark, tmp_path):
    table_path = tmp_path / "papers 100% ü"
    for version in range(1, 501):
        (table_path / f"snapshot-{version:08d}").mkdir(parents=True)
    (table_path / "snapshot-00000499" / "_COMMITTED").touch()
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_spy:
        assert snapshots.latest(spark, str(table_path)) == str(
            table_path / "snapshot-00000499"
        )
    method_calls = [
        call for call in send_spy.call_args_list if call.args[0].startswith("c\n")
    ]
    assert 0 < len(method_calls) < 50
    assert filesystem.list_names(spark, str(tmp_path), "papers*") == [table_path.name]
    assert filesystem.list_names(spark, str(table_path), "other*") == []


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables():
        temp_file = (
            scratch.materialize(outer_df).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(temp_file)
    assert not os.path.exists(temp_file)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="app"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_initial_load_does_not_overwrite_and_commas_can_be_rejected(spark, tmp_path):
    papers_df = make_df(spark, [("a", ["b,c"])], "id STRING, refs ARRAY<STRING>")
    keyed_table.write_papers(papers_df, str(tmp_path))
    assert_rows_equal(
        keyed_table.scan_papers(spark, str(tmp_path)), [("a", ["b", "c"])]
    )
    with pytest.raises(FileExistsError):
        keyed_table.write_papers(papers_df, str(tmp_path))
    with pytest.raises(PySparkException, match="comma"):
        keyed_table.pack_refs(papers_df, reject_commas=True).collect()


def test_pair_files_preserve_whitespace_quotes_and_duplicates(spark, tmp_path):
    pairs = [(" a ", '"b"'), ("x,y", "é"), ("", "z"), ("1", "2"), ("1", "2")]
    pair_files.write_pairs(
        make_df(spark, pairs, "src STRING, dst STRING"), str(tmp_path)
    )
    lines = [
        line
        for file in tmp_path.glob("*/part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(map(",".join, pairs))
    assert_rows_equal(pair_files.read_pairs(spark, str(tmp_path)), pairs)


def read_rows_per_file(table_path):
    return [
        list(zip(*pq.read_table(file).to_pydict().values()))
        for file in sorted(Path(table_path).glob("*/part-*"))
    ]


def test_keyed_table_files_are_range_partitioned_by_key(spark, tmp_path):
    papers_df = spark.range(2000).selectExpr(
        "md5(string(id % 1500)) AS id", "array(id) AS refs", "id AS position"
    )
    with session.temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keyed_table.replace_papers(papers_df, str(tmp_path), order_by="position")
    rows_per_file = read_rows_per_file(tmp_path)
    assert len(rows_per_file) == 8 and sum(rows_per_file, []) == sorted(
        sum(rows_per_file, [])
    )


def test_unknown_directory_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    spark.range(1).selectExpr("'a' AS row_key", "'b' AS refs_csv").write.parquet(
        str(tmp_path / "nested" / "rows")
    )
    with pytest.raises(FileNotFoundError, match="neither snapshots nor Parquet"):
        keyed_table.read_rows(spark, str(tmp_path))


def test_range_export_splits_hot_key_across_globally_sorted_files(spark, tmp_path):
    edges_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 50, id % 101) AS cited", "id AS citing"
    )
    exported_df = exports.export_range_sorted(
        edges_df, ["cited", "citing"], str(tmp_path), files=6
    )
    rows_per_file = read_rows_per_file(tmp_path)
    assert sum(rows_per_file, []) == sorted(rows(edges_df))
    assert len(rows_per_file) == 6 and max(map(len, rows_per_file)) < 1000
    ordered_rows = [
        (*edge, file_no)
        for file_no, file_rows in enumerate(rows_per_file)
        for edge in file_rows
    ]
    assert_rows_equal(
        exported_df,
        [
            (cited, citing, n, file_no)
            for n, (cited, citing, file_no) in enumerate(ordered_rows, 1)
        ],
    )


def test_clustered_export_keeps_each_key_contiguous_and_sorted(spark, tmp_path):
    pairs_df = spark.range(500).selectExpr(
        "string(id % 17) AS src", "string(id) AS dst"
    )
    exported_df = exports.export_clustered(
        pairs_df, "src", "dst", str(tmp_path), files=3
    )
    groups = [
        list(group)
        for file_rows in read_rows_per_file(tmp_path)
        for _, group in groupby(file_rows, key=lambda pair: pair[0])
    ]
    assert len(groups) == 17 and all(group == sorted(group) for group in groups)
    assert_rows_equal(
        exported_df.drop("file_no"),
        [
            (*pair, position)
            for group in groups
            for position, pair in enumerate(group, 1)
        ],
    )


def test_export_queries_return_all_rows(spark, awkward_dir, tiny_limits):
    edges = fetch_rows(
        awkward_dir,
        "SELECT DISTINCT dst, src FROM citations WHERE src + dst IS NOT NULL ORDER BY ALL",
    )
    exported_df = reports.export_range_sorted(spark, awkward_dir)
    assert_rows_equal(
        exported_df.drop("file_no"), [(*edge, n) for n, edge in enumerate(edges, 1)]
    )

    def explode_with_position(adjacency):
        return [
            (src, dst, position)
            for src, refs in adjacency.items()
            for position, dst in enumerate(sorted(refs), 1)
        ]

    reference_lists = fetch_stored_reference_lists(awkward_dir)
    two_hop_sets = {
        a: {c for b in refs for c in reference_lists.get(b, ())}
        for a, refs in reference_lists.items()
    }
    assert_rows_equal(
        reports.export_clustered(spark, awkward_dir).drop("file_no"),
        explode_with_position(reference_lists),
    )
    assert_rows_equal(
        reports.export_clustered_pairs(spark, awkward_dir).drop("file_no"),
        explode_with_position(two_hop_sets),
    )


def test_trial_sample_is_deterministic_ten_percent_plus_cited_rows(spark, medium_dir):
    reference_lists = fetch_stored_reference_lists(medium_dir)
    sample = rows(store_writes.sample_trial_store(spark, medium_dir))
    sampled_keys = {key for key, _, is_sampled in sample if is_sampled}
    assert abs(len(sampled_keys) - len(reference_lists) / 10) <= 0.5
    assert sorted(key for key, _, _ in sample) == sorted(
        sampled_keys.union(*map(reference_lists.get, sampled_keys))
        & reference_lists.keys()
    )
    assert {row[:2] for row in sample} <= set(
        fetch_rows(medium_dir, "SELECT row_key, refs_csv FROM paper_store")
    )
    assert rows(store_writes.sample_trial_store(spark, medium_dir)) == sample

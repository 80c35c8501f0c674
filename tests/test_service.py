"""Tests that batched reads and writes access only the relevant files of the keyed table. All papers are synthetic."""

import random
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from citeweave import cli, session
from citeweave.operators.graph import AdjacencyListGraph
from citeweave.operators.neighbourhood import read_edges_for_papers
from citeweave.operators.triplets import triplets
from citeweave.plans import closure_reports, loads, ordered_table, service
from citeweave.sources import buckets, keyed_table, snapshots, tables
from citeweave.sources.merged_table import MergeOnReadTable
from tests.support import assert_rows_equal, make_df, get_physical_plan

REFERENCE_LISTS = {f"{n:04d}": f"{n + 10:04d}" for n in range(1000, 4200, 10)}


@pytest.fixture
def table(spark, tmp_path):
    """Return the path of a keyed table with 16 files of 20 keys each: 1000 to 1190, 1200 to 1390, and so on."""
    path = str(tmp_path / "the table")
    keyed_table.write_rows(
        make_df(spark, REFERENCE_LISTS.items(), "row_key STRING, refs_csv STRING"),
        path,
        files=16,
    )
    return path


def make_puts_df(spark, refs_by_key, day=1):
    records = [
        (put_id, key, refs, datetime(2024, 1, day))
        for put_id, (key, refs) in enumerate(refs_by_key.items())
    ]
    return make_df(spark, records, tables.SCHEMAS["paper_puts"])


def get_table_files(spark, table_path):
    files = keyed_table.load_key_range_index(spark, table_path).files
    assert all(
        prev_file.last_key < next_file.first_key
        for prev_file, next_file in pairwise(files)
    )
    return files


def test_puts_and_gets_access_only_files_covering_their_keys(spark, table):
    before = get_table_files(spark, table)
    keys = ["0", "1000", "1005", "1195", "2000", "2010", "2015", "2190", "4190", "é"]
    merged_df = loads.apply_puts(
        spark,
        table,
        make_puts_df(spark, dict.fromkeys([*keys, "", None], ["1010", "1020"])),
    )
    after = get_table_files(spark, table)
    assert [i for i in range(16) if before[i] != after[i]] == [0, 5, 15] and len(
        after
    ) == 16
    assert_rows_equal(
        merged_df.groupBy("outcome").count(),
        [("inserted", 5), ("updated", 5), ("kept", 315)],
    )

    expected = (REFERENCE_LISTS | dict.fromkeys(keys, "1010,1020")).items()
    assert_rows_equal(
        snapshots.read_table(spark, table).select("row_key", "refs_csv"), expected
    )
    assert (
        closure_reports.closure_from_table(spark, table).first().summary_line
        == "Count: 10, Total: 335"
    )

    lookup_keys = [
        "1005",
        "1005",
        "1010",
        "1011",
        "3000",
        "3190",
        "3195",
        "",
        "ü",
        None,
    ]
    lookup_df = ordered_table.lookup_papers(
        spark, table, make_df(spark, zip(lookup_keys), "id STRING")
    )
    assert_rows_equal(
        lookup_df.select("id", "is_stored"),
        [(key, key in dict(expected)) for key in lookup_keys],
    )
    assert len(lookup_df.inputFiles()) == 2


def test_range_scans_prune_files_outside_requested_pages(spark, table):
    def get_scanned_files(*start_keys, limit=20):
        rows_df = keyed_table.read_candidate_rows_for_pages(
            spark, table, make_df(spark, zip(start_keys), "start STRING"), limit
        )
        return sorted({(int(row.row_key) - 1000) // 200 for row in rows_df.collect()})

    assert get_scanned_files(None) == [0]
    assert get_scanned_files("1195", "3190") == [1, 10, 11]
    assert get_scanned_files("1190", "1195", limit=21) == [0, 1, 2]
    assert get_scanned_files("5") == get_scanned_files() == []


def test_loaded_table_is_range_partitioned_for_file_pruning(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(
        "\n\n".join(f"#index{key}\n#%{cited}" for key, cited in REFERENCE_LISTS.items())
    )
    loaded_path = str(tmp_path / "loaded")
    with session.temporary_settings(spark, {session.FILE_ROWS_KEY: "40"}):
        loads.load_dump(spark, str(tmp_path / "dump.txt"), "tagged", loaded_path)
    assert [file.rows for file in get_table_files(spark, loaded_path)] == [40] * 8
    assert (
        len(ordered_table.get_papers(spark, loaded_path, ["1000", "1390"]).inputFiles())
        == 1
    )


def test_oversized_file_is_split(spark, table):
    with session.temporary_settings(spark, {session.FILE_ROWS_KEY: "100"}):
        loads.apply_puts(
            spark,
            table,
            make_puts_df(spark, {"1000": [], **{f"2000.{n}": [] for n in range(400)}}),
        )
    row_counts = [file.rows for file in get_table_files(spark, table)]
    assert (
        row_counts[:5] == [20] * 5 and sum(row_counts) == 720 and max(row_counts) <= 100
    )


def test_interrupted_write_or_empty_batch_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    before = get_table_files(spark, table)
    puts_df = make_puts_df(spark, {"1000": ["x"]})
    assert loads.apply_puts(spark, table, puts_df.limit(0)).filter(
        "outcome = 'kept'"
    ).count() == len(REFERENCE_LISTS)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(snapshots, "write_listing", raise_interrupted)
        loads.apply_puts(spark, table, puts_df)
    assert get_table_files(spark, table) == before
    loads.apply_puts(spark, table, puts_df)
    assert_rows_equal(
        keyed_table.read_rows(spark, table).select("row_key", "refs_csv"),
        (REFERENCE_LISTS | {"1000": "x"}).items(),
    )


def test_responses_match_in_memory_model_after_late_and_replayed_batches(
    spark, table, tmp_path
):
    rng = random.Random(0)
    stored = {key: (key, refs_csv, None) for key, refs_csv in REFERENCE_LISTS.items()}
    keys = [None, "", "Ａ", "\U0001d4b6", *map(str, range(900, 4300, 5))]
    requests = [
        (n, rng.choice(["get", "scan", "GET", None]), key)
        for n, key in enumerate(keys[:4] * 4 + keys[::9])
    ]
    requests_df = make_df(spark, requests, tables.SCHEMAS["key_requests"])
    batches = {
        day: keys[:4] + rng.sample(keys, size) for day, size in [(2, 300), (1, 6)]
    }
    for day in (2, 1, 2):
        for key in filter(None, batches[day]):
            if day == 2 or key not in batches[2]:
                stored[key] = key, str(day), datetime(2024, 1, day)
        expected = [
            (request_id, 1, *stored.get(key, [None] * 3))
            for request_id, kind, key in requests
            if kind == "get"
        ]
        for request_id, kind, start_key in requests:
            page = [
                stored[key]
                for key in sorted(stored)
                if kind == "scan" and key >= (start_key or "")
            ][:50]
            expected += [
                (request_id, position, *row) for position, row in enumerate(page, 1)
            ]
        puts_df = make_puts_df(spark, dict.fromkeys(batches[day], [str(day)]), day)
        assert_rows_equal(
            service.serve(
                spark, table, puts_df, requests_df, str(tmp_path / "answers")
            ),
            expected,
        )


def test_cli_serve_initializes_new_table(spark, table, tmp_path):
    puts_path, requests_path, copy_path, responses_path = (
        str(tmp_path / name) for name in ("puts", "requests", "copy", "answers")
    )
    make_puts_df(spark, {"5": ["1"]}).write.parquet(puts_path)
    make_df(spark, [(7, "scan", "4190")], tables.SCHEMAS["key_requests"]).write.parquet(
        requests_path
    )
    assert (
        cli.main(
            [
                "serve",
                copy_path,
                puts_path,
                requests_path,
                responses_path,
                "--initial",
                table,
            ]
        )
        == 0
    )
    assert_rows_equal(
        snapshots.read_table(spark, responses_path).drop("written_at"),
        [(7, 1, "4190", "4200"), (7, 2, "5", "1")],
    )


def test_closure_join_skips_shuffle_and_sort_of_bucketed_table(spark, table, tmp_path):
    loads.apply_puts(
        spark, table, make_puts_df(spark, {"1000": ["1010", "1020", "1020"]})
    )
    bucketed_path = str(tmp_path / "it's bucketed")
    assert cli.main(["bucket", table, bucketed_path, "--files", "5"]) == 0
    assert (
        closure_reports.closure_from_table(spark, bucketed_path).first().summary_line
        == "Count: 1, Total: 322"
    )
    assert not spark.catalog.listTables(pattern="citeweave*")

    with session.temporary_settings(spark, buckets.BUCKET_ORDERING_CONF):
        plans = [
            get_physical_plan(
                triplets(AdjacencyListGraph(keyed_table.scan_papers(spark, path)))
            )
            for path in (table, bucketed_path)
        ]
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (2, 2),
        (1, 1),
    ]

    loads.apply_puts(spark, bucketed_path, make_puts_df(spark, {"1000": []}, day=2))
    assert (
        closure_reports.closure_from_table(spark, bucketed_path).first().summary_line
        == "Count: 0, Total: 319"
    )


def test_key_range_index_is_not_parsed_per_row(spark, table):
    owner_col = keyed_table.load_key_range_index(spark, table).owner(F.col("row_key"))
    assert "from_json" not in get_physical_plan(
        keyed_table.read_rows(spark, table).select(owner_col.alias("owner"))
    )


def test_small_paper_id_filter_is_pushed_down_to_edge_table_scan(spark, tmp_path):
    edge_table = MergeOnReadTable(
        spark, str(tmp_path), "src BIGINT, dst BIGINT", key="src"
    )
    edge_table.upsert(spark.range(3000).selectExpr("id DIV 2 AS src", "id AS dst"), 0)
    small_df, large_df = (
        read_edges_for_papers(edge_table, spark.range(0, 1500, step))
        for step in (60, 2)
    )
    assert "In(src" in get_physical_plan(small_df) and (
        small_df.count(),
        large_df.count(),
    ) == (50, 1500)

"""End-to-end tests for batch jobs, including reruns and failure recovery. All dump records are synthetic."""

import json
import math
from datetime import datetime
from itertools import groupby

import pytest

from citeweave import cli
from citeweave.plans import (
    closure_reports,
    edge_states,
    editions,
    live_study,
    loads,
    ordered_table,
)
from citeweave.sources import keyed_table, scratch, snapshots, tables
from citeweave.sources.dumps import RejectedInputError
from tests.awkward_tables import uuid_of
from tests.support import assert_rows_equal, make_df, rows

TAGGED_DUMP = "\n\n".join(
    [
        "#*A\n#@Ada,Bo\n#t2003\n#cGraphs\n#index1\n#%2\n#%03\n#%4\n#%5\n#%5\n#!On #%9",
        "#t2002\n#index2\n#%3",
        "#index3",
    ]
)


@pytest.fixture
def tagged_dump(tmp_path):
    (tmp_path / "dump.txt").write_text(TAGGED_DUMP)
    return str(tmp_path / "dump.txt")


@pytest.fixture
def json_dump(tmp_path):
    a, b, c = map(uuid_of, range(3))
    papers = [
        {"id": a, "year": 2003, "references": [b.upper(), c, c]},
        {"id": b, "references": [c]},
        {"id": c},
    ]
    (tmp_path / "dump.json").write_text("\n".join([*map(json.dumps, papers), "{cut"]))
    return str(tmp_path / "dump.json")


def write_reference_lists(spark, path, refs_by_id):
    keyed_table.replace_papers(
        make_df(spark, refs_by_id.items(), "id STRING, refs ARRAY<STRING>"), str(path)
    )
    return str(path)


def make_puts_df(spark, *puts):
    records = [
        (put_id, key, refs, datetime(2024, 1, day)) for put_id, key, refs, day in puts
    ]
    return make_df(spark, records, tables.SCHEMAS["paper_puts"])


def test_id_type_determines_id_equality(spark, tagged_dump, json_dump, tmp_path):
    def get_summary_line(*args, **kwargs):
        return (
            closure_reports.closure_from_dump(spark, *args, **kwargs)
            .first()
            .summary_line
        )

    assert get_summary_line("int", tagged_dump) == "(1,5)"
    assert get_summary_line("string", tagged_dump) == "(0,5)"
    assert get_summary_line("string", json_dump, dump_format="json") == "(0,3)"
    assert get_summary_line("uuid", json_dump, str(tmp_path / "report")) == "(1,3)"
    assert_rows_equal(spark.read.text(str(tmp_path / "report")), [("(1,3)",)])
    assert (
        snapshots.read_table(spark, loads.get_quarantine_path(str(tmp_path / "report")))
        .first()
        .text
        == "{cut"
    )


def test_load_overwrites_table_and_keeps_last_duplicate_in_file_order(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "a.txt").write_text("#indexx\n#%1\n\n#indexy\n#%1")
    (dump_dir / "b.txt").write_text("#indexx\n#%2\n\n" * 50 + "#indexx\n#%3\n\n#indexy")
    table = write_reference_lists(spark, tmp_path / "table", {"old": ["x"]})
    loads.load_dump(spark, str(dump_dir), "tagged", table)
    assert_rows_equal(keyed_table.scan_papers(spark, table), [("x", ["3"]), ("y", [])])


def test_tagged_load_writes_no_intermediate_tables(spark, tagged_dump, tmp_path):
    with scratch.temporary_tables() as working_tables:
        assert (
            loads.load_dump(
                spark, tagged_dump, "tagged", str(tmp_path / "table")
            ).count()
            == 3
        )
        assert not working_tables


def test_failed_strict_load_leaves_table_unchanged(spark, json_dump, tmp_path):
    table = write_reference_lists(spark, tmp_path / "table", {"old": ["x"]})
    with pytest.raises(RejectedInputError):
        loads.load_dump(spark, json_dump, "json", table, strict=True)
    assert_rows_equal(keyed_table.scan_papers(spark, table), [("old", ["x"])])


def test_rerun_overwrites_table_and_report(spark, tagged_dump, json_dump, tmp_path):
    table = str(tmp_path / "table")
    output = tmp_path / "report"
    closure_reports.load_then_closure(spark, tagged_dump, "tagged", table, str(output))
    assert (output / "summary.txt").read_text() == "Count: 0, Total: 6\n"
    report_df = closure_reports.load_then_closure(
        spark, json_dump, "json", table, str(output)
    )
    assert_rows_equal(report_df, [(3, 0, 4, 0.0, "Count: 0, Total: 4")])
    assert (output / "summary.txt").read_text() == "Count: 0, Total: 4\n"


def test_ingest_writes_all_fields(spark, tagged_dump, tmp_path):
    loads.ingest_metadata(spark, tagged_dump, "tagged", str(tmp_path / "typed"))
    expected = [
        ("1", ["2", "03", "4", "5", "5"], "A", "Ada,Bo", 2003, "Graphs", "On #%9"),
        ("2", ["3"], None, None, 2002, None, None),
        ("3", [], None, None, None, None, None),
    ]
    assert_rows_equal(snapshots.read_table(spark, str(tmp_path / "typed")), expected)


def test_study_writes_rates_per_paper_and_per_year(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(TAGGED_DUMP.replace("#%03", "#%3"))
    by_year_df = closure_reports.closure_study(
        spark, str(tmp_path / "dump.txt"), str(tmp_path / "study")
    )
    assert_rows_equal(
        by_year_df,
        [
            (2003, 1, 1, 4, 0.25, 0.25),
            (2002, 1, 0, 1, 0.0, 0.0),
            (None, 1, 0, 0, None, None),
        ],
    )
    by_paper_df = snapshots.read_table(spark, str(tmp_path / "study" / "by_paper"))
    assert_rows_equal(
        by_paper_df,
        [("1", 2003, 1, 4, 0.25), ("2", 2002, 0, 1, 0.0), ("3", None, 0, 0, None)],
    )


def test_pair_files_are_reused_only_if_complete_and_up_to_date(spark, tmp_path):
    table = write_reference_lists(
        spark, tmp_path / "table", {"a": ["b", "b", "c"], "b": ["c", "d"]}
    )
    pairs_dir = tmp_path / "pairs"
    (pairs_dir / "snapshot-00000001").mkdir(parents=True)
    (pairs_dir / "snapshot-00000001" / "part-00000.txt").write_text("left,over\n")
    for _ in range(2):
        assert_rows_equal(
            closure_reports.closure_via_pair_files(spark, table, str(pairs_dir)),
            [(4, 2, 1, 5)],
        )
        assert len(list(pairs_dir.iterdir())) == 2
    write_reference_lists(spark, table, {"a": ["a"]})
    assert_rows_equal(
        closure_reports.closure_via_pair_files(spark, table, str(pairs_dir)),
        [(1, 1, 1, 1)],
    )


def test_candidate_pairs_are_validated_against_table(spark, tmp_path):
    table = write_reference_lists(spark, tmp_path / "table", {"a": ["b", "b", " c"]})
    (tmp_path / "pairs.txt").write_text('a,b\na,b\na, c\na,c\n"a",b\na,b,c\na,\n\nb,a')
    matched_df = closure_reports.check_pair_files(spark, str(tmp_path / "*.txt"), table)
    assert_rows_equal(matched_df, [("a", "b", 2), ("a", " c", 1)])


def test_put_batches_are_idempotent_and_order_independent(spark, tmp_path):
    table = write_reference_lists(spark, tmp_path, {"a": ["x"], "b": ["y"]})
    newer_df = make_puts_df(spark, (5, "a", [], 2), (6, "c", ["z", None], 1))
    older_df = make_puts_df(spark, (4, "a", ["tied"], 2), (7, "a", ["late"], 1))
    merged_df = loads.apply_puts(spark, table, newer_df)
    expected = [("a", "", "updated"), ("b", "y", "kept"), ("c", "z", "inserted")]
    assert_rows_equal(merged_df.select("row_key", "refs_csv", "outcome"), expected)
    for batch_df in (older_df, newer_df):
        assert_rows_equal(
            loads.apply_puts(spark, table, batch_df),
            [(*row[:-1], "kept") for row in rows(merged_df)],
        )


def test_edge_states_recover_from_failure_between_table_writes(spark, tmp_path):
    table = write_reference_lists(
        spark, tmp_path / "table", {"a": ["b", "c", "d"], "b": ["c"], "far": ["far"]}
    )
    states_path = str(tmp_path / "states")
    puts_df = make_puts_df(spark, (1, "b", ["d"], 1))
    edge_states.save_edge_states(spark, table, states_path)
    loads.apply_puts(spark, table, puts_df)
    expected = [
        ("a", "c", "closed", "open"),
        ("a", "d", "open", "closed"),
        ("b", "c", "open", "absent"),
        ("b", "d", "absent", "open"),
    ]
    assert_rows_equal(
        edge_states.update_edge_states(spark, table, puts_df, states_path), expected
    )
    assert edge_states.update_edge_states(spark, table, puts_df, states_path).isEmpty()
    recomputed_df = edge_states.save_edge_states(
        spark, table, str(tmp_path / "recounted")
    )
    assert rows(edge_states.read_edge_states(spark, states_path)) == rows(recomputed_df)
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{states_path}/rows-*"
    )
    assert written_df.filter("version > 1").count() == len(expected)


def test_streaming_upserts_preserve_loaded_years(spark, tagged_dump, tmp_path):
    feed, table, output = (str(tmp_path / name) for name in ("feed", "table", "report"))
    make_puts_df(
        spark, (2, "1", ["2,3", None], 2), (3, "new", ["new"], 1)
    ).write.parquet(feed)
    expected = [(2003, 1, 1, 2, 0.5), (2002, 1, 0, 1, 0.0), (None, 2, 1, 1, 1.0)]
    assert_rows_equal(
        live_study.live_study(spark, tagged_dump, feed, table, output), expected
    )

    make_puts_df(spark, (1, "1", ["late"], 1), (4, "2", None, 1)).write.mode(
        "append"
    ).parquet(feed)
    expected = [(2003, 1, 0, 2, 0.0), (2002, 1, 0, 0, None), expected[-1]]
    assert_rows_equal(
        live_study.live_study(spark, tagged_dump, feed, table, output), expected
    )
    assert (
        closure_reports.closure_from_table(spark, table).first().summary_line
        == "Count: 1, Total: 3"
    )
    loads.apply_puts(
        spark,
        str(tmp_path / "copy"),
        make_puts_df(spark, (4, "2", None, 3)),
        initial=table,
    )
    assert_rows_equal(
        live_study.yearly_report(spark, str(tmp_path / "copy"), output), expected
    )


def test_merge_editions_detects_closure_across_editions(spark, tmp_path):
    (tmp_path / "int.txt").write_text(
        "#index1\n#*A\n#t2003\n#%2\n#%07\n\n#index2\n#*B\n#t2002"
    )
    (tmp_path / "text.txt").write_text(
        "#indexa\n#*a.\n#t2003\n#%c\n#%a\n\n#indexb\n#*b\n#t2002\n#%c"
    )
    (tmp_path / "text2.txt").write_text("#indexa\n#*a.\n#t2003\n#%c")
    merged_df = editions.merge_editions(
        spark, str(tmp_path / "int.txt"), str(tmp_path / "text*"), str(tmp_path / "out")
    )
    expected = [
        ("s:a", "s:b", "int", False),
        ("s:a", "i:07", "int", False),
        ("s:b", "s:c", "string", False),
    ]
    assert_rows_equal(merged_df, [*expected, ("s:a", "s:c", "string", True)])


@pytest.mark.parametrize("size", [3, 500])
def test_ordered_table_has_balanced_files_with_disjoint_key_ranges(
    spark, tmp_path, size
):
    keys = sorted([*map(str, range(size - 2)), "\uff21", "\U0001d4b6"])
    target = write_reference_lists(spark, tmp_path / "target", {"old": []})
    ordered_df = ordered_table.order_table(
        spark,
        write_reference_lists(spark, tmp_path / "table", dict.fromkeys(keys, [])),
        target,
    )
    files = [
        list(file)
        for _, file in groupby(
            sorted(ordered_df.collect()), key=lambda row: row.file_no
        )
    ]
    assert [row.row_key for file in files for row in file] == keys
    assert [file[0].file_no for file in files] == sorted(
        {file[0].file_no for file in files}
    )
    assert len(files) <= 16 and max(map(len, files)) <= math.ceil(2 * size / 16)
    assert all(
        row[-2:] == (file[0].row_key, file[-1].row_key)
        for file in files
        for row in file
    )


def test_ordered_table_reads_prune_files(spark, tmp_path):
    refs_by_id = {f"{n:03d}": [str(n)] for n in range(320)}
    plain_path = write_reference_lists(spark, tmp_path / "plain", refs_by_id)
    ordered_path = str(tmp_path / "ordered")
    ordered_table.order_table(spark, plain_path, ordered_path)
    for table in (plain_path, ordered_path):
        lookup_df = ordered_table.get_papers(
            spark, table, ["005", "007", "300", "unknown"]
        )
        assert_rows_equal(
            lookup_df, [(key, refs_by_id[key]) for key in ("005", "007", "300")]
        )
        page_df = ordered_table.scan_range(spark, table, "118", limit=30)
        assert_rows_equal(page_df, list(refs_by_id.items())[118:148])
        assert ordered_table.scan_range(spark, table, "z").isEmpty()
    assert (len(lookup_df.inputFiles()), len(page_df.inputFiles())) == (2, 3)
    assert rows(keyed_table.scan_papers(spark, ordered_path)) == rows(
        keyed_table.scan_papers(spark, plain_path)
    )


def test_cli_runs_jobs_and_reports_invalid_input(
    spark, tmp_path, json_dump, small_dir, capsys
):
    (tmp_path / "crlf.txt").write_bytes(TAGGED_DUMP.replace("\n", "\r\n").encode())
    assert (
        cli.main(
            [
                "closure-from-dump",
                "int",
                str(tmp_path / "crlf.txt"),
                "--crlf",
                "--strategy",
                "join",
            ]
        )
        == 0
    )
    assert "(1,5)" in capsys.readouterr().out
    assert (
        cli.main(["load", json_dump, "json", str(tmp_path / "table"), "--strict"]) == 1
    )
    assert "bad_json" in capsys.readouterr().err
    assert (
        cli.main(
            ["query", "closure_summary", small_dir, "--save", str(tmp_path / "summary")]
        )
        == 0
    )
    assert snapshots.read_table(spark, str(tmp_path / "summary")).count() == 2
    assert cli.main(["list"]) == 0
    assert "closure_by_year" in capsys.readouterr().out

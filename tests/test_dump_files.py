"""Tests for reading dump files. All records, including the corrupt ones, are synthetic."""

import gzip
import json
import random
from itertools import product

import pytest

from citeweave import session
from citeweave.functions import json_values
from citeweave.plans import closure_reports, loads
from citeweave.sources import records, separators, snapshots
from citeweave.sources.dumps import RejectedInputError, read_papers
from citeweave.sources.text_records import read_blocks
from tests.awkward_tables import uuid_of
from tests.support import assert_rows_equal, make_df


def parse_records(spark, parser, texts, id_type):
    parsed_df = parser(make_df(spark, enumerate(texts), "n INT, text STRING"), id_type)
    return {row.text: (row.verdict, row.id, row.refs) for row in parsed_df.collect()}


def test_parses_tagged_records_with_integer_ids(spark):
    expected = {
        "#index007\n#%+7\n#%\n#%7": ("ok", 7, [7, 7]),
        "#index1\r\n#index-1\r\n#!see #%9\r\n #%8": ("ok", -1, []),
        "#*Only a title": ("no_id", None, None),
        "#index1\n#index": ("no_id", None, None),
        "#index 3": ("bad_id", None, None),
        "#index2147483648\n#%x": ("bad_id", None, None),
        "#index3\n#%7.0": ("bad_ref", None, None),
    }
    assert parse_records(spark, records.parse_tagged, expected, "int") == expected


def test_parses_json_records_with_string_ids(spark):
    expected = {
        '{"id":7,"references":[8,null,"","a"]}': ("ok", "7", ["8", "a"]),
        '{"id":123456789012345678901234}': ("ok", "123456789012345678901234", []),
        ' {"id":"a","references":null,"extra":{"id":1,"id":2}} ': ("ok", "a", []),
        f'{{"id":{10**39},"references":[-{10**2000}]}}': (
            "ok",
            str(10**39),
            [f"-{10**2000}"],
        ),
        r'{"id":"7.0","references":["[\"\\","\u00e9\ud83d\ude00"]}': (
            "ok",
            "7.0",
            ['["\\', "é\U0001f600"],
        ),
        '{"id":"a","id":"b","references":[]}': ("ok", "b", []),
        '{"id":7.0}': ("bad_id", None, None),
        '{"id":1000000000000000000000.0}': ("bad_id", None, None),
        '{"id":1e999}': ("bad_id", None, None),
        '{"id":true}': ("bad_id", None, None),
        '{"id":{"x":1,"x":2}}': ("bad_id", None, None),
        '{"id":"a","references":"[]"}': ("bad_ref", None, None),
        '{"id":"a","references":[["b"]]}': ("bad_ref", None, None),
        '{"id":"a"},{"end":true}]} junk': ("bad_json", None, None),
        '{"id":"a"},{"_end_of_line":true}]} junk': ("bad_json", None, None),
        '{"id":"a"}],"items":[{"id":"b"}': ("bad_json", None, None),
        '{"id":"a","references":[01]}': ("bad_json", None, None),
        "null": ("bad_json", None, None),
        '{"id":null}': ("no_id", None, None),
        '{"id":"a","references":"b"}': ("bad_ref", None, None),
        '{"id":"a","references":[1.0]}': ("bad_ref", None, None),
        '{"id":"a"} trailing': ("bad_json", None, None),
        '{"id":"a","references":["b"': ("bad_json", None, None),
        '[{"id":"a"}]': ("bad_json", None, None),
        "": ("bad_json", None, None),
    }
    assert parse_records(spark, records.parse_json, expected, "string") == expected


def test_metadata_type_mismatch_nulls_only_that_field(spark):
    long_text = 'a "quoted" line\n' * 50_000
    expected = {
        '{"id":1,"title":"T","authors":["A",null],"year":2003,"venue":""}': (
            "T",
            ["A", None],
            2003,
            "",
            None,
        ),
        '{"id":2,"title":7,"authors":["A",1],"year":"2003","venue":{"x":1,"x":2}}': (
            None,
        )
        * 5,
        '{"id":3,"title":"7","authors":"A","year":2003.0,"abstract":["x"]}': (
            "7",
            None,
            None,
            None,
            None,
        ),
        json.dumps({"id": 4, "authors": [], "year": 2**31, "abstract": long_text}): (
            None,
            [],
            None,
            None,
            long_text,
        ),
    }
    valid_df = records.parse_json(
        make_df(spark, zip(expected), "text STRING"), metadata=True
    ).filter("verdict = 'ok'")
    assert {
        row[0]: row[1:]
        for row in valid_df.select("text", *records.METADATA_COLUMNS).collect()
    } == expected


def test_loads_large_and_deeply_nested_json_lines(spark, tmp_path):
    nested = "[" * 50_000 + "]" * 50_000
    colliding_keys = map("".join, product(["Ab", "BA"], repeat=11))
    extras = [
        f'"abstract":"{"x" * 20_000_001}"',
        f'"extra":{nested}',
        f'"{"k" * 60_000}" : {{"{"n" * 60_000}":1}}',
        f'"title":{nested},"\\u0061uthors":["]",{nested}],"year":'
        + '{"year":' * 1001
        + "1"
        + "}" * 1001,
        ",".join(f'"{key}":0' for key in colliding_keys),
    ]
    lines = [
        f'{{{extra},"id":"{uuid_of(n)}","references":["{uuid_of(9).upper()}"]}}'
        for n, extra in enumerate(extras)
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    papers = read_papers(
        spark, str(tmp_path), "json", "uuid", metadata=True, strict=True
    )
    expected = [
        (uuid_of(n), [uuid_of(9)], None, None, None, None if n else 20_000_001)
        for n in range(len(lines))
    ]
    assert_rows_equal(
        papers.selectExpr(
            "id", "refs", "title", "authors", "pub_year", "length(abstract)"
        ),
        expected,
    )


def test_large_json_lines_are_validated_like_small_ones(spark):
    nested = "[" * 5000 + "]" * 5000
    expected = {
        f'{{"id":{nested}}}': "bad_id",
        f'{{"id":1,"references":["a",{nested}]}}': "bad_ref",
        f'{{"id":1,"extra":{nested[:-1]}}}': "bad_json",
        f'{{"id":1,"{"k" * 60_000}\\q":0}}': "bad_json",
        '{"id":1,"abstract":"' + 'cut \\" ' * 300_000: "bad_json",
    }
    actual = parse_records(spark, records.parse_json, expected, "string")
    assert [actual[line][0] for line in expected] == list(expected.values())


def parse_with_python(line):
    def is_id(value):
        return type(value) in (str, int)

    try:
        record = json.loads(line)
    except ValueError:
        return None
    if (
        not isinstance(record, dict)
        or not is_id(record.get("id"))
        or record["id"] == ""
    ):
        return None
    refs = [] if record.get("references") is None else record["references"]
    if not isinstance(refs, list) or not all(ref is None or is_id(ref) for ref in refs):
        return None
    return "ok", str(record["id"]), [str(ref) for ref in refs if ref not in (None, "")]


@pytest.mark.parametrize("harmless_bytes", [0, 2000])
def test_fuzzed_json_lines_match_python_parser(spark, monkeypatch, harmless_bytes):
    monkeypatch.setattr(json_values, "_HARMLESS_BYTES", harmless_bytes)
    valid_line = r'{"x,":{"id":[[1]],"a\"id":{}},"\u0069d":"s:","references":["[",2,null],"y":["{\"k\":",{"id":3}]}'
    rng, lines = random.Random(0), set()
    for _ in range(4000):
        line = valid_line
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(['"', "", "\\", *"{}[],: s1"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)
    actual = parse_records(spark, records.parse_json, sorted(lines), "string")
    expected = {line: record for line in lines if (record := parse_with_python(line))}
    assert (
        len(expected) > 100
        and {line: record for line, record in actual.items() if record[0] == "ok"}
        == expected
    )


@pytest.mark.parametrize("head_bytes", [1, 1 << 17])
def test_detects_separator_per_file_in_glob(spark, tmp_path, monkeypatch, head_bytes):
    monkeypatch.setattr(separators, "_HEAD_BYTES", head_bytes)
    files = {
        "a lf [1].txt": b"#index1\r\n#%2\r\n\r\n#index3\r\n#!"
        + b"x" * 5000
        + b"\r\n#%4\n\n#index5\n#%1",
        "b crlf {%41}.txt": b"#index5\r\n#%6\r\n\r\n#*No id\r\n#%7\r\n",
        "c.txt.gz": gzip.compress(
            b"#index8\r\n#!a stray\nline feed\r\n\r\n#index9\r\n#%8"
        ),
        "d.txt": b"#index10\n#*One record\n#@of few CRLF lines\r\n\r\n#%1\n",
        "e.txt": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    papers = sorted(
        read_papers(spark, str(tmp_path / "*.txt*"), "tagged", "int").collect()
    )
    assert [row[1:] for row in papers] == [
        (3, [2, 4]),
        (5, [1]),
        (5, [6]),
        (8, []),
        (9, [8]),
        (10, [1]),
    ]
    loaded = loads.load_dump(
        spark, str(tmp_path / "*.txt*"), "tagged", str(tmp_path / "table")
    )
    assert_rows_equal(
        loaded, [("3", "2,4"), ("5", "6"), ("8", ""), ("9", "8"), ("10", "1")]
    )


def test_separator_detection_runs_on_executors_for_many_files(
    spark, tmp_path, monkeypatch
):
    for i, line_end in enumerate(["\n", "\r\n"] * 3):
        lines = [f"#indexa{i}", "#%x", "", f"#indexb{i}", "#%y", ""]
        (tmp_path / f"part [{i}].txt").write_bytes(line_end.join(lines).encode())
    files_by_separator = separators.group_files_by_separator(spark, [str(tmp_path)])
    assert list(map(len, files_by_separator.values())) == [3, 3]

    monkeypatch.setattr(separators, "_MOST_HEADS", 5)
    monkeypatch.delattr(separators.filesystem, "head_search")
    assert (
        separators.group_files_by_separator(spark, [str(tmp_path)])
        == files_by_separator
    )
    papers = read_papers(spark, str(tmp_path), "tagged").select("id", "refs")
    assert_rows_equal(
        papers,
        [(f"{prefix}{i}", [ref]) for i in range(6) for prefix, ref in ["ax", "by"]],
    )


def test_large_lf_and_crlf_files_are_split_across_tasks(spark, tmp_path):
    for name, line_end in (("crlf.txt", "\r\n"), ("lf.txt", "\n")):
        records_text = "".join(
            f"#index{n}" + line_end * (2 + n % 3) for n in range(200)
        )
        (tmp_path / name).write_bytes(records_text.encode())
    with session.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "101"}
    ):
        papers = sorted(read_papers(spark, str(tmp_path), "tagged", "int").collect())
    assert [row.id for row in papers] == [*range(200)] * 2
    assert len({row.position.split for row in papers[:200]}) > 20


@pytest.mark.parametrize("separator", ["\r\n\n\n", "\r\n\r\n"])
def test_detects_crlf_line_endings_automatically(spark, tmp_path, separator):
    dump = tmp_path / "dump.txt"
    dump.write_bytes(f"#index1\r\n#%2\r\n#%3{separator}#index2\r\n#%3\r\n".encode())
    assert (
        closure_reports.closure_from_dump(spark, "int", str(dump)).first().summary_line
        == "(1,3)"
    )
    assert_rows_equal(
        loads.load_dump(spark, str(dump), "tagged", str(tmp_path / "table")),
        [("1", "2,3"), ("2", "3")],
    )
    assert_rows_equal(
        read_papers(spark, str(dump), "tagged", "int").drop("position"),
        [(1, [2, 3]), (2, [3])],
    )


def test_blank_crlf_line_does_not_end_lf_separated_record(spark, tmp_path):
    (tmp_path / "dump.txt").write_bytes(b"#index1\r\n\r\n#%2\n\n#index2")
    assert_rows_equal(
        read_papers(spark, str(tmp_path), "tagged").drop("position"),
        [("1", ["2"]), ("2", [])],
    )


def test_uuids_are_validated_and_lowercased(spark):
    paper_id, ref_id = uuid_of(1), uuid_of(2)
    expected = {
        f'{{"id":"{paper_id.upper()}","references":["{ref_id.upper()}"]}}': (
            "ok",
            paper_id,
            [ref_id],
        ),
        f'{{"id":"{paper_id}\\n"}}': ("bad_id", None, None),
        f'{{"id":"{paper_id}","references":["1-1-1-1-1"]}}': ("bad_ref", None, None),
    }
    assert parse_records(spark, records.parse_json, expected, "uuid") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [37, 41])
def test_records_are_not_lost_or_duplicated_at_split_boundaries(
    spark, tmp_path, line_end, split_bytes
):
    """Extra blank lines make separators overlap, and each record legitimately appears twice in a row."""
    ids = [n // 2 for n in range(300)]
    path = tmp_path / "a dump.txt"
    path.write_bytes(
        "".join(
            f"#index{paper}" + line_end * (2 + n % 5 % 4) for n, paper in enumerate(ids)
        ).encode()
    )
    with session.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        blocks = sorted(read_blocks(spark, str(path), line_end * 2).collect())
    assert [text.strip() for _, text in blocks if text.strip()] == [
        f"#index{paper}" for paper in ids
    ]


def test_reads_files_directories_globs_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("#index1\n#%2\n\n#index2")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"#index3\n"))

    def read_ids(paths):
        return [
            row.id
            for row in sorted(read_papers(spark, paths, "tagged", "int").collect())
        ]

    assert read_ids(str(tmp_path)) == [1, 2, 3]
    assert read_ids(str(tmp_path / "*.txt")) == [1, 2]
    assert read_ids([str(tmp_path / "b.txt.gz"), str(tmp_path / "a.txt")]) == [1, 2, 3]


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    dump = tmp_path / "dump.txt"
    quarantine = str(tmp_path / "quarantine")
    dump.write_text("a header\n\n#index1\n\n#indexabc\n\n#index2\n#%x")
    papers = read_papers(spark, str(dump), "tagged", "int", quarantine=quarantine)
    assert_rows_equal(papers.select("id"), [(1,)])
    rejected = snapshots.read_table(spark, quarantine).drop("file")
    assert_rows_equal(rejected, [("bad_id", "#indexabc"), ("bad_ref", "#index2\n#%x")])
    with pytest.raises(RejectedInputError, match="bad_id in .*dump.txt: '#indexabc'"):
        read_papers(spark, str(dump), "tagged", "int", strict=True)
    assert read_papers(spark, str(dump), "tagged", "string", strict=True).count() == 3


def test_rejects_unknown_formats_and_id_types(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown dump format"):
        read_papers(spark, str(tmp_path), "xml")
    with pytest.raises(ValueError, match="Unknown id type"):
        read_papers(spark, str(tmp_path), "json", "doi")

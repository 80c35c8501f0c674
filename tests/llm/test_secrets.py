"""Tests for secret scanning with a blob ledger. All credentials here are fake."""

import hashlib
import random
import re
import time
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from citeweave.llm import queries, secrets
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, make_df

VERSIONS_SCHEMA = "path string, revision int, text string"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_base_result(doc_id, text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def test_secret_scan_matches_python_reference(spark, medium_dir, odd_docs, tmp_path):
    edge_cases = [
        f"é\U0001f600 ToKeN' : \"{'ab12' * 8}\" {ACCESS_KEY}x {ACCESS_KEY[:-1]}",
        "token=short secret=longenough password=token:abcdefg toKen=abcdefg ſecret=abcdefg",
        "a" * 23 + " " + "a" * 24 + "pi_key=abcdef",
        "x" * 500_000 + ACCESS_KEY,
    ]
    docs = odd_docs.unionByName(
        queries.read(spark, medium_dir, "documents").union(
            documents(spark, edge_cases)
        ),
        True,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        expected_base_result(*row) for row in docs.select("doc_id", "text").collect()
    ]
    assert_rows_equal(queries.secret_scan(spark, str(tmp_path)).drop("spans"), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = secrets.BlobLedger(spark, str(tmp_path))
    assign_rule, access_rule, _ = secrets.BASE_RULES
    secret_text = "token=abcdef"
    history = [
        ("a", 1, secret_text),
        ("a", 2, "cleaned"),
        ("copy of a", 1, secret_text),
        ("a", 1, secret_text),
    ]

    def scan(*rules):
        findings = ledger.scan(
            make_df(spark, history, VERSIONS_SCHEMA), rules
        ).selectExpr("path", "inline(findings)")
        return (
            Counter(map(tuple, findings.collect())),
            ledger.entries().selectExpr("sum(size(rules))").first()[0],
        )

    assign_findings = Counter(
        {("a", "assign", 0, 12): 2, ("copy of a", "assign", 0, 12): 1}
    )
    assert scan(assign_rule, access_rule) == (assign_findings, 4)
    assert scan(assign_rule, access_rule) == (assign_findings, 4)
    history += [("a", 3, "cleaned"), ("b", 1, ACCESS_KEY)]
    access_findings = Counter({("b", "access", 0, 20): 1})
    assert scan(assign_rule, access_rule) == (assign_findings + access_findings, 6)
    assert scan(replace(assign_rule, min_length=7), access_rule) == (access_findings, 9)
    assert scan(assign_rule) == (assign_findings, 9)


def test_ignores_incomplete_scan_output(spark, tmp_path):
    (tmp_path / "scan-unfinished").mkdir()
    (tmp_path / "scan-unfinished" / "part-0.parquet").write_text("half a file")
    result = secrets.BlobLedger(spark, str(tmp_path)).scan(
        make_df(spark, [(None, None, ACCESS_KEY)], VERSIONS_SCHEMA)
    )
    assert result.first().findings == [("access", 0, 20)]


def test_detects_credential_formats(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----",
        "web_token": ".".join(["eyJ" + "x" * 10, "eyJ" + "y" * 10, "z" * 10]),
        "api_token": "ghp_" + "X" * 36,
        "url_password": "://someone:madeup@",
    }
    versions = make_df(
        spark,
        [(kind, 1, f"see {text} here") for kind, text in texts.items()],
        VERSIONS_SCHEMA,
    )
    findings = (
        secrets.BlobLedger(spark, str(tmp_path))
        .scan(versions)
        .selectExpr("path", "inline(findings)")
    )
    assert_rows_equal(
        findings, [(kind, kind, 4, 4 + len(text)) for kind, text in texts.items()]
    )


RULES = secrets.BASE_RULES + secrets.FORMAT_RULES
FRAGMENTS = [
    *(
        "eyJ-",
        ".eyJ",
        "eyJabcdefgh.",
        "AKIA",
        "ABCD1234",
        "abcdef012345",
        "ghp_",
        "xoxb-",
        "://",
        "://a:",
        "@",
    ),
    *(
        "-----BEGIN ",
        "PRIVATE KEY-----",
        "token",
        "to\N{KELVIN SIGN}en",
        "=",
        " ",
        "'",
        "é",
        "\uffff",
        "\v",
    ),
]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_spans_match_backtracking_regex_engine(rule):
    rng = random.Random(0)
    texts = ["".join(rng.choices(rng.sample(FRAGMENTS, 6), k=30)) for _ in range(3000)]
    matches_per_text = (re.finditer(rule.pattern, text, re.ASCII) for text in texts)
    expected = [
        [m.span() for m in matches if len(m[rule.group]) >= rule.min_length]
        for matches in matches_per_text
    ]
    assert any(expected) and list(rule.spans(pa.array(texts))) == expected


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_repeated_partial_matches_scan_in_linear_time(rule):
    token = ".".join(["eyJ" + "x" * 10, "eyJ" + "y" * 10, "z" * 10])
    for fragment in FRAGMENTS:
        text = f"{fragment * (1_000_000 // len(fragment))} {token}"
        start_time = time.process_time()
        [spans] = rule.spans(pa.array([text]))
        assert time.process_time() - start_time < 3
        assert rule.kind != "web_token" or spans[-1] == (
            len(text) - len(token),
            len(text),
        )


def test_empty_input(spark, no_docs, tmp_path):
    assert secrets.BlobLedger(spark, str(tmp_path)).scan(no_docs).isEmpty()


def test_other_columns_pass_through(spark, odd_docs, tmp_path):
    result = secrets.BlobLedger(spark, str(tmp_path)).scan(odd_docs)
    assert result.columns == odd_docs.drop("text").columns
    assert (
        result.filter("size(findings) = 0 AND place = 'extra'").count()
        == odd_docs.count()
    )

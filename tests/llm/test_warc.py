"""Tests for writing WARC files and reading them in chunks."""

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from citeweave.llm import queries, warc, warc_format
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan, rows

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-01-01T00:00:00Z"


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(record_number, block, content_type="application/octet-stream"):
    """Build a synthetic WARC record as a third-party writer might produce it."""
    fields = [
        f"warc-record-id: <urn:x:{record_number}>",
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(["WARC/1.0", *fields])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_deduplicates_identical_payloads(spark, tmp_path):
    pages = [
        (1, "http://a.example/", "é"),
        (9, "http://b.example/\r\nWARC-Type: revisit", "é"),
        (None, None, "é"),
        (2, None, None),
        (3, "", ""),
        (4, "http://c.example/", "WARC/1.1\r\n\r\n"),
        (4, "http://c.example/", "WARC/1.1\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA))
    warc.write_pages(pages_df, str(tmp_path / "all pages"), DATE)
    index = warc.build_page_index(warc.read_chunks(spark, str(tmp_path / "all pages")))
    assert_rows_equal(
        index.drop("url"),
        [
            (
                page_id,
                len(payload),
                digest(payload),
                "revisit" if refers_to else "response",
                refers_to,
                True,
            )
            for (page_id, _, html), refers_to in zip(
                pages, [9, None, 9, 3, None, None, 4]
            )
            for payload in [(html or "").encode()]
        ],
    )
    warc_dir = warc.write_pages(
        pages_df, str(tmp_path / "large"), DATE, min_revisit_bytes=3
    )
    assert rows(
        warc.build_page_index(warc.read_chunks(spark, warc_dir))
        .filter("refers_to > 0")
        .select("page_id")
    ) == [(4,)]


def test_chunks_have_cumulative_digests_and_round_trip(spark, tmp_path):
    texts = [
        generate_text(random.Random(size), size, "de") for size in (0, 1, 300, 20_000)
    ] + ["x" * 2000]
    pages = make_df(
        spark,
        [(page_id, "http://a.example/", text) for page_id, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    warc_dir = warc.write_pages(
        pages, str(tmp_path / "first"), DATE, chunk_bytes=777, file_bytes=100
    )
    assert len(list(Path(warc_dir).glob("*.warc.gz"))) == len(texts)
    chunks = warc.read_chunks(spark, warc_dir, chunk_bytes=1000)

    payloads = dict.fromkeys(range(len(texts)), b"")
    for chunk in (
        chunks.withColumn("page", warc.header_value("Page-ID").cast("int"))
        .orderBy("chunk_no")
        .collect()
    ):
        payloads[chunk.page] += chunk.data
        assert len(chunk.data) <= 1000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payloads[chunk.page]),
            digest(payloads[chunk.page]),
        )
        assert chunk.is_last == (payloads[chunk.page] == texts[chunk.page].encode())
    assert [payload.decode() for payload in payloads.values()] == texts

    copy_dir = warc.write_chunks(chunks.repartition(5), str(tmp_path / "second"))
    assert rows(
        warc.read_chunks(spark, copy_dir, chunk_bytes=1000).drop("file")
    ) == rows(chunks.drop("file"))
    with pytest.raises(Exception, match="in place of 1"):
        warc.write_chunks(
            chunks.filter("chunk_no != 1 AND headers LIKE '%Page-ID: 3%'"),
            str(tmp_path / "third"),
        )


def test_reads_third_party_archives(spark, tmp_path):
    response = make_warc_record(2, b"HTTP/1.1 200 OK\r\n\r\nbody", "application/http")
    content = (
        make_warc_record(1, b"\x00\r\n\r\nbytes") + response + make_warc_record(3, b"")
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "one member.warc.gz").write_bytes(gzip.compress(content))
    expected = [
        ("<urn:x:1>", b"\x00\r\n\r\nbytes"),
        ("<urn:x:2>", b"body"),
        ("<urn:x:3>", b""),
    ]
    assert_rows_equal(
        warc.read_chunks(spark, str(tmp_path)).select("record_id", "data"), expected * 2
    )

    # This archive is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(make_warc_record(4, b"x" * 100)[:-50])
    with pytest.raises(
        PythonException, match="cut.warc: Record <urn:x:4> is cut short"
    ):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_streams_large_record_with_bounded_memory():
    archive = gzip.compress(make_warc_record(1, bytes(64 << 20)), compresslevel=1)
    output = io.BytesIO()
    tracemalloc.start()
    warc_format.write_record(
        output, warc_format.read_chunks(io.BytesIO(archive), 1 << 16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 << 20
    assert gzip.decompress(output.getvalue()) == gzip.decompress(archive)


def test_reads_long_headers_without_truncation(spark, tmp_path):
    url = "http://a.example/" + "x" * 1_100_000
    warc_dir = warc.write_pages(
        make_df(spark, [(1, url, "body"), (2, url, "body")], PAGES_SCHEMA),
        str(tmp_path),
        DATE,
    )
    expected = [
        (1, 4, digest(b"body"), "revisit", 2, url, True),
        (2, 4, digest(b"body"), "response", None, url, True),
    ]
    assert_rows_equal(
        warc.build_page_index(warc.read_chunks(spark, warc_dir)), expected
    )

    header = b"HTTP/1.1 200 OK\r\nLink: " + url.encode() + b"\r\n\r\n"
    [chunk] = warc_format.read_chunks(
        io.BytesIO(make_warc_record(1, header + b"body", "application/http")), 1000
    )
    assert (chunk["http_head"], chunk["data"]) == (header, b"body")
    with pytest.raises(ValueError, match="Not the header"):
        next(warc_format.read_chunks(io.BytesIO(header), 1000))


def read_reference_records(warc_dir):
    """Yield the header fields and payload of each record in a directory, without using any library code."""
    for path in Path(warc_dir).glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            yield fields, remaining[:length].split(b"\r\n\r\n", 1)[1]
            remaining = remaining[length + 4 :]


def test_reference_reader_restores_all_pages(spark, small_dir, tmp_path):
    pages = queries.read(spark, small_dir, "pages")
    pages = pages.union(
        pages.filter("page_id % 7 = 1").selectExpr("-page_id", "url", "html")
    )
    records = list(read_reference_records(warc.write_pages(pages, str(tmp_path), DATE)))
    payloads_by_id = {fields["WARC-Record-ID"]: payload for fields, payload in records}
    restored = []
    for fields, stored_payload in records:
        payload = payloads_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert stored_payload == (b"" if fields["WARC-Type"] == "revisit" else payload)
        restored.append((int(fields["Page-ID"]), payload.decode()))
    assert len(payloads_by_id) == len(records) > len(set(payloads_by_id.values()))
    assert_rows_equal(pages.selectExpr("page_id", "nvl(html, '')"), restored)


def test_payloads_are_chunked_before_shuffle(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_publish", lambda chunks, *_: get_physical_plan(chunks))
    plan = warc.write_pages(
        queries.read(spark, small_dir, "pages"), str(tmp_path), DATE
    )
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning(capture", 1)
    assert not re.search("payload|html", post_shuffle) and re.search(
        r"Project \[capture\S+, chunk_no\S+, substring", pre_shuffle
    )


def test_empty_input(spark, tmp_path):
    warc_dir = warc.write_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), DATE)
    assert warc.build_page_index(warc.read_chunks(spark, warc_dir)).isEmpty()

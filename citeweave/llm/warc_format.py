"""Streaming reader and writer for WARC records (ISO 28500). Holds at most one payload chunk in memory."""

import base64
import gzip
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

_MAGIC = b"WARC/"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def field_pattern(name: str) -> str:
    """Return a regular expression whose first group captures the value of a header field."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def read_chunks(raw: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in a plain or gzipped archive. An empty payload yields one empty chunk."""
    stream = io.BufferedReader(raw)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while prefix := stream.readline(len(_MAGIC)):
        if prefix == _MAGIC:
            headers = (
                (prefix + _read_headers(stream)).decode(errors="replace").rstrip("\r\n")
            )
            yield from _read_block(stream, headers, chunk_bytes)
        elif not prefix.isspace():
            raise ValueError(
                f"Not the header of a WARC record: {prefix + stream.readline(80)!r}"
            )


def write_record(sink: BinaryIO, chunks: Iterable[dict]) -> None:
    """Append one record to ``sink`` as a separate gzip member. The chunks must be in order."""
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    remaining_bytes = 0
    for chunk_no, chunk in enumerate(chunks):
        if chunk["chunk_no"] != chunk_no:
            raise ValueError(
                f"Record {chunk['record_id']} has chunk {chunk['chunk_no']} in place of {chunk_no}."
            )
        if chunk_no == 0:
            sink.write(
                compressor.compress(
                    chunk["headers"].encode() + b"\r\n\r\n" + chunk["http_head"]
                )
            )
            remaining_bytes = int(
                _get_header_field(chunk["headers"], "Content-Length")
            ) - len(chunk["http_head"])
        sink.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
    if remaining_bytes:
        raise ValueError(
            f"The chunks of record {chunk['record_id']} do not add up to its length."
        )
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _get_header_field(headers: str, name: str) -> str:
    match = re.search(field_pattern(name), headers)
    return match[1].strip() if match else ""


def _read_headers(stream: BinaryIO, max_bytes: int = sys.maxsize) -> bytes:
    """Read lines of any length up to and including the first blank line, stopping early at ``max_bytes``."""
    header_bytes = bytearray()
    while line := stream.readline(max_bytes - len(header_bytes)):
        header_bytes += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_bytes)


def _read_block(stream: BinaryIO, headers: str, chunk_bytes: int) -> Iterator[dict]:
    length = _get_header_field(headers, "Content-Length")
    record_id = _get_header_field(headers, "WARC-Record-ID")
    if not length.isdecimal():
        raise ValueError(f"Record {record_id} has no length.")
    is_http = (
        _get_header_field(headers, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_head = _read_headers(stream, int(length)) if is_http else b""
    payload_bytes = int(length) - len(http_head)
    digest = hashlib.sha1()
    for chunk_no in count():
        offset = chunk_no * chunk_bytes
        expected_bytes = min(chunk_bytes, payload_bytes - offset)
        data = stream.read(expected_bytes)
        if len(data) < expected_bytes:
            raise ValueError(f"Record {record_id} is cut short.")
        digest.update(data)
        is_last = offset + expected_bytes == payload_bytes
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "is_last": is_last,
            "headers": headers,
            "http_head": b"" if chunk_no else http_head,
            "data": data,
            "bytes_so_far": offset + expected_bytes,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        if is_last:
            return

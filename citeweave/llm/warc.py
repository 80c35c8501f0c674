"""Read and write WARC archives as a table of chunks, so no record is ever read, shuffled, sorted or written whole.

Each row is one chunk of a record's payload, keyed by ``(record_id, chunk_no)``. It holds the cumulative length and
SHA-1 of the payload through that chunk, so the last chunk describes the whole payload. Tasks stream the files
through ``pyarrow.fs``, which supports local, HDFS, S3 and GCS paths.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeweave.llm import warc_format
from citeweave.llm.rows import (
    join_salted_groups,
    first_row_per_key,
    bloom_prefilter,
    used_salts,
    with_salt,
)
from citeweave.operators.skew import salted_lookup_join
from citeweave.sources import filesystem, snapshots
from citeweave.sources.scratch import materialize, temporary_tables

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_WRITTEN_COLUMNS = ("record_id", "chunk_no", "headers", "http_head", "data")
_BATCH_BYTES = 1 << 22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into a chunk table with schema ``CHUNK_SCHEMA``.

    ``headers`` is the record's raw header text; use ``header_value()`` to extract a field. The HTTP status line and
    headers are not part of the payload and are stored in ``http_head`` of chunk 0. A corrupt archive fails the job
    with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(
        snapshots.resolve_snapshot_path(spark, path), pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def header_value(name: str) -> Column:
    """Extract a WARC header value from the ``headers`` column, or null if it is missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract("headers", warc_format.field_pattern(name), 1)),
        F.lit(""),
    )


def write_chunks(chunks: DataFrame, output: str, file_bytes: int = FILE_BYTES) -> str:
    """Write a chunk table (for example, a filtered one) as a new snapshot of ``output`` and return its directory."""
    records = (
        chunks.select(*_WRITTEN_COLUMNS)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    return _publish(records, output, file_bytes)


def write_pages(
    pages: DataFrame,
    output: str,
    captured_at: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Archive each row of ``pages (page_id, url, html)`` in a new snapshot of ``output`` and return its directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as
    a response record and the others as revisit records that refer to it. ``captured_at`` is a timestamp such as
    ``2024-01-01T00:00:00Z``.

    Null html becomes an empty payload. A null id is omitted from the record and sorts lowest. A null or empty URL
    becomes ``about:blank``, and spaces and control characters in URLs become ``%20``. Duplicate rows each get their
    own record, and ties on id are broken by a hash of the row. Other columns are ignored, and empty input produces
    a snapshot with no archive files.

    ``pages`` is scanned twice. Payloads and URLs may be of any length: the scan task splits payloads into chunks
    and drops revisit payloads before the shuffle.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank")),
        r"[\x00-\x20]",
        "%20",
    )
    captures = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    captures = captures.withColumn("content", F.sha2("payload", 256))
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )

    with temporary_tables():
        metadata = captures.withColumns(
            {"length": F.length("payload"), "sha1": F.sha1("payload")}
        ).drop("payload")
        records = materialize(metadata.withColumn("record_id", _record_id()))
        record_headers = materialize(
            _build_record_headers(
                _with_originals(records, min_revisit_bytes), captured_at
            )
        )
        responses = record_headers.where("NOT is_revisit")
        chunks = _split_into_chunks(
            bloom_prefilter(captures, responses, "capture"), chunk_bytes
        ).repartition("capture")
        response_chunks = (
            first_row_per_key(chunks, "capture", "chunk_no")
            .join(responses, "capture")
            .select(*_WRITTEN_COLUMNS)
        )
        revisits = record_headers.where("is_revisit").withColumns(
            {"chunk_no": F.lit(0), "data": F.lit(b"")}
        )
        all_chunks = response_chunks.sortWithinPartitions(
            "record_id", "chunk_no"
        ).union(revisits.select(*_WRITTEN_COLUMNS))
        return _publish(all_chunks, output, file_bytes)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, verified)`` per archived page.

    A revisit takes its length and digest from the response it refers to, and ``refers_to`` is that response's page
    id; all three are null if the response is not in ``chunks``. ``verified`` is true if the computed payload digest
    matches the one declared in the record's header.
    """
    records = chunks.where("is_last").select(
        "record_id",
        header_value("Page-ID").try_cast("long").alias("page_id"),
        header_value("WARC-Type").alias("record_type"),
        header_value("WARC-Target-URI").alias("url"),
        header_value("WARC-Refers-To").alias("original_id"),
        header_value("WARC-Payload-Digest").alias("declared"),
        F.struct(
            F.col("bytes_so_far").alias("bytes"), F.col("digest_so_far").alias("digest")
        ).alias("payload"),
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload"
    )
    revisits = salted_lookup_join(
        records.where("record_type = 'revisit'").drop("payload"),
        originals,
        "original_id",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload.bytes AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "refers_to",
        "url",
        "declared <=> concat('sha1:', payload.digest) AS verified",
    )


def _with_originals(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the response that a revisit record refers to. It is null for response records."""
    salted = with_salt(records, "record_id")
    originals = (
        salted.where(F.col("length") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "capture", "record_id", "url")).alias("original"),
            F.count("*").alias("copies"),
            used_salts(),
        )
    )
    joined = join_salted_groups(
        salted, originals.where("copies > 1"), "content", how="left"
    )
    return joined.withColumn(
        "original", F.expr("IF(record_id != original.record_id, original, NULL)")
    )


def _build_record_headers(records: DataFrame, captured_at: str) -> DataFrame:
    """Build each record's WARC and HTTP headers, as ``(capture, record_id, is_revisit, headers, http_head)``."""
    is_revisit = F.col("original").isNotNull()
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records = records.withColumn(
        "http_head", F.format_string(http_head_template, "length").cast("binary")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("long")
        + F.when(is_revisit, 0).otherwise(F.col("length")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).alias("headers")
    return records.select(
        "capture", "record_id", is_revisit.alias("is_revisit"), headers, "http_head"
    )


def _split_into_chunks(captures: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split payloads into ``(capture, chunk_no, data)``. Only chunk numbers are exploded; data is sliced per row."""
    last_chunk_expr = f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}"
    exploded = captures.selectExpr(
        "*", f"explode(sequence(0, {last_chunk_expr})) AS chunk_no"
    )
    data_expr = (
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data"
    )
    return exploded.selectExpr("capture", "chunk_no", data_expr)


def _record_id() -> Column:
    """Generate a name-based UUID per row. Materialize it before writing so that task retries write the same records."""
    hex_digest = F.md5(F.concat_ws("/", "capture", F.monotonically_increasing_id()))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _publish(ordered_chunks: DataFrame, output: str, file_bytes: int) -> str:
    spark = ordered_chunks.sparkSession

    def write_snapshot(folder: str) -> None:
        fs, fs_path = filesystem.get_fs_and_path(spark, folder)
        fs.mkdirs(fs_path)
        write_partition = partial(
            _write_files, fs.makeQualified(fs_path).toString(), file_bytes
        )
        manifest = ordered_chunks.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
        manifest.write.parquet(filesystem.join(folder, "_manifest"))

    return snapshots.publish_snapshot(spark, output, write_snapshot)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI. Hadoop's ``s3a`` and ``s3n`` schemes map to Arrow's ``s3``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to WARC files, yielding one manifest row per file.

    Each file is written to a hidden temporary path and renamed once complete. Final names are deterministic, so a
    task retry overwrites the previous attempt's output.
    """
    fs, root = _resolve_filesystem(folder)
    records = groupby(
        (chunk for batch in batches for chunk in batch.to_pylist()),
        itemgetter("record_id"),
    )
    record = next(records, None)
    for file_index in count():
        if record is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        num_records = 0
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as sink:
            while record is not None and sink.tell() < file_bytes:
                warc_format.write_record(sink, record[1])
                record, num_records = next(records, None), num_records + 1
            file_size = sink.tell()
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "records": [num_records], "bytes": [file_size]}
        )


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(fs_path, compression=None) as stream:
            try:
                yield from _batch_chunks(
                    {"file": path, **chunk}
                    for chunk in warc_format.read_chunks(stream, chunk_bytes)
                )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += (
            len(chunk["headers"]) + len(chunk["http_head"]) + len(chunk["data"])
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)

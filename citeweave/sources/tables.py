"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.sources import filesystem

SCHEMAS = {
    "papers": (
        "paper_id BIGINT, title STRING, authors ARRAY<STRING>, pub_year INT, venue STRING, abstract STRING"
    ),
    "citations": "citation_id BIGINT, src BIGINT, dst BIGINT, seen_at TIMESTAMP_NTZ",
    "reading_lists": "list_name STRING, paper_id BIGINT",
    "paper_store": "row_key STRING, refs_csv STRING, written_at TIMESTAMP_NTZ",
    "paper_puts": "put_id BIGINT, row_key STRING, refs ARRAY<STRING>, written_at TIMESTAMP_NTZ",
    "key_requests": "request_id BIGINT, request_kind STRING, row_key STRING",
    "pair_lines": "line_no BIGINT, line_text STRING",
    "dump_int_blocks": "block_no BIGINT, file_name STRING, block_text STRING",
    "dump_string_blocks": "block_no BIGINT, file_name STRING, block_text STRING",
    "dump_json_lines": "line_no BIGINT, file_name STRING, line_text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

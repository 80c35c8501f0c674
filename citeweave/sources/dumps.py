"""Read bibliographic dump files into a papers DataFrame ``(position, id, refs)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources import records, snapshots
from citeweave.sources.scratch import materialize
from citeweave.sources.text_records import Paths, read_blocks, scan_blocks, scan_lines

logger = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised when a dump read in strict mode contains an invalid record."""


def parse_tagged_blocks(
    blocks: DataFrame, id_type: str = "string", *, metadata: bool = False
) -> DataFrame:
    """Apply ``parse_tagged`` to ``(position, text)`` blocks from files that may use CRLF line endings.

    A trailing CR is stripped: it is left over from a CRLF whose LF was consumed by the record separator.
    """
    text = F.col("text")
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return records.parse_tagged(
        blocks.withColumn("text", text), id_type, metadata=metadata
    )


PARSERS_BY_FORMAT = {"tagged": parse_tagged_blocks, "json": records.parse_json}


def scan_tagged(
    spark: SparkSession, paths: Paths, separator: str | None = None
) -> DataFrame:
    """Scan all fields of a tagged dump with string ids, for jobs that merge records by id in a single pass.

    These records cannot be malformed, so no upfront validation or materialization is needed.
    """
    blocks = scan_blocks(spark, paths, separator).drop("separator")
    return records.filter_valid_records(parse_tagged_blocks(blocks, metadata=True))


def read_papers(
    spark: SparkSession,
    paths: Paths,
    dump_format: str,
    id_type: str = "string",
    *,
    metadata: bool = False,
    strict: bool = False,
    quarantine: str | None = None,
    separator: str | None = None,
    repeats_merge: bool = False,
) -> DataFrame:
    """Read the valid records of a dump from files, directories or globs.

    The text is parsed once and materialized, so downstream steps can reuse the result without reparsing.
    Tagged records without an id are headers or noise, and are dropped. Any other invalid record is
    *rejected*: it is skipped, written to ``quarantine``, or raised as an error if ``strict`` is set.

    Args:
        dump_format: ``tagged`` for blank-line-separated records, ``json`` for one object per line.
        id_type: ``string``, ``int`` or ``uuid``.
        metadata: also return title, authors, year, venue and abstract.
        strict: raise ``RejectedInputError`` on the first rejected record, before any output is written.
        quarantine: output table for the ``(file, verdict, text)`` of rejected records.
        separator: delimiter between tagged records; defaults to a blank line, LF or CRLF, detected per file.
        repeats_merge: the caller merges records by id, so the deduplication in ``read_blocks`` can be skipped.
    """
    if dump_format not in PARSERS_BY_FORMAT:
        raise ValueError(
            f"Unknown dump format {dump_format!r}; choose one of {', '.join(PARSERS_BY_FORMAT)}."
        )
    is_tagged = dump_format == "tagged"
    is_rejected = ~F.col("verdict").isin(
        [records.VERDICT_OK, records.VERDICT_NO_ID]
        if is_tagged
        else [records.VERDICT_OK]
    )

    def parse(raw_df: DataFrame) -> DataFrame:
        validated_df = PARSERS_BY_FORMAT[dump_format](
            raw_df, id_type, metadata=metadata
        )
        return validated_df.withColumn("text", F.when(is_rejected, F.col("text")))

    if not is_tagged:
        parsed_df = materialize(parse(scan_lines(spark, paths)))
    elif repeats_merge:
        parsed_df = materialize(
            parse(scan_blocks(spark, paths, separator).drop("separator"))
        )
    else:
        parsed_df = read_blocks(spark, paths, separator, parse)
    # With string ids, a tagged record can be missing its id but cannot be malformed.
    if (dump_format, id_type) != ("tagged", "string"):
        _handle_rejected(parsed_df.filter(is_rejected), strict, quarantine)
    return records.filter_valid_records(parsed_df).select(
        "position", "id", "refs", *(records.METADATA_COLUMNS if metadata else ())
    )


def _handle_rejected(
    rejected_df: DataFrame, strict: bool, quarantine: str | None
) -> None:
    if strict and (first_row := rejected_df.orderBy("position").first()):
        raise RejectedInputError(
            f"{first_row.verdict} in {first_row.position.file}: {first_row.text!r}"
        )
    if quarantine:
        snapshots.write_table(
            rejected_df.select("position.file", "verdict", "text"), quarantine
        )
        logger.info("Rejected records, if any, are in %s", quarantine)

"""Jobs that load and update tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.keyed_reads import sample_with_references
from citeweave.operators.keyed_writes import puts_to_rows, upsert
from citeweave.sources import filesystem, keyed_table, snapshots
from citeweave.sources.dumps import read_papers, scan_tagged
from citeweave.sources.text_records import Paths


def get_quarantine_path(output: str) -> str:
    """Return the path of the rejected-records table for a job that writes to ``output``."""
    return filesystem.join(output, "rejected")


def load_dump(
    spark: SparkSession,
    paths: Paths,
    dump_format: str,
    table: str,
    *,
    strict: bool = False,
    separator: str | None = None,
) -> DataFrame:
    """Overwrite the keyed table with the papers of a dump, and return its rows as read back.

    Records are deduplicated by id, keeping the last one in the dump. The overwrite is atomic: readers see
    the old rows until the load finishes and only the new rows afterwards.
    """
    if dump_format == "tagged":
        papers = scan_tagged(spark, paths, separator)
    else:
        papers = read_papers(
            spark,
            paths,
            dump_format,
            strict=strict,
            quarantine=get_quarantine_path(table),
        )
    return keyed_table.replace_papers(papers, table, order_by="position")


def ingest_metadata(
    spark: SparkSession,
    paths: Paths,
    dump_format: str,
    table: str,
    *,
    strict: bool = False,
    separator: str | None = None,
) -> DataFrame:
    """Write a typed table with all fields of a dump, one row per record, and return it as read back."""
    quarantine_path = get_quarantine_path(table)
    papers = read_papers(
        spark,
        paths,
        dump_format,
        metadata=True,
        strict=strict,
        quarantine=quarantine_path,
        separator=separator,
    )
    return snapshots.write_table(
        papers.drop("position").withColumnRenamed("id", "paper_id"), table
    )


def apply_puts(
    spark: SparkSession, table: str, puts: DataFrame, initial: str | None = None
) -> DataFrame:
    """Upsert ``puts`` into the keyed table, and return its rows with their ``outcome``.

    Only the files that cover the upserted keys are read and rewritten. If the table does not exist, it is initialized
    from ``initial``. The operation is idempotent: replaying a batch changes no reference lists or timestamps.
    """
    if initial and not snapshots.latest(spark, table):
        merged_df = upsert(keyed_table.read_rows(spark, initial, years=True), puts)
        return keyed_table.write_rows(merged_df, table).drop("pub_year")
    keys = puts_to_rows(puts).select("row_key")
    merged_df, unchanged_df = keyed_table.update_rows(
        spark, table, keys, lambda existing_df: upsert(existing_df, puts)
    )
    return merged_df.unionByName(
        unchanged_df.withColumn("outcome", F.lit("kept"))
    ).drop("pub_year")


def unpack_table(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Copy the keyed table to ``target`` as ``(row_key, refs, ref_count)`` with array-typed refs, and return it."""
    papers = keyed_table.scan_papers(spark, table).withColumnRenamed("id", "row_key")
    return snapshots.write_table(
        papers.withColumn("ref_count", F.size("refs").cast("long")), target
    )


def cut_trial_table(
    spark: SparkSession, table: str, target: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write and return a sample of the keyed table that preserves the closure rates of the sampled papers."""
    return keyed_table.write_rows(
        sample_with_references(keyed_table.read_rows(spark, table), fraction, seed),
        target,
    )

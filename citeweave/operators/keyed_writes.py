"""Keyed writes ("puts"), each of which replaces a paper's entire reference list.

Puts have the schema ``(put_id, row_key, refs, written_at)``. Conflicts are resolved per key by last-write-wins
on ``written_at``. Ties go to the highest ``put_id``, with a null ``put_id`` ranked lowest. The result is
therefore independent of arrival order and idempotent under redelivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.ids import is_present
from citeweave.functions.reference_lists import join_refs, split_refs, without_empty
from citeweave.operators.ordering import add_row_index

_LATEST_ROW_COLUMNS = (
    "row_key",
    "winner.refs_csv",
    "winner.written_at",
    "winner.put_id",
    "pub_year",
)


def puts_to_rows(puts: DataFrame) -> DataFrame:
    """Convert puts to the keyed table's schema, dropping those with a missing key."""
    refs_csv = join_refs(without_empty(F.col("refs"))).alias("refs_csv")
    null_year = F.lit(None).cast("int").alias("pub_year")
    return puts.filter(is_present(F.col("row_key"))).select(
        "row_key", refs_csv, "written_at", "put_id", null_year
    )


def _latest_write_agg(*tie_breakers: str) -> Column:
    return F.max(F.struct("written_at", "put_id", *tie_breakers, "refs_csv")).alias(
        "winner"
    )


def latest_rows(versions: DataFrame) -> DataFrame:
    """Return the latest version per key from rows in the keyed table's schema. Only loaded rows carry ``pub_year``."""
    latest = versions.groupBy("row_key").agg(
        _latest_write_agg(), F.max("pub_year").alias("pub_year")
    )
    return latest.select(*_LATEST_ROW_COLUMNS)


def upsert(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Merge ``puts`` into the keyed table and add each row's ``outcome``: ``inserted``, ``updated`` or ``kept``."""
    incoming = puts_to_rows(puts).withColumn("is_stored", F.lit(False))
    versions = incoming.unionByName(
        existing.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
    )
    merged = versions.groupBy("row_key").agg(
        _latest_write_agg("is_stored"),
        F.max("pub_year").alias("pub_year"),
        F.max("is_stored").alias("was_stored"),
    )
    outcome = (
        F.when(F.col("winner.is_stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*_LATEST_ROW_COLUMNS, outcome.alias("outcome"))


def build_reference_history(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Return ``(row_key, cited, valid_from, valid_to)``, the validity intervals of each reference (SCD type 2).

    ``valid_to`` is null for current references. Versions can be heavily skewed towards one key, so adjacent
    versions are found with a global row index rather than a window partitioned by key.
    """
    rows = existing.filter(is_present(F.col("row_key"))).unionByName(
        puts_to_rows(puts), allowMissingColumns=True
    )
    versions = (
        rows.groupBy("row_key", "written_at")
        .agg(_latest_write_agg())
        .select("row_key", "written_at", "winner.refs_csv")
    )
    versions = add_row_index(versions, ["row_key", "written_at"], "version")

    # Each reference emits +1 at its version and -1 at the next. These cancel out across consecutive versions.
    cited = F.explode(F.array_distinct(split_refs(F.col("refs_csv")))).alias("cited")
    deltas = versions.select("row_key", "version", cited).selectExpr(
        "row_key",
        "cited",
        "inline(array(struct(version, 1 AS step), struct(version + 1 AS version, -1 AS step)))",
    )
    bounds = (
        deltas.groupBy("row_key", "cited", "version")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    # The index after a key's last version belongs to another key, so the left join leaves written_at null.
    timestamped_bounds = bounds.join(
        versions.drop("refs_csv"), ["row_key", "version"], "left"
    )

    # Sorted bounds alternate between start and end, so each consecutive pair forms one interval.
    indexed_bounds = add_row_index(
        timestamped_bounds, ["row_key", "cited", "version"], "bound"
    )
    intervals = indexed_bounds.groupBy(
        "row_key", "cited", F.expr("bound DIV 2").alias("period")
    ).agg(
        F.min("written_at").alias("valid_from"),
        F.expr("max(written_at) FILTER (WHERE step < 0)").alias("valid_to"),
    )
    return intervals.drop("period")

"""Cleaning steps for papers ``(id, refs)`` with string ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.ids import is_present
from citeweave.functions.reference_lists import without_empty
from citeweave.sources.records import VERDICT_OK, validate_ids


def drop_missing_ids(papers: DataFrame) -> DataFrame:
    """Remove the rows whose id is null or empty."""
    return papers.filter(is_present(F.col("id")))


def drop_empty_refs(papers: DataFrame) -> DataFrame:
    """Remove null and empty references. A null list becomes an empty one."""
    return papers.withColumn("refs", without_empty(F.col("refs")))


def normalize_ids(papers: DataFrame, id_type: str, *, strict: bool = True) -> DataFrame:
    """Convert ids and references to ``int`` or ``uuid``, after dropping missing ids and empty references.

    A row with a malformed id or reference fails the job if ``strict``, and is dropped otherwise.
    """
    cleaned = drop_empty_refs(drop_missing_ids(papers))
    validated = validate_ids(cleaned.withColumn("_given_id", F.col("id")), id_type)
    is_valid = F.col("verdict") == VERDICT_OK
    if strict:
        is_valid = F.assert_true(
            is_valid, F.concat("verdict", F.lit(" in paper "), "_given_id")
        ).isNull()
    return validated.filter(is_valid).select(*papers.columns)


def deduplicate_by_id(papers: DataFrame, *order_by: str) -> DataFrame:
    """Keep one row per id, choosing the one with the highest ``order_by`` values.

    Partial aggregation reduces a heavily duplicated id to one row per task before the shuffle.
    """
    value_cols = [name for name in papers.columns if name != "id"]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return papers.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")

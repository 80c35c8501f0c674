"""Batch lookups and range scans over papers ``(id, refs)`` with unique string ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.reference_lists import split_refs
from citeweave.operators.ordering import (
    join_slot_ranges,
    add_row_index,
    add_running_total,
)
from citeweave.operators.skew import salted_lookup_join

PAGE_SIZE = 50


def lookup_papers(papers: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request by ``id`` and add ``is_stored`` and ``refs``. Unknown ids get an empty ``refs``."""
    joined = salted_lookup_join(requests, papers.select("id", "refs"), "id", "left")
    return joined.select(
        *requests.columns,
        F.col("refs").isNotNull().alias("is_stored"),
        F.coalesce("refs", F.array()).alias("refs"),
    )


def get_papers(papers: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return the papers matching a small list of ids. Predicate pushdown lets the scan skip other files."""
    return papers.filter(F.col("id").isin(list(ids)))


def scan_range(
    papers: DataFrame, start: str, limit: int = PAGE_SIZE, *, as_sets: bool = False
) -> DataFrame:
    """Return the first ``limit`` papers with ``id >= start``, in UTF-8 byte order.

    With ``as_sets``, each reference list is deduplicated.
    """
    page = papers.filter(F.col("id") >= start).orderBy("id").limit(limit)
    return page.withColumn("refs", F.array_distinct("refs")) if as_sets else page


def scan_ranges(
    papers: DataFrame, requests: DataFrame, limit: int = PAGE_SIZE, value: str = "refs"
) -> DataFrame:
    """Run ``scan_range`` for each request ``(request_id, start)``, returning ``(request_id, place, id, <value>)``.

    Start keys and stored keys are sorted together. The number of stored keys before a start key gives the
    offset (``slot``) of its page, which avoids comparing each request with the whole table. A null start key
    scans from the first row. The ``value`` column must not contain nulls.
    """
    requests = requests.select("request_id", F.coalesce("start", F.lit("")).alias("id"))
    keys = papers.select("id", value).unionByName(
        requests.select("id").distinct(), allowMissingColumns=True
    )
    is_stored = F.col(value).isNotNull()
    indexed = add_running_total(keys, ["id", is_stored], is_stored.cast("int"), "slot")
    pages = indexed.filter(~is_stored).selectExpr(
        "id", "slot AS first_slot", f"slot + {limit - 1} AS last_slot"
    )
    rows = join_slot_ranges(
        salted_lookup_join(requests, pages, "id").drop("id"), indexed.filter(is_stored)
    )
    return rows.selectExpr(
        "request_id", "int(slot - first_slot + 1) AS place", "id", value
    )


def encode_dense_ids(papers: DataFrame) -> DataFrame:
    """Return ``(id, dense_id, dense_refs)``, numbering all stored and cited ids from 0 in UTF-8 byte order.

    ``dense_refs`` preserves the order and duplicates of ``refs``, and is null for ids that are cited but not stored.
    """
    mentions = papers.select(
        F.col("id").alias("owner"), F.posexplode(F.array_prepend("refs", F.col("id")))
    )
    mentions = mentions.toDF("owner", "place", "id")
    id_mapping = add_row_index(mentions.select("id").distinct(), ["id"], "dense_id")
    # Position 0 holds the paper's own id, so papers without references still get a row.
    ref_struct = F.when(F.col("place") > 0, F.struct("place", "dense_id"))
    encoded_refs = (
        salted_lookup_join(mentions, id_mapping, "id")
        .groupBy(F.col("owner").alias("id"))
        .agg(F.sort_array(F.collect_list(ref_struct))["dense_id"].alias("dense_refs"))
    )
    return id_mapping.join(encoded_refs, "id", "left")


def sample_with_references(
    df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample rows of the keyed table and add the rows they cite, returning ``(row_key, refs_csv, is_drawn)``.

    A paper's closure rate depends only on its own reference list and those of the papers it cites, so sampled
    papers keep their true rates. Taking the ``fraction`` of rows with the lowest key hashes makes the sample
    deterministic and its size exact.
    """
    keys = add_row_index(
        df.select("row_key"), [F.xxhash64("row_key", F.lit(seed)), "row_key"], "lot"
    )
    sampled = df.join(
        keys.filter(F.col("lot") < int(keys.count() * fraction + 0.5)),
        "row_key",
        "left_semi",
    )
    output_keys = sampled.select(
        F.posexplode(F.array_prepend(split_refs(F.col("refs_csv")), F.col("row_key")))
    )
    output_keys = (
        output_keys.toDF("place", "row_key")
        .groupBy("row_key")
        .agg((F.min("place") == 0).alias("is_drawn"))
    )
    return df.select("row_key", "refs_csv").join(output_keys, "row_key")

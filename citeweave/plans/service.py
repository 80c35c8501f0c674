"""Serve batched writes and reads on the keyed table, accessing only the files that each batch needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.keyed_reads import PAGE_SIZE, scan_ranges
from citeweave.operators.skew import salted_lookup_join
from citeweave.plans.loads import apply_puts
from citeweave.sources import keyed_table, snapshots


def serve(
    spark: SparkSession,
    table: str,
    puts: DataFrame,
    requests: DataFrame,
    output: str,
    initial: str | None = None,
) -> DataFrame:
    """Upsert a batch of puts into the table, then run a batch of get and scan requests against it.

    The results are written as the next snapshot of ``output`` and returned as read back. The table update is atomic
    and idempotent, so the call is safe to retry after a failure at any point.
    See ``apply_puts`` for ``initial``.
    """
    apply_puts(spark, table, puts, initial)
    return snapshots.write_table(answer_requests(spark, table, requests), output)


def answer_requests(
    spark: SparkSession, table: str, requests: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return ``(request_id, place, row_key, refs_csv, written_at)`` for each ``(request_id, request_kind, row_key)``.

    A ``get`` returns one row, with null table columns if its key is null or not found. A ``scan`` returns the first
    ``limit`` rows at or after its key, in UTF-8 byte order with a 1-based ``place``; a null key scans from the start.
    Other request kinds are ignored. Only the files that may contain a result are read, once per request kind.
    """
    gets, scans = (
        requests.filter(F.col("request_kind") == kind) for kind in ("get", "scan")
    )
    gets = gets.selectExpr("request_id", "row_key AS id")
    scans = scans.selectExpr("request_id", "row_key AS start")
    get_candidates = _pack_rows_by_key(
        keyed_table.read_candidate_rows_for_keys(spark, table, gets.select("id"))
    )
    scan_candidates = _pack_rows_by_key(
        keyed_table.read_candidate_rows_for_pages(
            spark, table, scans.select("start"), limit
        )
    )
    get_results = salted_lookup_join(gets, get_candidates, "id", "left").selectExpr(
        "request_id", "1 AS place", "row.*"
    )
    return get_results.union(
        scan_ranges(scan_candidates, scans, limit, value="row").select(
            "request_id", "place", "row.*"
        )
    )


def _pack_rows_by_key(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "row_key AS id", "struct(row_key, refs_csv, written_at) AS row"
    )

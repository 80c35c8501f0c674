"""Keyed writes (puts) and table-writing jobs. Each run writes to a new directory under the checkpoint directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from citeweave import session
from citeweave.operators import keyed_writes, papers
from citeweave.operators.adjacency import build_reference_lists
from citeweave.plans import edge_states, loads, ordered_table, service
from citeweave.queries.inputs import (
    CITATION_CTES,
    STORED_CTES,
    VERSION_CTES,
    catalog,
    load_citation_graph,
    get_store_path,
)
from citeweave.sources import filesystem, keyed_table, tables
from citeweave.sources.scratch import new_scratch_path


def _load_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "paper_puts")


def _load_puts_as_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_puts(spark, data_dir).selectExpr("row_key AS id", "refs", "put_id")


def _load_clean_put_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return papers.drop_empty_refs(
        papers.drop_missing_ids(_load_puts_as_papers(spark, data_dir))
    )


def drop_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop puts with a null or empty key."""
    return papers.drop_missing_ids(_load_puts_as_papers(spark, data_dir))


DROP_UNIDENTIFIED_SQL = (
    "SELECT row_key AS id, refs, put_id FROM paper_puts WHERE row_key <> ''"
)


def drop_empty_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null and empty references from each put."""
    return papers.drop_empty_refs(_load_puts_as_papers(spark, data_dir))


DROP_EMPTY_REFS_SQL = """
SELECT row_key AS id, coalesce(list_filter(refs, lambda r: r <> ''), []) AS refs, put_id FROM paper_puts
"""


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate puts by key, keeping the last to arrive."""
    return papers.deduplicate_by_id(_load_clean_put_papers(spark, data_dir), "put_id")


LATEST_PER_ID_SQL = f"""
SELECT * FROM ({DROP_EMPTY_REFS_SQL}) WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY put_id DESC) = 1
"""


def pack_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each put to the keyed table's row format."""
    return keyed_table.pack_refs(_load_clean_put_papers(spark, data_dir))


PACK_REFS_SQL = f"WITH {VERSION_CTES} SELECT row_key, refs_csv FROM versions WHERE put_id IS NOT NULL"


def write_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new keyed table containing the last put for each key."""
    return keyed_table.write_papers(
        _load_clean_put_papers(spark, data_dir),
        new_scratch_path(spark, "papers"),
        "put_id",
    )


def replace_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of a copy of the keyed table from the puts, discarding all existing rows."""
    table_path = new_scratch_path(spark, "papers")
    keyed_table.write_papers(
        keyed_table.scan_papers(spark, get_store_path(data_dir)), table_path
    )
    return keyed_table.replace_papers(
        _load_clean_put_papers(spark, data_dir), table_path, "put_id"
    )


WRITE_PAPERS_SQL = f"""
WITH {VERSION_CTES}
SELECT row_key, arg_max(refs_csv, put_id) AS refs_csv FROM versions WHERE put_id IS NOT NULL GROUP BY row_key
"""
REPLACE_PAPERS_SQL = WRITE_PAPERS_SQL


def upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the puts into a copy of the keyed table and return each row with its outcome."""
    table_path = new_scratch_path(spark, "papers")
    return loads.apply_puts(
        spark, table_path, _load_puts(spark, data_dir), initial=get_store_path(data_dir)
    ).drop("put_id")


UPSERT_STORE_SQL = f"""
WITH {VERSION_CTES}
SELECT row_key, refs_csv, written_at,
    CASE WHEN put_id IS NULL THEN 'kept' WHEN row_key IN (SELECT row_key FROM paper_store) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM winners
"""


_BATCH_NO_EXPR = "CASE WHEN written_at < '2024-03-01' THEN 1 WHEN written_at < '2024-03-31' THEN 2 ELSE 3 END"


def serve_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three batches of puts to one copy of the keyed table, serving all requests after each batch."""
    work_dir = new_scratch_path(spark, "service")
    requests = tables.load(spark, data_dir, "key_requests")
    table_path = filesystem.join(work_dir, "papers")
    output_path = filesystem.join(work_dir, "answers")
    keyed_table.write_rows(
        keyed_table.read_rows(spark, get_store_path(data_dir)),
        table_path,
        session.get_shuffle_partitions(spark),
    )
    responses = []
    for batch_no in (1, 2, 3):
        puts = _load_puts(spark, data_dir).filter(f"{_BATCH_NO_EXPR} = {batch_no}")
        responses.append(
            service.serve(spark, table_path, puts, requests, output_path).selectExpr(
                f"{batch_no} AS batch_no", "*"
            )
        )
    return reduce(DataFrame.union, responses)


SERVE_STORE_REQUESTS_SQL = f"""
WITH {VERSION_CTES},
batches AS (SELECT unnest([1, 2, 3]) AS batch_no),
states AS (
    SELECT * FROM batches JOIN versions ON put_id IS NULL OR {_BATCH_NO_EXPR} <= batch_no
    QUALIFY row_number() OVER (PARTITION BY batch_no, row_key ORDER BY written_at DESC, put_id DESC NULLS LAST) = 1),
asked AS (SELECT batch_no, request_id, request_kind, row_key AS asked_key FROM batches, key_requests)
SELECT a.batch_no, request_id, 1 AS place, row_key, refs_csv, written_at
FROM asked a LEFT JOIN states s ON s.batch_no = a.batch_no AND row_key = asked_key WHERE request_kind = 'get'
UNION ALL
SELECT a.batch_no, request_id, row_number() OVER (PARTITION BY a.batch_no, request_id ORDER BY row_key)::INT AS place,
    row_key, refs_csv, written_at
FROM asked a JOIN states s ON s.batch_no = a.batch_no AND row_key >= coalesce(asked_key, '')
WHERE request_kind = 'scan' QUALIFY place <= 50
"""


def reference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each citation's validity intervals (SCD Type 2) from the stored rows and all puts."""
    return keyed_writes.build_reference_history(
        keyed_table.read_rows(spark, get_store_path(data_dir)),
        _load_puts(spark, data_dir),
    )


REFERENCE_HISTORY_SQL = f"""
WITH {VERSION_CTES},
counted AS (
    SELECT * FROM versions WHERE row_key <> ''
    QUALIFY row_number() OVER (PARTITION BY row_key, written_at ORDER BY put_id DESC NULLS LAST) = 1),
timeline AS (
    SELECT *, row_number() OVER w AS n, lead(written_at) OVER w AS next_at
    FROM counted WINDOW w AS (PARTITION BY row_key ORDER BY written_at)),
listed AS (SELECT DISTINCT row_key, written_at, next_at, n, unnest(string_split(refs_csv, ',')) AS cited FROM timeline),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY row_key, cited ORDER BY n) AS run FROM listed)
SELECT row_key, cited, min(written_at) AS valid_from, last(next_at ORDER BY n) AS valid_to
FROM runs WHERE cited <> '' GROUP BY row_key, cited, run
"""


def incremental_closure_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved edge state table with the puts and return the citations that changed state."""
    work_dir = new_scratch_path(spark, "closure")
    store_path = get_store_path(data_dir)
    table_path = filesystem.join(work_dir, "papers")
    states_path = filesystem.join(work_dir, "states")
    edge_states.save_edge_states(spark, store_path, states_path)
    return edge_states.update_edge_states(
        spark, table_path, _load_puts(spark, data_dir), states_path, initial=store_path
    )


INCREMENTAL_CLOSURE_UPDATE_SQL = f"""
WITH {VERSION_CTES},
sides AS (SELECT 0 AS side, row_key, refs_csv FROM paper_store UNION ALL SELECT 1, row_key, refs_csv FROM winners),
edges AS (
    SELECT DISTINCT * FROM (SELECT side, row_key AS src, unnest(string_split(refs_csv, ',')) AS dst FROM sides)
    WHERE dst <> ''),
pairs AS (
    SELECT DISTINCT x.side, x.src, y.dst, 'closed' AS state
    FROM edges x JOIN edges y ON x.dst = y.src AND x.side = y.side)
SELECT src, dst, coalesce(max(coalesce(state, 'open')) FILTER (side = 0), 'absent') AS state_before,
    coalesce(max(coalesce(state, 'open')) FILTER (side = 1), 'absent') AS state_after
FROM edges LEFT JOIN pairs USING (side, src, dst) GROUP BY src, dst HAVING state_before <> state_after
"""


def unpack_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the keyed table to typed reference arrays."""
    return loads.unpack_table(
        spark, get_store_path(data_dir), new_scratch_path(spark, "papers")
    )


UNPACK_STORE_SQL = (
    f"WITH {STORED_CTES} SELECT id AS row_key, refs, len(refs) AS ref_count FROM stored"
)


def pack_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paper catalog and its citation feed as a keyed table."""
    reference_lists = build_reference_lists(
        load_citation_graph(spark, data_dir),
        catalog(spark, data_dir).selectExpr("paper_id AS id"),
    )
    return keyed_table.write_papers(reference_lists, new_scratch_path(spark, "papers"))


PACK_REFERENCE_LISTS_SQL = f"""
WITH {CITATION_CTES}
SELECT coalesce(paper_id, src)::VARCHAR AS row_key, coalesce(string_agg(dst, ',' ORDER BY dst), '') AS refs_csv
FROM papers FULL JOIN edges ON paper_id = src GROUP BY row_key
"""


def sample_trial_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the keyed table, plus the rows needed to preserve the sampled papers' closure rates."""
    return loads.cut_trial_table(
        spark, get_store_path(data_dir), new_scratch_path(spark, "trial")
    )


def order_store_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the keyed table as 16 files in key order and return each row with its file's key range."""
    sorted_rows = ordered_table.order_table(
        spark, get_store_path(data_dir), new_scratch_path(spark, "table"), files=16
    )
    return sorted_rows.drop("put_id", "pub_year")

"""Read queries over the keyed paper table and its citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import adjacency, keyed_reads, strategies, two_hop
from citeweave.plans import ordered_table
from citeweave.queries.inputs import (
    STORED_CTES,
    STORED_GRAPH_CTES,
    get_store_path,
    load_stored_graph,
    load_stored_papers,
)
from citeweave.sources import keyed_table, tables
from citeweave.sources.scratch import materialize, new_scratch_path


def _load_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    requests = tables.load(spark, data_dir, "key_requests")
    return requests.filter(F.col("request_kind") == kind).select(
        "request_id", "row_key"
    )


def scan_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored papers with their reference lists."""
    return load_stored_papers(spark, data_dir)


SCAN_PAPERS_SQL = f"WITH {STORED_CTES} SELECT id, refs FROM stored"


def unpack_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comma-separated references in ``paper_store`` into typed arrays."""
    return keyed_table.unpack_refs(tables.load(spark, data_dir, "paper_store"))


UNPACK_REFS_SQL = SCAN_PAPERS_SQL


def lookup_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lookup result for each ``get`` request."""
    requests = _load_requests(spark, data_dir, "get").withColumnRenamed("row_key", "id")
    return ordered_table.lookup_papers(
        spark, get_store_path(data_dir), requests
    ).withColumnRenamed("id", "row_key")


LOOKUP_PAPERS_SQL = f"""
WITH {STORED_CTES}
SELECT request_id, row_key, id IS NOT NULL AS is_stored, coalesce(refs, []) AS refs
FROM key_requests LEFT JOIN stored ON id = row_key WHERE request_kind = 'get'
"""


def scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the keyed table in key order, starting at the first non-empty ``scan`` request key."""
    keyed_requests = _load_requests(spark, data_dir, "scan").filter("row_key != ''")
    [start_key] = keyed_requests.agg(F.min_by("row_key", "request_id")).first()
    return keyed_reads.scan_range(load_stored_papers(spark, data_dir), start_key or "")


SCAN_RANGE_SQL = f"""
WITH {STORED_CTES},
request AS (SELECT min_by(row_key, request_id) AS start FROM key_requests WHERE request_kind = 'scan' AND row_key <> '')
SELECT id, refs FROM stored, request WHERE id >= coalesce(start, '') ORDER BY id LIMIT 50
"""


def scan_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of stored papers for each ``scan`` request."""
    requests = _load_requests(spark, data_dir, "scan").withColumnRenamed(
        "row_key", "start"
    )
    return keyed_reads.scan_ranges(
        load_stored_papers(spark, data_dir), requests
    ).withColumnRenamed("id", "row_key")


SCAN_KEY_RANGES_SQL = f"""
WITH {STORED_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY id)::INT AS place, id AS row_key, refs
FROM key_requests r JOIN stored ON id >= coalesce(r.row_key, '') WHERE request_kind = 'scan' QUALIFY place <= 50
"""


def encode_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the keyed table's ids as consecutive integers, keeping the key-to-id mapping."""
    return keyed_reads.encode_dense_ids(
        load_stored_papers(spark, data_dir)
    ).withColumnRenamed("id", "paper_key")


ENCODE_DENSE_IDS_SQL = f"""
WITH {STORED_GRAPH_CTES},
numbered AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS dense_id
    FROM (SELECT id FROM stored UNION SELECT dst FROM mentions)),
lists AS (
    SELECT src AS id, list(dense_id ORDER BY place) AS numbers
    FROM mentions JOIN numbered ON dst = numbered.id GROUP BY src)
SELECT id AS paper_key, dense_id, CASE WHEN refs IS NOT NULL THEN coalesce(numbers, []) END AS dense_refs
FROM numbered LEFT JOIN stored USING (id) LEFT JOIN lists USING (id)
"""


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored reference, including duplicates."""
    return load_stored_graph(spark, data_dir).mentions


EDGES_SQL = f"WITH {STORED_GRAPH_CTES} SELECT src, dst FROM mentions"


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored reference, keyed by the cited paper."""
    return adjacency.reverse_edges(load_stored_graph(spark, data_dir).mentions)


REVERSE_EDGES_SQL = (
    f"WITH {STORED_GRAPH_CTES} SELECT dst AS cited, src AS citing FROM mentions"
)


def store_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored citation with its mention count and first position in the reference list."""
    return adjacency.explode_distinct_edges(load_stored_papers(spark, data_dir))


STORE_EDGES_SQL = f"""
WITH {STORED_GRAPH_CTES}
SELECT src, dst, count(*) AS mention_count, min(place)::INT AS first_place FROM mentions GROUP BY src, dst
"""


def cited_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cited paper's citers in pages of 1,000, which bounds the row size for highly cited papers."""
    return adjacency.build_paged_adjacency_lists(
        load_stored_graph(spark, data_dir), "dst", "citers", page_size=1000
    )


CITED_BY_SQL = f"""
WITH {STORED_GRAPH_CTES}
SELECT dst AS id, page, list(src ORDER BY src) AS citers
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 + 1 AS page FROM mentions)
GROUP BY dst, page
"""


def cited_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cited paper's citers as a single array."""
    citer_lists = adjacency.build_adjacency_lists(
        load_stored_graph(spark, data_dir), "dst", "citers"
    )
    return citer_lists.selectExpr(
        "id AS cited", "citers", "bigint(size(citers)) AS mention_count"
    )


CITED_BY_INDEX_SQL = f"""
WITH {STORED_GRAPH_CTES}
SELECT dst AS cited, list(src ORDER BY src) AS citers, count(*) AS mention_count FROM mentions GROUP BY dst
"""


def two_hop_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each stored paper, the set of papers that its references cite."""
    reach_sets = two_hop.build_two_hop_sets(load_stored_graph(spark, data_dir))
    return reach_sets.selectExpr(
        "id AS row_key", "reach", "bigint(size(reach)) AS reach_size"
    )


TWO_HOP_SETS_SQL = f"""
WITH {STORED_GRAPH_CTES}
SELECT a AS row_key, list(DISTINCT c ORDER BY c) AS reach, count(DISTINCT c) AS reach_size FROM paths GROUP BY a
"""


def two_hop_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop pairs, including duplicates, by looking up each cited paper's reference list."""
    return strategies.two_hop_lookup(
        load_stored_graph(spark, data_dir), load_stored_papers(spark, data_dir)
    )


def two_hop_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same pairs as ``two_hop_lookup`` by sort-merge joining the edges to a bucketed copy of the table."""
    bucketed_rows = ordered_table.bucket_table(
        spark, get_store_path(data_dir), new_scratch_path(spark, "papers")
    )
    return strategies.two_hop_merge(
        load_stored_graph(spark, data_dir), keyed_table.unpack_refs(bucketed_rows)
    )


def two_hop_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same pairs as ``two_hop_lookup`` with one lookup per page of citers."""
    return strategies.two_hop_grouped(
        materialize(cited_by(spark, data_dir)), load_stored_papers(spark, data_dir)
    )


TWO_HOP_LOOKUP_SQL = f"""
WITH {STORED_GRAPH_CTES} SELECT x.src, y.dst FROM mentions x JOIN mentions y ON x.dst = y.src
"""
TWO_HOP_MERGE_SQL = TWO_HOP_GROUPED_SQL = TWO_HOP_LOOKUP_SQL


def close_pairs_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keyed table's closed citations by looking up each two-hop pair in the edges."""
    graph = load_stored_graph(spark, data_dir)
    pairs = strategies.two_hop_lookup(graph, load_stored_papers(spark, data_dir))
    return strategies.close_pairs_lookup(pairs, graph).select("src", "dst")


def close_pairs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keyed table's closed citations by sort-merge joining the two-hop pairs to the edges."""
    graph = load_stored_graph(spark, data_dir)
    return strategies.close_pairs_merge(
        strategies.two_hop_merge(graph, load_stored_papers(spark, data_dir)), graph
    )


CLOSE_PAIRS_LOOKUP_SQL = (
    f"WITH {STORED_GRAPH_CTES} SELECT src, dst FROM flagged WHERE is_closed"
)
CLOSE_PAIRS_MERGE_SQL = CLOSE_PAIRS_LOOKUP_SQL

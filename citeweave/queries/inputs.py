"""Loaders that turn a data directory's tables into operator inputs, and their SQL equivalents.

Each ``*_CTES`` constant is a list of common table expressions for use after ``WITH``.
"""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.graph import CitationGraph
from citeweave.sources import keyed_table, tables


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``papers`` table."""
    return tables.load(spark, data_dir, "papers")


def load_citation_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    """Load the ``citations`` table as a citation graph."""
    return CitationGraph(tables.load(spark, data_dir, "citations"))


def get_store_path(data_dir: str) -> str:
    """Return the path of the keyed table ``paper_store``."""
    return tables.table_path(data_dir, "paper_store")


def load_stored_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table as ``(id, refs)``."""
    return keyed_table.scan_papers(spark, get_store_path(data_dir))


def load_stored_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    """Load the keyed table as a citation graph."""
    return CitationGraph.from_papers(load_stored_papers(spark, data_dir))


def load_dump_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the ``dump_*`` tables as ``(position, file_name, text)``."""
    return tables.load(spark, data_dir, name).toDF("position", "file_name", "text")


# Derives edges, paths, triplets, and closure per edge and per citing paper from a "mentions" CTE.
GRAPH_CTES = """
edges AS (SELECT DISTINCT src, dst FROM mentions),
proper_edges AS (SELECT * FROM edges WHERE src <> dst),
links AS (SELECT src, dst FROM proper_edges UNION SELECT dst, src FROM proper_edges),
paths AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM edges x JOIN edges y ON x.dst = y.src),
triplets AS (SELECT a, b, c FROM paths JOIN edges ON a = src AND c = dst),
flagged AS (SELECT *, EXISTS (FROM triplets WHERE a = src AND c = dst) AS is_closed FROM edges),
by_source AS (
    SELECT src AS paper_id, count(*) FILTER (is_closed) AS closed_edges, count(*) AS total_edges
    FROM flagged GROUP BY src)
"""

CITATION_CTES = f"""
mentions AS (SELECT * FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL),
{GRAPH_CTES}
"""

CATALOG_CTES = """
venues AS (SELECT paper_id, pub_year, nullif(lower(trim(venue, ' ')), '') AS venue FROM papers),
credits AS (
    SELECT DISTINCT paper_id, lower(trim(name, ' ')) AS author
    FROM (SELECT paper_id, unnest(authors) AS name FROM papers) WHERE trim(name, ' ') <> '')
"""

STORED_CTES = """
stored AS (
    SELECT row_key AS id, list_filter(string_split(refs_csv, ','), lambda r: r <> '') AS refs FROM paper_store)
"""

STORED_GRAPH_CTES = f"""
{STORED_CTES},
mentions AS (SELECT id AS src, unnest(refs) AS dst, generate_subscripts(refs, 1) AS place FROM stored),
{GRAPH_CTES}
"""

# All versions of each key, and the latest version per key (last write wins).
VERSION_CTES = """
versions AS (
    SELECT row_key, refs_csv, written_at, NULL::BIGINT AS put_id FROM paper_store
    UNION ALL
    SELECT row_key, coalesce(array_to_string(list_filter(refs, lambda r: r <> ''), ','), ''), written_at, put_id
    FROM paper_puts WHERE row_key <> ''),
winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC, put_id DESC NULLS LAST) = 1)
"""


def build_tagged_ctes(table: str, name: str = "records") -> str:
    """Build CTEs that parse a tagged dump table: ``<name>`` has all blocks, ``last_<name>`` the last per id."""

    def tag_values_sql(tag: str) -> str:
        return (
            f"[line[{len(tag) + 1}:] FOR line IN lines IF starts_with(line, '{tag}')]"
        )

    return rf"""
{name} AS (
    SELECT block_no, lines, {tag_values_sql("#index")}[-1] AS id, list_filter({tag_values_sql("#%")}, lambda r: r <> '') AS refs,
        {tag_values_sql("#*")}[-1] AS title, {tag_values_sql("#@")}[-1] AS authors, {tag_values_sql("#t")}[-1] AS year_text,
        CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') THEN year_text::INT END AS pub_year,
        {tag_values_sql("#c")}[-1] AS venue, {tag_values_sql("#!")}[-1] AS abstract
    FROM (SELECT block_no, string_split_regex(block_text, '\r?\n') AS lines FROM {table})),
last_{name} AS (
    SELECT * FROM {name} WHERE id <> '' QUALIFY block_no = max(block_no) OVER (PARTITION BY id))
"""


INT_RECORD_CTES = f"""
{build_tagged_ctes("dump_int_blocks")},
int_values AS (
    SELECT block_no, id, list_transform([id] || refs,
        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INT) END) AS numbers
    FROM records),
int_records AS (
    SELECT block_no,
        CASE WHEN coalesce(id, '') = '' THEN 'no_id' WHEN numbers[1] IS NULL THEN 'bad_id'
            WHEN list_count(numbers) < len(numbers) THEN 'bad_ref' ELSE 'ok' END AS verdict,
        CASE WHEN verdict = 'ok' THEN numbers[1] END AS paper_id,
        CASE WHEN verdict = 'ok' THEN numbers[2:] END AS refs
    FROM int_values)
"""

JSON_RECORD_CTES = """
objects AS (
    SELECT line_no, doc, doc ->> 'id' AS id, coalesce(json_type(doc, '$.references'), 'NULL') AS refs_type,
        coalesce(list_filter(doc ->> '$.references[*]', lambda r: r <> ''), []) AS refs
    FROM (SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc FROM dump_json_lines)),
records AS (
    SELECT * FROM objects
    WHERE json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND id <> '' AND refs_type IN ('NULL', 'ARRAY')
        AND list_has_all(['VARCHAR', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.references[*]'))),
last_records AS (SELECT * FROM records QUALIFY line_no = max(line_no) OVER (PARTITION BY id)),
uuid_values AS (
    SELECT *, list_transform([id] || refs, lambda t:
        CASE WHEN regexp_full_match(t, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN lower(t) END) AS uuids
    FROM objects),
uuid_records AS (
    SELECT line_no,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN uuids[1] IS NULL THEN 'bad_id'
            WHEN refs_type NOT IN ('NULL', 'ARRAY') OR list_count(uuids) < len(uuids) THEN 'bad_ref'
            ELSE 'ok' END AS verdict,
        CASE WHEN verdict = 'ok' THEN uuids[1] END AS paper_id,
        CASE WHEN verdict = 'ok' THEN uuids[2:] END AS refs
    FROM uuid_values)
"""

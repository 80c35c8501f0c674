"""Validation and cleaning queries for dumps stored as tables, one record per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import tags
from citeweave.operators import dump_audit
from citeweave.operators.papers import normalize_ids
from citeweave.queries.inputs import (
    INT_RECORD_CTES,
    JSON_RECORD_CTES,
    STORED_CTES,
    load_dump_records,
    load_stored_papers,
    build_tagged_ctes,
)
from citeweave.sources import records


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw id and reference values of each tagged record, including empty and duplicate ones."""
    blocks = load_dump_records(spark, data_dir, "dump_string_blocks")
    extracted_df = records.extract_tags(
        blocks, {"ids": tags.ID, "refs": tags.REFERENCE}
    )
    return extracted_df.selectExpr("position AS block_no", "ids", "refs")


EXTRACT_TAGS_SQL = f"""
WITH {build_tagged_ctes("dump_string_blocks")}
SELECT block_no, [line[7:] FOR line IN lines IF starts_with(line, '#index')] AS ids,
    [line[3:] FOR line IN lines IF starts_with(line, '#%')] AS refs
FROM records
"""


def validate_int_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each record in the integer-id dump, with parsed ids for valid records."""
    validated_df = records.parse_tagged(
        load_dump_records(spark, data_dir, "dump_int_blocks"), "int"
    )
    return validated_df.selectExpr(
        "position AS block_no", "verdict", "id AS paper_id", "refs"
    )


VALIDATE_INT_IDS_SQL = f"WITH {INT_RECORD_CTES} SELECT * FROM int_records"


def normalize_int_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the integer-id dump as papers with 32-bit ids."""
    papers = records.filter_valid_records(
        records.parse_tagged(load_dump_records(spark, data_dir, "dump_int_blocks"))
    )
    return normalize_ids(papers.select("id", "refs"), "int", strict=False)


NORMALIZE_INT_IDS_SQL = f"WITH {INT_RECORD_CTES} SELECT paper_id AS id, refs FROM int_records WHERE verdict = 'ok'"


def validate_uuid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each line in the JSON dump, with lowercase UUIDs for valid lines."""
    validated_df = records.parse_json(
        load_dump_records(spark, data_dir, "dump_json_lines"), "uuid"
    )
    return validated_df.selectExpr(
        "position AS line_no", "verdict", "id AS paper_id", "refs"
    )


VALIDATE_UUID_IDS_SQL = f"WITH {JSON_RECORD_CTES} SELECT * FROM uuid_records"


def normalize_uuid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the JSON dump as papers with lowercase UUIDs."""
    papers = records.filter_valid_records(
        records.parse_json(load_dump_records(spark, data_dir, "dump_json_lines"))
    )
    return normalize_ids(papers.select("id", "refs"), "uuid", strict=False)


NORMALIZE_UUID_IDS_SQL = f"""
WITH {JSON_RECORD_CTES} SELECT paper_id AS id, refs FROM uuid_records WHERE verdict = 'ok'
"""


def dump_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each tag is present, empty, missing or repeated in each file of both tagged dumps."""
    int_blocks, string_blocks = (
        load_dump_records(spark, data_dir, f"dump_{name}_blocks").withColumn(
            "dump_name", F.lit(name)
        )
        for name in ("int", "string")
    )
    return dump_audit.profile_tags(
        int_blocks.union(string_blocks), ["dump_name", "file_name"]
    )


DUMP_TAG_PROFILE_SQL = r"""
WITH blocks AS (
    SELECT *, count(*) OVER (PARTITION BY dump_name, file_name) AS file_blocks
    FROM (SELECT 'int' AS dump_name, * FROM dump_int_blocks UNION ALL SELECT 'string', * FROM dump_string_blocks)),
per_block AS (
    SELECT dump_name, file_name, file_blocks, block_no,
        coalesce(nullif(regexp_extract(line, '^#(index|[*@tc%!])'), ''), 'other') AS tag,
        count(*) AS n, count(*) FILTER (regexp_full_match(line, '#(index|[*@tc%!])')) AS bare
    FROM (SELECT *, unnest(string_split_regex(block_text, '\r?\n')) AS line FROM blocks)
    WHERE line <> '' GROUP BY ALL)
SELECT dump_name, file_name, tag, sum(n)::BIGINT AS line_count, sum(bare)::BIGINT AS bare_lines,
    count(*) AS blocks_with, max(file_blocks) - count(*) AS blocks_without, max(n) AS most_per_block
FROM per_block GROUP BY dump_name, file_name, tag
"""


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the string-id dump and the references that deduplication would drop on load."""
    conflicts = dump_audit.find_duplicate_id_conflicts(
        load_dump_records(spark, data_dir, "dump_string_blocks")
    )
    return conflicts.withColumnsRenamed(
        {"id": "paper_id", "kept_position": "kept_block_no"}
    )


REPEATED_ID_CONFLICTS_SQL = f"""
WITH {build_tagged_ctes("dump_string_blocks")},
repeated AS (
    SELECT id, count(*) AS record_count, count(DISTINCT list_sort(list_distinct(refs))) AS version_count,
        list_sort(list_distinct(flatten(list(refs)))) AS all_refs
    FROM records GROUP BY id HAVING count(*) > 1)
SELECT id AS paper_id, record_count, version_count, block_no AS kept_block_no,
    list_filter(all_refs, lambda r: NOT list_contains(refs, r)) AS lost_refs
FROM repeated JOIN last_records USING (id)
"""


def match_dump_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match papers between the integer-id and string-id dumps on title and year."""
    matches = dump_audit.match_editions(
        load_dump_records(spark, data_dir, "dump_int_blocks"),
        load_dump_records(spark, data_dir, "dump_string_blocks"),
    )
    return matches.withColumnsRenamed(
        {"first_id": "int_dump_id", "second_id": "string_dump_id"}
    )


MATCH_DUMP_EDITIONS_SQL = rf"""
WITH {build_tagged_ctes("dump_int_blocks", "ints")}, {build_tagged_ctes("dump_string_blocks", "strings")},
keyed AS (
    SELECT edition, id, regexp_replace(lower(title), '[^\pL\pN]', '', 'g') AS title_key, pub_year
    FROM (SELECT 1 AS edition, * FROM last_ints UNION ALL SELECT 2, * FROM last_strings)
    QUALIFY count(*) OVER (PARTITION BY edition, title_key, pub_year) = 1)
SELECT x.id AS int_dump_id, y.id AS string_dump_id, title_key, pub_year
FROM keyed x JOIN keyed y USING (title_key, pub_year) WHERE x.edition < y.edition AND title_key <> ''
"""


def store_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keyed table rows that a full refresh from the string-id dump would add, remove or change."""
    blocks = load_dump_records(spark, data_dir, "dump_string_blocks")
    return dump_audit.compute_reload_diff(
        blocks, load_stored_papers(spark, data_dir)
    ).withColumnRenamed("id", "row_key")


STORE_RELOAD_DIFF_SQL = f"""
WITH {build_tagged_ctes("dump_string_blocks")}, {STORED_CTES},
sides AS (
    SELECT id, CASE WHEN s.id IS NULL THEN 'added' WHEN d.id IS NULL THEN 'removed' ELSE 'changed' END AS kind,
        list_distinct(coalesce(d.refs, [])) AS fresh, list_distinct(coalesce(s.refs, [])) AS stale
    FROM last_records d FULL JOIN stored s USING (id))
SELECT id AS row_key, kind AS change_kind, len(fresh) - len(list_intersect(fresh, stale)) AS refs_gained,
    len(stale) - len(list_intersect(fresh, stale)) AS refs_lost
FROM sides WHERE kind <> 'changed' OR refs_gained + refs_lost > 0
"""

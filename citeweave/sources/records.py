"""Parse raw dump records into typed papers, with a validation status for each record.

The parsers take a DataFrame with a ``text`` column, keep its columns, and add ``verdict``, ``id`` and ``refs``.
``verdict`` is the first matching status of ``bad_json``, ``no_id``, ``bad_id``, ``bad_ref`` and ``ok``; ``id``
and ``refs`` are null unless it is ``ok``. Empty references are dropped, order and duplicates are preserved, and
values are not trimmed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import ids, json_values, tags

ID_TYPES = {"string": None, "int": ids.as_int_id, "uuid": ids.as_uuid}
METADATA_COLUMNS = ("title", "authors", "pub_year", "venue", "abstract")
VERDICT_OK = "ok"
VERDICT_NO_ID = "no_id"


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once per row.

    Predicate pushdown inlines a projected expression into every filter that references its column, which would
    parse each record several times. A generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def extract_tags(blocks: DataFrame, tags_by_column: Mapping[str, str]) -> DataFrame:
    """For each ``{column: tag}``, add a column with the values of all ``text`` lines that start with the tag."""
    return _with_columns_evaluated_once(
        blocks,
        {name: tags.values(F.col("text"), tag) for name, tag in tags_by_column.items()},
    )


def parse_tagged(
    blocks: DataFrame, id_type: str = "string", *, metadata: bool = False
) -> DataFrame:
    """Parse tagged records. If a single-valued tag repeats, its last value is used; unrecognized lines are ignored."""
    text = F.col("text")
    records_df = _with_columns_evaluated_once(
        blocks,
        {
            "id": tags.last_tag_value(text, tags.ID),
            "refs": tags.extract_references(text),
        },
    )
    if metadata:
        records_df = records_df.withColumns(
            {
                "title": tags.last_tag_value(text, tags.TITLE),
                "authors": tags.last_tag_value(text, tags.AUTHORS),
                "pub_year": tags.extract_publication_year(text),
                "venue": tags.last_tag_value(text, tags.VENUE),
                "abstract": tags.last_tag_value(text, tags.ABSTRACT),
            }
        )
    return validate_ids(records_df, id_type)


def parse_json(
    lines: DataFrame, id_type: str = "string", *, metadata: bool = False
) -> DataFrame:
    """Parse JSON lines. Integer ids are cast to strings, and metadata fields of the wrong type become null."""
    fields = [
        "id",
        "references",
        *(["title", "authors", "year", "venue", "abstract"] if metadata else []),
    ]
    json_df = _with_columns_evaluated_once(
        lines, {"_object": json_values.parse_object(F.col("text"), fields)}
    )
    record = F.col("_object")
    columns = {
        "id": json_values.as_id(record["id"]),
        "refs": json_values.as_id_array(record["references"]),
        "_is_object": record.isNotNull(),
        "_has_id": record["id"].isNotNull(),
    }
    if metadata:
        columns |= {
            "title": json_values.as_text(record["title"]),
            "authors": json_values.as_text_array(record["authors"]),
            "pub_year": json_values.as_int(record["year"]),
            "venue": json_values.as_text(record["venue"]),
            "abstract": json_values.as_text(record["abstract"]),
        }
    parse_error = F.when(F.expr("NOT _is_object"), "bad_json").when(
        F.expr("_has_id AND id IS NULL"), "bad_id"
    )
    records_df = (
        _with_columns_evaluated_once(json_df, columns)
        .withColumn("_fault", parse_error)
        .drop("_object", "_is_object", "_has_id")
    )
    return (
        validate_ids(records_df, id_type)
        .withColumn("verdict", F.coalesce("_fault", "verdict"))
        .drop("_fault")
    )


def validate_ids(papers_df: DataFrame, id_type: str) -> DataFrame:
    """Convert string ``id`` and ``refs`` to ``id_type`` and add the ``verdict`` column.

    Integers are compared by value and UUIDs in lowercase. Null ``refs`` indicate an unparseable reference list.
    """
    if id_type not in ID_TYPES:
        raise ValueError(
            f"Unknown id type {id_type!r}; choose one of {', '.join(ID_TYPES)}."
        )
    paper_id, refs = F.col("id"), F.col("refs")
    has_bad_ref = refs.isNull()
    if convert_id := ID_TYPES[id_type]:
        papers_df = _with_columns_evaluated_once(
            papers_df,
            {"_id": convert_id(paper_id), "_refs": F.transform(refs, convert_id)},
        )
        paper_id, refs = F.col("_id"), F.col("_refs")
        has_bad_ref |= F.exists(refs, F.isnull)
    verdict = F.when(~ids.is_present(F.col("id")), VERDICT_NO_ID).when(
        paper_id.isNull(), "bad_id"
    )
    validated_df = papers_df.withColumn(
        "verdict", verdict.when(has_bad_ref, "bad_ref").otherwise(VERDICT_OK)
    )
    is_valid = F.col("verdict") == VERDICT_OK
    return validated_df.withColumns(
        {"id": F.when(is_valid, paper_id), "refs": F.when(is_valid, refs)}
    ).drop("_id", "_refs")


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Keep the records whose verdict is ``ok`` and drop the ``verdict`` and raw ``text`` columns."""
    return records_df.filter(F.col("verdict") == VERDICT_OK).drop("verdict", "text")

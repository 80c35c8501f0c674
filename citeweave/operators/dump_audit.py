"""Profiling and data quality checks to run on a dump before loading it.

The functions take tagged records ``(position, text)``, where a greater position means later in the dump.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import tags
from citeweave.operators.papers import deduplicate_by_id
from citeweave.sources.records import filter_valid_records, parse_tagged
from citeweave.sources.scratch import materialize


def profile_tags(records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count how often each tag is present, empty, missing and repeated, for each group in which it occurs.

    Lines without a known tag prefix count as ``other``. All counts are computed per record and combined
    in a single aggregation, so only one row per group and task is shuffled.
    """
    tag_names = [*tags.ALL_TAGS, "other"]
    value_cols = {
        f"_rests{n}": tags.values(F.col("text"), tag)
        for n, tag in enumerate(tags.ALL_TAGS)
    }
    parsed = records.withColumns(
        {**value_cols, "_line_total": F.size(tags.split_lines(F.col("text")))}
    )
    line_counts = [F.size(column) for column in value_cols]
    line_counts.append(F.col("_line_total") - sum(line_counts))
    empty_counts = [
        F.size(column) - F.size(F.array_remove(column, "")) for column in value_cols
    ] + [F.lit(0)]
    tag_stats = [
        F.struct(
            F.lit(tag).alias("tag"),
            F.sum(line_count).alias("line_count"),
            F.sum(empty_count).alias("bare_lines"),
            F.count_if(line_count > 0).alias("blocks_with"),
            F.count_if(line_count == 0).alias("blocks_without"),
            F.max(line_count).cast("long").alias("most_per_block"),
        )
        for tag, line_count, empty_count in zip(tag_names, line_counts, empty_counts)
    ]
    profile = parsed.groupBy(*group_by).agg(F.array(*tag_stats).alias("tallies"))
    return profile.select(*group_by, F.inline("tallies")).filter("line_count > 0")


def find_duplicate_id_conflicts(records: DataFrame) -> DataFrame:
    """Return ``(id, record_count, version_count, kept_position, lost_refs)`` for each duplicate id.

    A version is a distinct reference set. ``lost_refs`` are the references that a load would drop by
    deduplicating to the last record.
    """
    papers = filter_valid_records(parse_tagged(records))
    by_version = papers.groupBy(
        "id", F.sort_array(F.array_distinct("refs")).alias("refs")
    )
    versions = materialize(
        by_version.agg(
            F.count("*").alias("record_count"), F.max("position").alias("position")
        )
    )
    id_stats = versions.groupBy("id").agg(
        F.sum("record_count").alias("record_count"),
        F.count("*").alias("version_count"),
        F.max("position").alias("kept_position"),
    )
    duplicates = id_stats.filter("record_count > 1")
    # A reference is lost if and only if the last record containing it is not the retained record.
    last_ref_positions = (
        versions.select("id", "position", F.explode_outer("refs").alias("ref"))
        .groupBy("id", "ref")
        .agg(F.max("position").alias("position"))
    )
    lost_ref = F.when(F.col("position") < F.col("kept_position"), F.col("ref"))
    return (
        duplicates.join(last_ref_positions, "id")
        .groupBy(*duplicates.columns)
        .agg(F.sort_array(F.collect_list(lost_ref)).alias("lost_refs"))
    )


def match_editions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply ``match_papers`` to two editions of a dump, each deduplicated to the last record per id."""
    editions = (
        filter_valid_records(parse_tagged(records, metadata=True))
        for records in (first, second)
    )
    metadata_dfs = (
        papers.select("id", "position", "title", "pub_year") for papers in editions
    )
    return match_papers(
        *(deduplicate_by_id(papers, "position") for papers in metadata_dfs)
    )


def match_papers(first: DataFrame, second: DataFrame) -> DataFrame:
    """Match two sets of papers ``(id, title, pub_year)``, returning ``(first_id, second_id, title_key, pub_year)``.

    The join key is the year and the normalized title (lowercase, letters and numbers only). A key shared by
    several papers in the same set is ambiguous and is excluded.
    """

    def get_unique_match_keys(papers: DataFrame, id_alias: str) -> DataFrame:
        keyed = papers.withColumn(
            "title_key", F.regexp_replace(F.lower("title"), r"[^\p{L}\p{N}]+", "")
        )
        by_key = keyed.filter("title_key != '' AND pub_year IS NOT NULL").groupBy(
            "title_key", "pub_year"
        )
        return by_key.agg(
            F.min("id").alias(id_alias), F.count("*").alias("holders")
        ).filter("holders = 1")

    matched = get_unique_match_keys(first, "first_id").join(
        get_unique_match_keys(second, "second_id"), ["title_key", "pub_year"]
    )
    return matched.select("first_id", "second_id", "title_key", "pub_year")


def compute_reload_diff(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Diff the dump against the stored papers, returning ``(id, change_kind, refs_gained, refs_lost)``.

    ``change_kind`` is ``added``, ``removed`` or ``changed``. Reference lists are compared as sets.
    """
    incoming = deduplicate_by_id(
        filter_valid_records(parse_tagged(records)).select("id", "position", "refs"),
        "position",
    )
    joined = incoming.selectExpr("id", "refs AS new").join(
        stored.selectExpr("id", "refs AS old"), "id", "full"
    )
    new_refs = F.coalesce("new", F.array())
    old_refs = F.coalesce("old", F.array())
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff = joined.select(
        "id",
        change_kind.alias("change_kind"),
        F.size(F.array_except(new_refs, old_refs)).cast("long").alias("refs_gained"),
        F.size(F.array_except(old_refs, new_refs)).cast("long").alias("refs_lost"),
    )
    return diff.filter("change_kind != 'changed' OR refs_gained + refs_lost > 0")

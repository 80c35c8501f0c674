"""Line-level deduplication: remove repeated runs of lines using a suffix array over the corpus's line hashes."""

from itertools import accumulate, groupby
from math import ceil

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import wrap_row, document_key, unwrap_row
from citeweave.llm.suffix_array import (
    longest_previous_factors,
    build_suffix_array,
    find_frequent_symbol_positions,
)
from citeweave.sources.scratch import materialize

# A run with at least this many characters is treated as a true duplicate, even if it occurs only twice.
_MIN_SIGNIFICANT_CHARS = 50
_CLEANED_SCHEMA = "text string, removed_lines long, removed_runs array<struct<first_line: long, end_line: long>>"
_CLEANED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_lines": pa.int64(),
        "removed_runs": pa.list_(
            pa.struct({"first_line": pa.int64(), "end_line": pa.int64()})
        ),
    }
)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int | None = None,
    min_documents: int = 5,
    min_share: float = 1e-5,
) -> DataFrame:
    """Remove later copies of each maximal repeated run of at least ``min_lines`` lines, ignoring coincidental matches.

    A line containing a letter or digit is boilerplate if it occurs in at least ``min_documents`` documents and at
    least a ``min_share`` fraction of all documents. Boilerplate is removed regardless of its character count. Rarer
    lines and punctuation-only lines, such as a closing brace, are removed only in runs of 50 characters or more.
    If ``min_chars`` is set, frequency is ignored and only runs with at least that many characters are removed.

    Documents are ordered by id, and the first occurrence of every line is kept. Repeats within a document also
    count. Texts are split on line feeds, and lines are stripped of surrounding whitespace before being compared
    and measured. Blank lines are skipped during matching and removed only from inside a run.

    Returns every row with the cleaned ``text``, the ``removed_lines`` count, and ``removed_runs (first_line,
    end_line)`` as zero-based, end-exclusive ranges in the original text. A text with all lines removed becomes
    empty; null and blank texts are unchanged. Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text are treated as one document and get the same result. Run length is unbounded.
    Other columns pass through unless an output column has the same name, and an empty input returns no rows.
    """
    line_hashes_df = docs.select(
        document_key(), F.arrow_udf(_hash_lines, "array<binary>")("text").alias("lines")
    )
    ordered_df = (
        line_hashes_df.dropDuplicates(["key"])
        .orderBy("key")
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    corpus_df = materialize(ordered_df)
    sequences_df = corpus_df.selectExpr("sequence", "lines AS symbols")
    suffixes = build_suffix_array(sequences_df)

    # Among matches that end at the same line, only the longest is maximal.
    matches_df = longest_previous_factors(sequences_df, suffixes=suffixes).repartition(
        "sequence"
    )
    maximal_df = matches_df.groupBy("sequence", F.expr("offset + length AS end")).agg(
        F.min("offset").alias("first")
    )
    runs_df = maximal_df.groupBy("sequence").agg(
        F.sort_array(F.collect_list(F.array("first", "end"))).alias("runs")
    )
    common_lines = find_frequent_symbol_positions(
        suffixes, max(min_documents, ceil(min_share * corpus_df.count()))
    ).groupBy("sequence")
    runs_df = runs_df.join(
        common_lines.agg(F.collect_list("offset").alias("common")), "sequence", "left"
    )
    runs_df = materialize(
        runs_df.join(corpus_df.select("sequence", "key"), "sequence").select(
            "key", "runs", "common"
        )
    )

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(
        texts: pa.Array, runs: pa.Array, common_offsets: pa.Array
    ) -> pa.Array:
        results = (
            _remove_runs(
                text.as_py(),
                doc_runs.as_py(),
                set(offsets.as_py() or ()),
                min_lines,
                min_chars,
            )
            for text, doc_runs, offsets in zip(texts, runs, common_offsets)
        )
        return pa.array(results, _CLEANED_ARROW_TYPE, size=len(texts))

    joined_df = wrap_row(docs, document_key()).join(runs_df, "key", "left")
    # Without inline(), a downstream filter would re-evaluate the UDF on every text in a second Python worker.
    cleaned_df = joined_df.select(
        "row", F.inline(F.array(clean_texts("row.text", "runs", "common")))
    )
    return unwrap_row(cleaned_df, "text", "removed_lines", "removed_runs")


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return a 128-bit hash of each non-blank line in each text."""
    stripped_lines = (
        map(str.strip, (text.as_py() or "").split("\n")) for text in texts
    )
    hashes = [
        [xxhash.xxh3_128_digest(line.encode()) for line in lines if line]
        for lines in stripped_lines
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _remove_runs(
    text: str | None,
    runs: list[list[int]] | None,
    common_offsets: set[int],
    min_lines: int,
    min_chars: int | None,
) -> tuple:
    if not runs:
        return text, 0, []
    lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    cumulative_chars = list(
        accumulate((len(lines[i].strip()) for i in non_blank_indices), initial=0)
    )
    common_offsets = {
        offset
        for offset in common_offsets
        if any(map(str.isalnum, lines[non_blank_indices[offset]]))
    }
    char_threshold, duplicate_runs = (
        _MIN_SIGNIFICANT_CHARS if min_chars is None else min_chars
    ), []
    for start, end in runs:
        if cumulative_chars[end] - cumulative_chars[start] >= char_threshold:
            duplicate_runs.append((start, end))
        elif min_chars is None:
            duplicate_runs += _find_common_spans(start, end, common_offsets)
    spans = [
        (non_blank_indices[start], non_blank_indices[end - 1] + 1)
        for start, end in duplicate_runs
        if end - start >= min_lines
    ]

    # Runs can overlap, so a span from one run may be fully contained in another.
    kept_lines, removed_spans, cursor = [], [], 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > cursor:
            kept_lines += lines[cursor:start]
            removed_spans.append((start, end))
            cursor = end
    kept_lines += lines[cursor:]
    return "\n".join(kept_lines), len(lines) - len(kept_lines), removed_spans


def _find_common_spans(
    start: int, end: int, common_offsets: set[int]
) -> list[tuple[int, int]]:
    """Return the maximal spans within ``[start, end)`` whose lines are all in ``common_offsets``."""
    offset_groups = (
        list(offsets)
        for is_common, offsets in groupby(
            range(start, end), common_offsets.__contains__
        )
        if is_common
    )
    return [(offsets[0], offsets[-1] + 1) for offsets in offset_groups]

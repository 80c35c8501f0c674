"""Spelling variant detection: map each corpus word to a much more frequent word at edit distance 1, if one exists."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm.arrays import run_start_mask, to_list_array
from citeweave.llm.rows import balanced_join
from citeweave.llm.trie import find_one_edit_pairs
from citeweave.llm.words import cut, iter_text_slices, utf8_buffer
from citeweave.sources.scratch import WorkingTable, materialize

# UTF-8 encodes U+00C0 to U+00FF as this lead byte followed by one continuation byte.
_LATIN_1_LEAD_BYTE = 0xC3


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lowercased. Texts are not truncated, null and empty
    texts produce no rows, and duplicate input rows are not deduplicated.
    """

    @F.arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_letter_runs(texts[batch], min_length)
                for batch in iter_text_slices(texts)
            ]
        )

    return docs.select("doc_id", F.explode(split_words("text")).alias("word"))


def _extract_letter_runs(texts: pa.Array, min_length: int) -> pa.Array:
    buffer, offsets = utf8_buffer(texts)
    data = np.frombuffer(bytes(buffer).lower(), np.uint8)
    is_lead_byte = data == _LATIN_1_LEAD_BYTE
    is_letter = (
        (data >= ord("a")) & (data <= ord("z"))
        | is_lead_byte
        | np.roll(is_lead_byte, 1)
    )
    is_boundary = np.append(run_start_mask(is_letter), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(
        boundaries - np.searchsorted(np.flatnonzero(is_lead_byte), boundaries)
    )
    word_indices = np.flatnonzero(is_letter[boundaries[:-1]] & (lengths >= min_length))
    return to_list_array(
        cut(data.data, boundaries).take(word_indices).cast(pa.string()),
        np.searchsorted(boundaries[word_indices], offsets),
    )


def build_vocabulary(
    words: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return ``(word, n)`` for non-null words with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(vocabulary: DataFrame, ratio: float = 10) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for every word in ``vocabulary (word, n)``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` is a
    word's neighbour count. ``form`` is its most frequent neighbour (ties go to the smallest in code point order),
    provided that neighbour is at least ``ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` identifies the group: it is the end of the chain of forms, or the word itself if it has no form.

    Rows with a null word or without a positive count are dropped, and counts of duplicate words are summed. Words
    may be empty or of any length, other columns are ignored, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            f"ratio must exceed 1, or forms could run in circles; it is {ratio}"
        )
    with session.temporary_settings(
        vocabulary.sparkSession, session.SHUFFLE_CLEANUP_CONF
    ):
        words = materialize(
            vocabulary.filter("word IS NOT NULL AND n > 0")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        neighbours = find_one_edit_pairs(words).selectExpr(
            "stack(2, word, other, other, word) AS (word, other)"
        )
        # Neighbours per word are bounded by alphabet size and word length, and too scattered for map-side aggregation.
        by_word = (
            neighbours.join(words.toDF("other", "other_n"), "other")
            .repartition("word")
            .groupBy("word")
        )
        top_neighbours = by_word.agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-other_n, other, other_n)) AS best"),
        )
        accepted_form = F.when(
            F.col("best.other_n") >= F.col("n") * ratio, F.col("best")
        )
        word_forms = (
            words.join(top_neighbours, "word", "left")
            .withColumn("best", accepted_form)
            .selectExpr(
                "word",
                "best.other AS form",
                "nvl(best.other, word) AS root",
                "n",
                "nvl(n_near, 0) AS n_near",
                "best.other_n AS form_n",
            )
        )
        return _resolve_roots(word_forms)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping, doubling the distance covered per iteration until convergence."""
    word_forms = materialize(word_forms)
    variants = WorkingTable(
        word_forms.filter("form IS NOT NULL").withColumn("has_moved", F.lit(True))
    )
    while not variants.frame.filter("has_moved").isEmpty():
        next_roots = variants.frame.selectExpr("word AS root", "root AS onward")
        joined = balanced_join(variants.frame, next_roots, ["root"], ["word"], "left")
        updates = {
            "root": F.coalesce("onward", "root"),
            "has_moved": F.col("onward").isNotNull(),
        }
        variants = variants.replaced_by(joined.withColumns(updates).drop("onward"))
    return word_forms.filter("form IS NULL").unionByName(
        variants.frame.drop("has_moved")
    )

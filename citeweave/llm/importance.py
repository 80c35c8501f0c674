"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two generative models, bags of hashed unigrams and bigrams, are fitted to the target text and to the raw
corpus. A document's importance weight is the ratio of its likelihoods under the two models. Taking the top k log
weights after adding Gumbel noise samples k documents without replacement in proportion to those weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.arrays import row_sums, splitmix64
from citeweave.llm.rows import uniform
from citeweave.llm.words import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    iter_text_slices,
    token_hashes,
)
from citeweave.operators.ordering import add_row_index
from citeweave.sources.scratch import WorkingTable


def resample(
    raw: DataFrame,
    target: DataFrame,
    fraction: float,
    *,
    buckets: int = 1 << 16,
    smoothing: float = 1.0,
    common_length: int | None = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample a ``fraction`` of the ``raw`` documents so that the sample resembles the texts in ``target``.

    Returns ``(doc_id, n_tokens, log_weight, gumbel_key, rank, kept)`` for every row of ``raw``. Ranks start
    at 1, and the top ``round(fraction * rows)`` are kept. Texts are scanned but never shuffled.

    A likelihood ratio scales with text length, so each log weight is normalized to ``common_length`` tokens;
    None disables this. ``smoothing`` is the average pseudocount per bucket added to the target model, distributed
    according to the raw model. With an empty target all weights are therefore 1, and the sample is uniform.

    Null and blank texts have a null weight, rank last and are never kept. Ties are broken by ascending id, nulls
    last. Duplicate rows are each counted and get consecutive ranks. Texts are never truncated, other columns
    are ignored, and an empty corpus produces no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be from 0 to 1, not {fraction}")
    log_ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(raw, buckets), smoothing
    )
    noise = -F.log(-F.log(uniform(seed, "doc_id", "text")))
    scored = raw.select(
        "doc_id",
        noise.alias("noise"),
        _importance_weight(raw, log_ratios).alias("sums"),
    )
    n_tokens = F.col("sums.n_tokens")
    log_weight = F.col("sums.log_ratio")
    log_weight = F.when(
        n_tokens > 0,
        log_weight * common_length / n_tokens if common_length else log_weight,
    )
    gumbel_key = (log_weight + F.col("noise")).alias("gumbel_key")
    sort_keys = WorkingTable(
        scored.select("doc_id", n_tokens, log_weight.alias("log_weight"), gumbel_key)
    )
    sample_size = round(fraction * sort_keys.frame.count())
    ranked = add_row_index(
        sort_keys.frame,
        [F.desc_nulls_last("gumbel_key"), F.asc_nulls_last("doc_id")],
        "rank",
    )
    sort_keys.discard()
    return ranked.withColumns(
        {
            "rank": F.col("rank") + 1,
            "kept": (F.col("rank") < sample_size) & (F.col("n_tokens") > 0),
        }
    )


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                totals += np.bincount(
                    _hash_ngrams(batch["text"][text_slice], buckets)[0].ravel(),
                    minlength=buckets,
                )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of target-model probability to raw-model probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target = target_counts + smoothing * len(raw_probs) * raw_probs
    return np.log(target / target.sum() / raw_probs)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two rows of bucket ids (for each token and the bigram ending in it) and each text's offsets."""
    tokens, offsets = token_hashes(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    previous_tokens = np.insert(tokens, 0, 0)
    previous_tokens[offsets] = 1
    hashes = np.stack([tokens, splitmix64(previous_tokens[:-1]) + tokens])
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    ), offsets


def _importance_weight(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("n_tokens long, log_ratio double")
    def score_texts(texts: pa.Array) -> pa.Array:
        n_tokens = np.zeros(len(texts), np.int64)
        sums = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts):
            ngrams, offsets = _hash_ngrams(texts[text_slice], len(model.value))
            n_tokens[text_slice], sums[text_slice] = np.diff(offsets), row_sums(
                model.value[ngrams].sum(axis=0), offsets
            )
        return pa.StructArray.from_arrays([n_tokens, sums], ["n_tokens", "log_ratio"])

    return score_texts("text")

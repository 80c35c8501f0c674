"""Language identification: train on a bounded sample of labelled documents, then score each document's full text."""

import pickle
from collections import Counter
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.language_model import (
    Bag,
    LanguageModel,
    iter_subword_bags,
    calibrate,
    fit,
)
from citeweave.llm.rows import wrap_row, first_row_per_key, unwrap_row, uniform
from citeweave.llm.words import iter_text_slices

UNDETERMINED = "und"

# Each sampled document is augmented with one excerpt of each of these lengths, to provide short-text examples.
_EXCERPT_LENGTHS = (16, 32, 64, 128, 256)
_CALIBRATION_MODULUS = 5
_SLICE_BYTES = 1 << 23

Examples = tuple[list[Bag], list[str]]


def train(
    labelled_df: DataFrame,
    *,
    max_documents: int = 4000,
    error_cost: float = 2.0,
    dimensions: int = 16,
    epochs: int = 3,
    rate: float = 2.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of up to ``max_documents`` rows, balanced across languages.

    Allow about a thousand documents per language. Sampling is deterministic given the texts and ``seed``. A fifth
    of the sample is held out to calibrate the scores and the rejection threshold. ``error_cost`` is the cost of
    accepting a wrong prediction relative to rejecting a correct one.

    Sampled texts are never truncated: each is reduced to its subword counts, and a single task trains on those.
    Rows with a null label or no letters are dropped, and duplicate texts count once.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    counts_df = (
        labelled_df.filter(_has_letter())
        .groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
    )
    counts = dict(counts_df.limit(max_documents + 1).collect())
    if len(counts) > max_documents:
        raise ValueError(
            f"There are more languages than max_documents ({max_documents})."
        )
    sample_fractions = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit([max_documents / len(counts) / count for count in counts.values()]).cast(
            "array<double>"
        ),
    )
    sampled_df = labelled_df.withColumn(
        "draw", uniform(seed, "text") / sample_fractions[F.col("lang")]
    ).filter("draw < 1")
    excerpts = F.array(
        *(_random_excerpt(length, seed) for length in _EXCERPT_LENGTHS)
    ).alias("excerpts")
    examples_df = first_row_per_key(
        sampled_df.filter(_has_letter()), "draw", "lang"
    ).select("draw", "lang", _full_text_bag(), excerpts)
    fit_model = partial(fit, dimensions=dimensions, epochs=epochs, rate=rate, seed=seed)

    def fit_and_calibrate(table: pa.Table) -> pa.Table:
        train_set, calibration_set = _split_examples(table, max_documents)
        return pa.table(
            {
                "model": [
                    pickle.dumps(
                        vars(
                            calibrate(
                                fit_model(*train_set), *calibration_set, error_cost
                            )
                        )
                    )
                ]
            }
        )

    # Only about max_documents distinct texts pass the draw < 1 filter, so this single group is bounded in size.
    models = (
        examples_df.groupBy().applyInArrow(fit_and_calibrate, "model binary").collect()
    )
    return (
        LanguageModel(**pickle.loads(models[0].model)) if models else fit_model([], [])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full text.

    A text is rejected if its score is below the model's threshold; ``lang_pred`` still holds the top prediction.
    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. A model trained without
    labels predicts ``und`` for every text and rejects only null or letterless ones. Ties go to the language that
    sorts first. Rows are scored independently with no shuffle, so duplicates get the same result. Other columns
    pass through unless an output column has the same name, and an empty input returns no rows.
    """
    scored_df = wrap_row(
        docs,
        _has_letter().alias("has_letter"),
        _predict_language(docs, model).alias("guess"),
    )
    has_prediction = F.col("has_letter") & F.lit(bool(model.languages))
    predictions_df = scored_df.select(
        "row",
        F.when(has_prediction, F.col("guess.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(has_prediction, F.col("guess.score")).otherwise(0.0).alias("score"),
        F.when(has_prediction, F.col("guess.score") < model.threshold)
        .otherwise(~F.col("has_letter"))
        .alias("rejected"),
    )
    return unwrap_row(predictions_df, "lang_pred", "score", "rejected")


def _split_examples(sample: pa.Table, max_documents: int) -> tuple[Examples, Examples]:
    """Split the ``max_documents`` rows with the lowest ``draw`` into training and calibration sets."""
    indices = pc.sort_indices(sample, [("draw", "ascending"), ("lang", "ascending")])[
        :max_documents
    ]
    excerpt_bags = iter_subword_bags(
        sample["excerpts"].take(indices).combine_chunks().flatten()
    )
    train_set = ([], [])
    calibration_set = ([], [])
    lang_counts = Counter()
    for row, lang in zip(indices.to_pylist(), sample["lang"].take(indices).to_pylist()):
        lang_counts[lang] += 1
        bags, labels = (
            train_set if lang_counts[lang] % _CALIBRATION_MODULUS else calibration_set
        )
        bags += [
            Bag.from_bytes(**sample["whole"][row].as_py()),
            *islice(excerpt_bags, len(_EXCERPT_LENGTHS)),
        ]
        labels += [lang] * (len(bags) - len(labels))
    return train_set, calibration_set


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _full_text_bag() -> Column:
    @F.arrow_udf("buckets binary, counts binary")
    def count_subwords(texts: pa.Array) -> pa.Array:
        serialized_bags = [bag.to_bytes() for bag in iter_subword_bags(texts)]
        return pa.array(
            serialized_bags, pa.struct({"buckets": pa.binary(), "counts": pa.binary()})
        )

    return count_subwords("text").alias("whole")


def _random_excerpt(length: int, seed: int) -> Column:
    num_starts = F.greatest(F.length("text") - length + 1, F.lit(1))
    return F.substring(
        "text", (uniform(seed + length, "text") * num_starts).cast("int") + 1, length
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return_type = "struct<language: string, score: double>"
    if not model.languages:
        return F.lit(None).cast(return_type)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(return_type)
    def predict(texts: pa.Array) -> pa.Array:
        classifier = LanguageModel(**broadcast_model.value)
        label_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            probabilities = classifier.probabilities(*classifier.logits(texts[chunk]))
            label_ids[chunk], scores[chunk] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(classifier.languages).take(label_ids), scores],
            ["language", "score"],
        )

    return predict("text")

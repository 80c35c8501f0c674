"""Tests for language identification."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm import language, queries
from citeweave.llm.language_model import iter_subword_bags
from tests.llm.corpora import documents, make_edge_case_records, generate_text
from tests.support import get_physical_plan, rows


def make_labelled_documents(rng, num_docs, num_words, wrong=0.0):
    languages = ["en", "en", "en", "de", "fr"]
    true_languages = rng.choices(languages, k=num_docs)
    return [
        (
            doc_id,
            generate_text(rng, num_words, lang),
            rng.choice(languages) if rng.random() < wrong else lang,
        )
        for doc_id, lang in enumerate(true_languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        documents(spark, make_labelled_documents(random.Random(0), 600, 60))
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = queries.read(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    accuracy = sum(row.lang == row.lang_pred for row in predictions) / len(predictions)
    assert accuracy > 0.98
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        accuracy, abs=0.03
    )
    assert sum(row.rejected for row in predictions) < 0.02 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = queries.read(spark, small_dir, "documents")
    relabelled = docs.selectExpr(
        "doc_id",
        "text",
        "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang",
        "'' AS source",
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(queries.language_id(spark, str(tmp_path))) == rows(
        queries.language_id(spark, small_dir)
    )


def test_rejects_unknown_script_and_scores_full_text(spark, model):
    rng = random.Random(1)
    texts = [
        "это совсем другой язык и другой алфавит",
        generate_text(rng, 2000, "en") + " " + generate_text(rng, 20_000, "de"),
    ]
    predictions = language.identify_language(documents(spark, texts), model)
    assert "Exchange" not in get_physical_plan(predictions)
    unknown_script, mostly_german = predictions.orderBy("doc_id").collect()
    assert unknown_script.rejected and unknown_script.lang_pred in model.languages
    assert mostly_german.lang_pred == "de" and not mostly_german.rejected


def test_label_noise_does_not_cause_rejection_of_clean_texts(spark):
    rng = random.Random(2)
    noisy_model = language.train(
        documents(spark, make_labelled_documents(rng, 900, 40, wrong=0.08))
    )
    predictions = language.identify_language(
        documents(spark, make_labelled_documents(rng, 200, 40)), noisy_model
    ).collect()
    assert (
        sum(row.lang == row.lang_pred and not row.rejected for row in predictions)
        >= 196
    )


def test_duplicates_and_non_alphabetic_rows_do_not_reduce_rare_language_sample(spark):
    rng = random.Random(3)
    texts = [
        (generate_text(rng, 40, lang), lang)
        for lang in ["en"] * 300 + ["de"] * 300 + ["fr"] * 20
    ]
    padding = [texts[-1]] * 3000 + [(str(i), "fr") for i in range(3000)]
    baseline, padded = (
        documents(spark, [(n, *row) for n, row in enumerate(records)])
        for records in (texts, texts + padding)
    )
    expected, actual = (
        language.identify_language(baseline, language.train(docs, max_documents=300))
        for docs in (baseline, padded)
    )
    assert rows(actual.select("doc_id", "lang_pred", "score")) == rows(
        expected.select("doc_id", "lang_pred", "score")
    )
    assert (
        actual.filter("lang = 'fr' AND lang_pred = 'fr' AND NOT rejected").count() == 20
    )


def reference_buckets(text):
    """Yield the hash bucket of each subword n-gram, using a non-vectorized reference implementation."""
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        symbols = [0, *map(ord, word), 0]
        for length in range(1, 5):
            for ngram in filter(
                any, zip(*(symbols[shift:] for shift in range(length)))
            ):
                state = 1
                for symbol in ngram:
                    state = (
                        ((state ^ state >> 15) * 0x85EBCA6B + symbol)
                        * 0x9E3779B1
                        % 2**32
                    )
                yield state >> 12


def test_scores_match_reference_forward_pass(spark, model):
    rng = random.Random(4)
    bucket_to_row = {bucket: row for row, bucket in enumerate(model.buckets.tolist())}
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))}, 1st Ж-{generate_text(rng, rng.randint(1, 9), 'fr').title()}"
        for _ in range(40)
    ]
    predictions = (
        language.identify_language(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, bag, row in zip(
        texts, iter_subword_bags(pa.array(texts)), predictions, strict=True
    ):
        buckets = list(reference_buckets(text))
        assert dict(zip(bag.buckets.tolist(), bag.counts.tolist())) == Counter(buckets)
        logits = (
            sum(
                model.embeddings[bucket_to_row[b]]
                for b in buckets
                if b in bucket_to_row
            )
            / len(buckets)
            @ model.output
        )
        exp_logits = np.exp(
            logits
            * model.scale
            * min(len(buckets) / model.full_length, 1) ** model.length_power
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)


def test_training_uses_every_word_of_sampled_text(spark):
    rng = random.Random(5)
    long_text = f"{generate_text(rng, 20_000)} жук {generate_text(rng, 20_000)}"
    trained_model = language.train(
        documents(
            spark, [(0, long_text, "en"), (1, generate_text(rng, 30, "de"), "de")]
        )
    )
    assert set(reference_buckets("жук")) <= set(
        trained_model.buckets[trained_model.embeddings.any(axis=1)].tolist()
    )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(model, output=np.zeros_like(model.output))
    predictions = language.identify_language(documents(spark, ["the"]), uniform_model)
    assert rows(predictions.select("lang_pred", "score", "rejected")) == [
        ("de", pytest.approx(1 / 3), True)
    ]


def test_edge_case_rows(odd_docs, no_docs, model):
    for classifier in (
        language.train(odd_docs),
        language.train(odd_docs.limit(1)),
        language.train(no_docs),
    ):
        predictions = (
            language.identify_language(odd_docs, classifier)
            .select("doc_id", "lang_pred", "score", "rejected")
            .collect()
        )
        assert len(predictions) == len(make_edge_case_records())
        assert all(0 <= row.score <= 1 for row in predictions)
        assert Counter(row[:3] for row in predictions if row.rejected) == Counter(
            (n, "und", 0) for n in (1, 2, 3, 8, None)
        )
    assert language.identify_language(no_docs, model).isEmpty()

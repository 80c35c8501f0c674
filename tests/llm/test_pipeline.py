"""End-to-end tests for the corpus pipeline."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import corpus_pipeline
from citeweave.llm.tokens import load_encoding
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    rng = random.Random(5)
    footer = generate_text(rng, 20)
    body = generate_text(rng, 200)
    extra_records = [
        (200, f"{body}\n{footer}"),
        (201, f"{generate_text(rng, 50)}\n{footer}"),
        (202, footer),
        (203, f"{body} theing"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_records() + extra_records)
    )
    columns, results = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())

    raw, identified, cleaned, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in results[:5]
    )
    assert raw - identified == Counter([1, 2, 3, 8, None])
    assert identified - cleaned == Counter([202])
    assert [row.doc_id for row in results[2] if footer in row.text] == [200]
    assert all(
        row.n_chars == len(row.text) and row.size == "extra" for row in results[4]
    )
    assert cleaned - deduplicated == Counter([203, 7])
    assert (
        set(mixed) <= set(deduplicated)
        and max(Counter((row.doc_id, row.text) for row in results[4]).values()) == 2
    )
    assert sum(len(split_words(row.text)) for row in results[4]) > sum(
        len(split_words(row.text)) for row in results[3]
    )
    chunks = [
        chunk for row in results[5] for chunk in zip(row.doc_ids, row.token_starts)
    ]
    assert set(dict(chunks)) == set(mixed)
    assert (
        Counter(doc_id for doc_id, token_start in chunks if token_start == 0) == mixed
    )


def test_output_decodes_to_cleaned_texts_without_near_duplicates(spark, tmp_path):
    rng, encoding = random.Random(6), load_encoding()
    lines = [generate_text(rng, 40) for _ in range(12)]
    footer = generate_text(rng, 20)
    near_duplicate = [
        f"{line} {generate_text(rng, 1)}" if index % 3 else line
        for index, line in enumerate(lines)
    ]
    cleaned = {
        0: "\n".join(lines),
        1: f"{generate_text(rng, 50)}\n{footer}",
        2: generate_text(rng, 6000),
    }
    raw = cleaned | {2: f"{cleaned[2]}\n{footer}", 3: "\n".join(near_duplicate)}
    documents(spark, raw.items()).write.parquet(str(tmp_path / "documents.parquet"))

    chunks_by_doc = defaultdict(dict)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        bounds = pairwise([*row.offsets, row.n_tokens])
        for doc_id, copy, token_start, (start, end) in zip(
            row.doc_ids, row.copies, row.token_starts, bounds
        ):
            chunks_by_doc[doc_id, copy][token_start] = row.input_ids[start:end]
    assert {doc_id for doc_id, _ in chunks_by_doc} == cleaned.keys()
    for (doc_id, _), chunks in chunks_by_doc.items():
        *ids, last_token = (
            token for token_start in sorted(chunks) for token in chunks[token_start]
        )
        assert (encoding.decode(ids), last_token) == (cleaned[doc_id], encoding.n_vocab)


def test_output_has_high_packing_efficiency(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir)
    assert (
        0.98
        < sequences.selectExpr("sum(n_tokens) / sum(size(input_ids))").first()[0]
        <= 1
    )


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

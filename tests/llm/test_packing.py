"""Tests for best-fit packing into sequences of multiple lengths."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from citeweave.llm import packing, queries
from citeweave.llm.tokens import Tokenizer, load_encoding
from tests.llm.corpora import documents, make_edge_case_records, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def test_selects_best_fit_bin_across_lengths():
    bins, offsets, lengths = packing.best_fit_decreasing(
        [15, 8, 4, 2, 1], {10: 10, 20: 30}
    )
    assert (bins, offsets, lengths) == ([0, 1, 0, 1, 0], [0, 0, 15, 8, 19], [20, 10])


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert packing.best_fit_decreasing([5] * 4, {10: 10, 20: 15})[2] == [20]
    assert packing.best_fit_decreasing([5] * 4, {10: 10, 20: 25})[2] == [10, 10]


def test_bin_shrinks_to_smallest_length_that_fits():
    assert packing.best_fit_decreasing([8, 7, 7], {8: 10, 15: 17, 20: 20}) == (
        [0, 0, 1],
        [0, 8, 0],
        [15, 8],
    )


def naive_best_fit(sizes, costs):
    """Pack by scanning every open bin and every remaining item, and return each bin's final length and item sizes."""
    bins = []
    for index, size in enumerate(sizes):

        def cost_per_token(length):
            fitting_tokens = sum(
                later_size
                for later_size in sizes[index + 1 :]
                if later_size <= length - size
            )
            return costs[length] / min(length, size + fitting_tokens)

        if not (
            open_bins := [
                (length, items) for length, items in bins if sum(items) + size <= length
            ]
        ):
            open_bins = [
                (
                    min(
                        (length for length in costs if length >= size),
                        key=cost_per_token,
                    ),
                    [],
                )
            ]
            bins += open_bins
        best_bin = min(
            reversed(open_bins), key=lambda candidate: candidate[0] - sum(candidate[1])
        )
        best_bin[1].append(size)
        bins = [other for other in bins if other[1] is not best_bin[1]] + [best_bin]
    return sorted(
        (min(length for length in costs if length >= sum(items)), items)
        for _, items in bins
    )


def test_query_matches_naive_best_fit(spark, medium_dir):
    encoding = load_encoding()
    docs = queries.read(spark, medium_dir, "documents").collect()
    token_counts = [len(encoding.encode_ordinary(row.text)) + 1 for row in docs]
    sizes = sorted(
        (
            min(8192, total - start)
            for total in token_counts
            for start in range(0, total, 8192)
        ),
        reverse=True,
    )
    sizes_by_sequence = defaultdict(list)
    for chunk in (
        queries.best_fit_packing(spark, medium_dir).orderBy("offset").collect()
    ):
        sizes_by_sequence[chunk.sequence_length, chunk.sequence_id].append(
            chunk.n_tokens
        )
    assert sorted(
        (key[0], items) for key, items in sizes_by_sequence.items()
    ) == naive_best_fit(sizes, queries.SEQUENCE_COSTS)


def test_multiple_lengths_cost_less_than_max_length_only():
    rng = random.Random(0)
    costs = packing.training_costs([512, 2048, 8192])
    sizes = sorted(
        (min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(4000)),
        reverse=True,
    )
    lengths = packing.best_fit_decreasing(sizes, costs)[2]
    assert sum(sizes) / sum(lengths) > 0.995
    assert sum(map(costs.get, lengths)) < 0.92 * costs[8192] * sum(sizes) / 8192


def test_assembled_sequences_round_trip_edge_case_rows(odd_docs, tokenizer):
    costs = packing.training_costs([64, 256, 1024])
    encoding = load_encoding()
    chunks = packing.plan_sequences(odd_docs, tokenizer, costs, shard_pieces=100)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(odd_docs, chunks, tokenizer).collect()
    }
    tokens_by_doc = defaultdict(list)
    token_counts = Counter()
    for chunk in chunks.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.input_ids) == chunk.sequence_length
            and chunk.token_start % 1024 == 0
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
        tokens_by_doc[chunk.doc_id, chunk.text_hash, chunk.copy] += sequence.input_ids[
            chunk.offset :
        ][: chunk.n_tokens]
        token_counts[chunk.sequence_id] += chunk.n_tokens
    assert all(ids.pop() == tokenizer.end_of_text for ids in tokens_by_doc.values())
    texts = Counter(
        (doc_id, encoding.decode(ids)) for (doc_id, *_), ids in tokens_by_doc.items()
    )
    assert texts == Counter(
        record[:2] for record in make_edge_case_records() if record[1]
    )
    for sequence_id, sequence in sequences.items():
        assert len(sequence.input_ids) == min(
            length for length in costs if length >= token_counts[sequence_id]
        )
        assert set(sequence.input_ids[token_counts[sequence_id] :]) <= {-1}


def test_packing_plan_is_independent_of_partitioning(spark, tokenizer):
    rng, costs = random.Random(0), {32: 40, 64: 70}
    docs = documents(
        spark, [generate_text(rng, rng.randint(1, 30)) for _ in range(300)]
    )
    plans = [
        rows(
            packing.plan_sequences(
                docs.repartition(count), tokenizer, costs, shard_pieces=50
            )
        )
        for count in (1, 7)
    ]
    assert plans[0] == plans[1]


def test_assembly_raises_when_chunk_text_is_missing(spark, tokenizer):
    chunks = packing.plan_sequences(documents(spark, ["one", "two"]), tokenizer, {8: 8})
    with pytest.raises(
        Exception, match="No text was given for the packed document {1,"
    ):
        packing.assemble_sequences(
            documents(spark, ["one", "changed"]), chunks, tokenizer
        ).collect()


def count_packed_documents(sequences):
    """Count the complete occurrences of each ``(doc_id, text)`` in the packed sequences.

    A text that spans multiple chunks must not share its ``doc_id`` with another text.
    """
    encoding = load_encoding()
    first_chunks = []
    continuations = {}
    for row in sequences:
        assert row.input_ids[row.n_tokens :] == [-1] * (
            row.sequence_length - row.n_tokens
        )
        bounds = pairwise([*row.offsets, row.n_tokens])
        for doc_id, copy, token_start, (start, end) in zip(
            row.doc_ids, row.copies, row.token_starts, bounds
        ):
            if token_start:
                continuations[doc_id, copy, token_start] = row.input_ids[start:end]
            else:
                first_chunks.append((doc_id, copy, row.input_ids[start:end]))
    for doc_id, copy, ids in first_chunks:
        while ids[-1] != encoding.n_vocab:
            ids += continuations.pop((doc_id, copy, len(ids)))
    assert not continuations
    return Counter(
        (doc_id, encoding.decode(ids[:-1])) for doc_id, _, ids in first_chunks
    )


def test_packed_tokens_round_trip_edge_case_rows(odd_docs, tokenizer):
    costs = packing.training_costs([64, 256, 1024])
    sequences = packing.pack_tokens(
        odd_docs, tokenizer, costs, shard_bytes=2000
    ).collect()
    assert count_packed_documents(sequences) == Counter(
        record[:2] for record in make_edge_case_records() if record[1]
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        row.sequence_length == min(length for length in costs if length >= row.n_tokens)
        for row in sequences
    )


def test_each_copy_of_duplicated_corpus_matches_naive_best_fit(
    spark, small_dir, tokenizer
):
    encoding = load_encoding()
    docs = queries.read(spark, small_dir, "documents")
    token_counts = [
        len(encoding.encode_ordinary(row.text)) + 1
        for row in docs.collect()
        if row.text
    ]
    sizes = sorted(
        (
            min(8192, total - start)
            for total in token_counts
            for start in range(0, total, 8192)
        ),
        reverse=True,
    )
    sequences = packing.pack_tokens(
        docs.union(docs), tokenizer, queries.SEQUENCE_COSTS
    ).collect()
    actual = [
        (
            row.sequence_length,
            [b - a for a, b in pairwise([*row.offsets, row.n_tokens])],
        )
        for row in sequences
    ]
    assert sorted(actual) == sorted(2 * naive_best_fit(sizes, queries.SEQUENCE_COSTS))
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences)


def test_duplicate_rows_are_distributed_across_tasks_deterministically(
    spark, tokenizer
):
    rng = random.Random(2)
    records = [
        (doc_id, generate_text(rng, rng.randint(1, 30))) for doc_id in range(50)
    ] + [(99, generate_text(rng, 3))] * 1000
    packed = packing.pack_tokens(documents(spark, records), tokenizer, {32: 40, 64: 70})
    sequences = packed.selectExpr("*", "spark_partition_id() AS task").collect()
    copies_by_task = defaultdict(list)
    assert count_packed_documents(sequences) == Counter(records)
    for row in sequences:
        copies_by_task[row.task] += [
            copy for doc_id, copy in zip(row.doc_ids, row.copies) if doc_id == 99
        ]
    assert sorted(sum(copies_by_task.values(), [])) == list(range(1000))
    assert max(map(len, copies_by_task.values())) < 400

    repacked = packing.pack_tokens(
        documents(spark, records[::-1]), tokenizer, {32: 40, 64: 70}
    )
    assert sorted(map(tuple, repacked.collect())) == sorted(
        row[:-1] for row in sequences
    )


def test_empty_input(no_docs, tokenizer):
    assert packing.pack_tokens(no_docs, tokenizer, {8: 8}).isEmpty()
    assert packing.assemble_sequences(
        no_docs, packing.plan_sequences(no_docs, tokenizer, {8: 8}), tokenizer
    ).isEmpty()

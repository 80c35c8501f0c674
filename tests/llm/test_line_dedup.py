"""Tests for the suffix array and line deduplication, checked against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from citeweave.llm import suffix_array
from citeweave.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import documents, make_edge_case_records
from tests.support import assert_rows_equal, make_df


def random_sequences(rng):
    """Generate sequences over a small alphabet so that repeats overlap and nest.

    The result also includes some unique symbols, duplicate sequences and a periodic run.
    """
    lengths = (rng.randint(0, 14) for _ in range(50))
    sequences = [
        [rng.choice([0, 0, 0, 1, 1, 2, 3, rng.randint(9, 999)]) for _ in range(length)]
        for length in lengths
    ]
    return [*sequences, *sequences[:8], sequences[3] + sequences[4], [0] * 19]


def longest_previous(sequences):
    """Map each position to the length of the longest run starting there that also starts at an earlier position."""
    positions = [
        (seq_id, offset)
        for seq_id, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    ]
    suffixes = [sequences[seq_id][offset:] for seq_id, offset in positions]
    return {
        position: max(
            (len(commonprefix([suffixes[index], other])) for other in suffixes[:index]),
            default=0,
        )
        for index, position in enumerate(positions)
    }


def make_sequences_df(spark, sequences):
    return make_df(spark, enumerate(sequences), "sequence long, symbols array<long>")


def test_suffix_ranks_and_lcp_array(spark):
    sequences = random_sequences(random.Random(0))
    counts = Counter(symbol for symbols in sequences for symbol in symbols)
    suffixes = {
        (seq_id, offset): list(
            takewhile(lambda symbol: counts[symbol] > 1, symbols[offset:])
        )
        for seq_id, symbols in enumerate(sequences)
        for offset in range(len(symbols))
        if counts[symbols[offset]] > 1
    }
    sorted_suffixes = sorted(suffixes.values())

    sequences_df = make_sequences_df(spark, sequences)
    result = sorted(
        suffix_array.compute_lcp_array(
            suffix_array.build_suffix_array(sequences_df), sequences_df
        ).collect()
    )
    assert sorted((row.sequence, row.offset) for row in result) == sorted(suffixes)
    assert [(row.rank, suffixes[row.sequence, row.offset]) for row in result] == list(
        enumerate(sorted_suffixes)
    )
    assert [row.lcp for row in result] == [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


def test_longest_previous_factors_with_salting_and_small_blocks(spark, tiny_limits):
    sequences = random_sequences(random.Random(0))
    expected = [
        (*position, length)
        for position, length in longest_previous(sequences).items()
        if length
    ]
    assert_rows_equal(
        suffix_array.longest_previous_factors(
            make_sequences_df(spark, sequences), block_ranks=7
        ),
        expected,
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 22), (3, 0)])
def test_line_removal_matches_reference(spark, min_lines, min_chars):
    sequences = random_sequences(random.Random(min_lines))
    texts = [
        [f"{symbol}" + "x" * (symbol % 4 * 7 + 3) for symbol in symbols]
        for symbols in sequences
    ]
    removed = {
        (doc_id, line)
        for (doc_id, offset), length in longest_previous(texts).items()
        if length >= min_lines
        and sum(map(len, texts[doc_id][offset : offset + length])) >= min_chars
        for line in range(offset, offset + length)
    }
    expected_lines = [
        [line for offset, line in enumerate(lines) if (doc_id, offset) not in removed]
        for doc_id, lines in enumerate(texts)
    ]
    result = remove_repeated_lines(
        documents(spark, map("\n".join, texts)), min_lines, min_chars
    )
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        [
            (doc_id, "\n".join(lines), len(texts[doc_id]) - len(lines))
            for doc_id, lines in enumerate(expected_lines)
        ],
    )


def test_removes_short_boilerplate_and_keeps_coincidental_repeats(spark):
    footer = "Thanks for visiting this page."
    pages = [f"top {i}\n{footer}\nend {i}" for i in range(300)]
    cases = [(pages[0], pages[0], [])]
    cases += [(page, page.replace(f"{footer}\n", ""), [(1, 2)]) for page in pages[1:]]
    # "Menu" appears in five documents; "Yes." appears twice in each of four documents.
    cases += [("Menu", "Menu", [])]
    cases += [
        (f"Yes.\nMenu\nown {i}\nYes.", f"Yes.\nown {i}\nYes.", [(1, 2)])
        for i in range(4)
    ]
    # The footer ends one short repeated run and starts another.
    cases += [(f"top 1\n\n {footer}\r\nend 2", "top 1\n\nend 2", [(2, 3)])]

    result = remove_repeated_lines(
        documents(spark, [text for text, *_ in cases]).repartition(3)
    )
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines", "removed_runs"),
        [
            (doc_id, cleaned, len(runs), runs)
            for doc_id, (_, cleaned, runs) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize(
    "options", [{}, {"min_share": 0.15}], ids=["default", "large share"]
)
def test_default_rule_matches_reference(spark, options):
    rng = random.Random(7)
    line_pool = ["{", "}", "-" * 30, *(f"{i}" + "x" * (i % 5 * 9) for i in range(40))]
    texts = [
        rng.choices(line_pool, [1 / rank for rank in range(1, 44)], k=rng.randint(1, 9))
        for _ in range(70)
    ]
    texts += [
        [f"int f{i}()", "{", f"if (a{i})", "{", f"g{i}();", "}", "}"] for i in range(5)
    ]
    doc_freq = Counter(line for lines in texts for line in set(lines))
    min_doc_freq = max(5, options.get("min_share", 0) * 75)
    removed = set()
    for (doc_id, offset), length in longest_previous(texts).items():
        run = texts[doc_id][offset : offset + length]
        if sum(map(len, run)) >= 50:
            removed |= {(doc_id, line) for line in range(offset, offset + length)}
        elif run and doc_freq[run[0]] >= min_doc_freq and any(map(str.isalnum, run[0])):
            removed.add((doc_id, offset))
    expected_lines = [
        [line for i, line in enumerate(lines) if (n, i) not in removed]
        for n, lines in enumerate(texts)
    ]
    assert expected_lines[-5:] == texts[-5:]
    result = remove_repeated_lines(documents(spark, map("\n".join, texts)), **options)
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate(map("\n".join, expected_lines))
    )


def test_edge_case_rows_and_blank_lines(spark, odd_docs, no_docs):
    long_line = "a line that is quite long enough to count as a repeated run"
    extra_records = [
        (50, f"{long_line}\nshort\nown"),
        (51, f"short\n\n  {long_line}\r\n\nshort\n\nrest"),
        (None, long_line),
    ]
    docs = odd_docs.unionByName(
        documents(spark, extra_records), allowMissingColumns=True
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines", "removed_runs"]
    cleaned = [extra_records[0], (51, "short\n\n\nrest"), (None, "")]
    assert_rows_equal(
        result.select("doc_id", "text"),
        [record[:2] for record in make_edge_case_records()] + cleaned,
    )
    assert result.filter("doc_id = 51").first().removed_runs == [(2, 5)]
    assert remove_repeated_lines(no_docs).isEmpty()

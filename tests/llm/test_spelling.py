"""Tests for spelling variant grouping against a brute-force pairwise comparison, using synthetic words."""

import random
import re
from itertools import combinations
from os.path import commonprefix

import pytest

from citeweave.llm import spelling, trie
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def is_near_match(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def expected_spelling_groups(counts, ratio):
    neighbors = {
        word: [other for other in counts if is_near_match(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: other
        for word, other in best.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def test_dense_vocabulary_matches_brute_force(spark):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("ab<>é\U0001f600", [8, 8, 1, 1, 2, 2], k=rng.randint(0, 8)))
        for _ in range(900)
    }
    counts = {word: rng.choice([1, 2, 6, 20, 20, 70, 300]) for word in sorted(words)}
    expected = expected_spelling_groups(counts, 3)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    vocabulary = with_conflicting_columns(
        make_df(spark, counts.items(), "word string, n long")
    )
    assert_rows_equal(spelling.group_variants(vocabulary, ratio=3), expected)


def test_one_edit_pairs_scale_to_long_words(spark):
    base = "".join(random.Random(1).choices("abcdefgh", k=100_000))
    words = [
        base,
        f"x{base}",
        f"{base}x",
        f"y{base[1:]}",
        f"{base[:50_000]}z{base[50_001:]}",
        f"x{base}x",
        base[2:],
    ]
    expected = [pair for pair in combinations(sorted(words), 2) if is_near_match(*pair)]
    assert (
        sorted(
            map(
                tuple,
                trie.find_one_edit_pairs(
                    make_df(spark, zip(words), "word string")
                ).collect(),
            )
        )
        == expected
    )


def test_trie_has_one_edge_per_branch(spark):
    nodes = trie.build_trie_nodes(
        make_df(spark, zip(["team", "tea", "test", "toast"]), "word string")
    )
    edges = trie.build_trie_edges(nodes).join(nodes, "node").select("prefix", "label")
    assert_rows_equal(
        edges,
        [("", "t"), ("t", "e"), ("t", "oast"), ("te", "a"), ("te", "st"), ("tea", "m")],
    )


def test_handles_ties_chains_and_invalid_counts(spark):
    counts = [
        ("cot", 1),
        ("cot", 1),
        ("cut", 20),
        ("cat", 20),
        ("car", 200),
        ("care", 2000),
        ("core", 19_999),
    ]
    vocabulary = make_df(
        spark, [*counts, (None, 5), ("cit", None), ("cet", 0)], "word string, n long"
    )
    assert_rows_equal(
        spelling.group_variants(vocabulary),
        [
            ("cot", "cat", "care", 2, 2, 20),
            ("cut", None, "cut", 20, 2, None),
            ("cat", "car", "care", 20, 3, 200),
            ("car", "care", "care", 200, 2, 2000),
            ("care", None, "care", 2000, 2, None),
            ("core", None, "core", 19_999, 1, None),
        ],
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        ["ÉCOLE école-École a1b ab", None, "", (None, "abĀabc"), (None, "abĀabc")],
    )
    counts = spelling.build_vocabulary(spelling.extract_words(docs, min_length=2))
    assert_rows_equal(counts, [("École", 2), ("école", 1), ("ab", 3), ("abc", 2)])
    counts = spelling.build_vocabulary(
        spelling.extract_words(docs), min_length=3, min_count=2
    )
    assert_rows_equal(counts, [("École", 2), ("abc", 2)])


def test_extracted_words_match_regex(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("azAZ`{@[ ¿Àÿ×Ā€\U0001f600", k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    matches = [
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]{2,}", text)
    ]
    expected = [(doc_id, word.encode().lower().decode()) for doc_id, word in matches]
    assert_rows_equal(
        spelling.extract_words(documents(spark, texts), min_length=2), expected
    )


def test_long_texts_empty_input_and_invalid_ratio(odd_docs, no_docs):
    long_words = spelling.group_variants(
        spelling.build_vocabulary(spelling.extract_words(odd_docs, min_length=100))
    )
    assert_rows_equal(
        long_words.selectExpr("length(root)", "form", "n", "n_near"),
        [(600_000, None, 1, 0)],
    )
    assert spelling.group_variants(
        spelling.build_vocabulary(spelling.extract_words(no_docs))
    ).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_variants(long_words, ratio=1)

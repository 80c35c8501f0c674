"""Property-based tests comparing the vectorised text helpers with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citeweave.llm import tokens, words
from citeweave.llm.components import union_components
from citeweave.llm.shingles import shingle_sets
from tests.llm.corpora import smallest_reachable, split_words

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
TEXTS = st.lists(
    st.none() | st.text("aAbs'1.é \n\t\v\x00\x1c\xa0 \U0001f600", max_size=60),
    max_size=6,
)
ENCODING = tokens.load_encoding()


def make_sliced_array(texts):
    return pa.array(["skipped", *texts], pa.string())[1:]


@hypothesis_settings
@given(TEXTS)
def test_token_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = words.token_hashes(make_sliced_array(texts))
    expected = [word.replace("A", "a") for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    texts = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(words.token_hashes(pa.array(texts))[0])) == len(texts)


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(["a", "b"]), max_size=12), max_size=5))
def test_shingle_overlap_matches_word_ngram_overlap(texts):
    actual, offsets = shingle_sets(make_sliced_array(map(" ".join, texts)), 3)
    actual = [set(actual[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [
        {tuple(text[i : i + 3]) for i in range(max(len(text) - 2, bool(text)))}
        for text in texts
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@hypothesis_settings
@given(TEXTS)
def test_count_tokens_by_word_matches_full_text_encoding(texts):
    expected = [len(ENCODING.encode_ordinary(text or "")) for text in texts]
    assert (
        tokens.count_tokens_by_word(ENCODING, make_sliced_array(texts)).tolist()
        == expected
    )


@hypothesis_settings
@given(TEXTS)
def test_encode_by_word_matches_full_text_encoding(texts):
    token_ids, offsets = tokens.encode_by_word(ENCODING, make_sliced_array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [ENCODING.encode_ordinary(text or "") for text in texts]


def test_encoding_round_trips_long_whitespace_runs():
    text = "a" + " " * 1_500_000 + "b" + "\n" * 1_500_000
    assert ENCODING.decode(ENCODING.encode_ordinary(text)) == text


@hypothesis_settings
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_every_text_once(texts, size):
    assert [
        text
        for batch in words.iter_text_slices(make_sliced_array(texts), size)
        for text in texts[batch]
    ] == texts


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_uses_smallest_index_as_root(edges):
    roots = np.arange(20)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 2):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == smallest_reachable(range(20), edges)

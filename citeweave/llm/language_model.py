"""fastText-style language classifier: averaged hashed-subword embeddings followed by a linear softmax layer.

The architecture follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017.
``citeweave.llm.language`` samples the training data and applies the model to a corpus.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from citeweave.llm.arrays import counts_to_offsets, concat_ranges, row_sums
from citeweave.llm.words import cut, iter_text_slices, utf8_buffer

_BUCKET_BITS = 20
_MAX_SUBWORD_LENGTH = 4
_SLICE_BYTES = 1 << 16
_BATCH_SIZE = 32
_MIN_STEPS = 300
# Texts with at least this many subwords (about fifty words) get no short-text penalty.
_SUBWORD_COUNT_CAP = 1024
# Calibration search grid for the logit scale and the text-length exponent.
_CALIBRATION_SCALES = np.geomspace(0.25, 8, 11)
_LENGTH_POWERS = (0.0, 0.25, 0.5, 0.75)


class Bag(NamedTuple):
    """Bag-of-subwords features for one text: its distinct hash ``buckets`` (at most 2**20) and their ``counts``."""

    buckets: np.ndarray
    counts: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each bucket's relative frequency, used as its weight in the average embedding."""
        return self.counts.astype(np.float32) / int(self.counts.sum())

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize both arrays. The counts use the narrowest dtype that fits them."""
        return self.buckets.tobytes(), self.counts.tobytes()

    @classmethod
    def from_bytes(cls, buckets: bytes, counts: bytes) -> "Bag":
        """Deserialize the output of ``to_bytes`` without copying."""
        bucket_ids = np.frombuffer(buckets, np.uint32)
        return cls(
            bucket_ids,
            np.frombuffer(
                counts, f"u{len(counts) // len(bucket_ids) if len(bucket_ids) else 1}"
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier that stores embeddings only for the ``buckets`` seen in training (at most 2**20).

    Out-of-vocabulary subwords map to zero vectors, so text in an unknown script gets uniformly low scores.
    """

    languages: tuple[str, ...]
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    full_length: int = 1
    threshold: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each full text. Each distinct word is embedded only once."""
        words, offsets = _split_words(texts)
        # The output layer is linear, so it can be applied before averaging. The last column counts subwords.
        logit_table = np.pad(self.embeddings @ self.output, ((1, 0), (0, 1)))
        logit_table[:, -1] = 1
        bucket_to_row = np.zeros(1 << _BUCKET_BITS, np.int32)
        bucket_to_row[self.buckets] = np.arange(1, len(logit_table))
        word_sums = np.zeros((len(words.dictionary), logit_table.shape[1]), np.float32)
        for chunk in iter_text_slices(words.dictionary, _SLICE_BYTES):
            bucket_ids, word_offsets = hash_subwords(words.dictionary[chunk])
            word_sums[chunk] = _gather_sums(
                logit_table, bucket_to_row[bucket_ids], word_offsets
            )
        sums = _gather_sums(word_sums, words.indices.to_numpy(), offsets)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]

    def bag_logits(self, bag: Bag) -> np.ndarray:
        """Return the logits for a precomputed bag of subwords."""
        rows = np.searchsorted(self.buckets, bag.buckets)
        in_vocabulary = np.searchsorted(self.buckets, bag.buckets, "right") > rows
        return (
            bag.shares()[in_vocabulary]
            @ self.embeddings[rows[in_vocabulary]]
            @ self.output
        ).astype(np.float64)

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated softmax probabilities.

        Logits of short texts are scaled down, because averaging hides how little evidence they contain.
        """
        length_factor = np.minimum(lengths / self.full_length, 1) ** self.length_power
        return _softmax(logits * (self.scale * length_factor)[:, None])


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash all within-word character n-grams of length 1 to 4, returning bucket ids and per-text offsets.

    Words are lowercased runs of Unicode letters and marks, with a boundary symbol at both ends.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    lowercase_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_map).tolist():
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    symbols = lowercase_map[code_points]
    is_letter = symbols != 0
    num_chars = len(code_points) - _MAX_SUBWORD_LENGTH

    hashes = np.empty((num_chars, _MAX_SUBWORD_LENGTH), np.uint32)
    is_valid = np.empty((num_chars, _MAX_SUBWORD_LENGTH), bool)
    state = np.ones(num_chars, np.uint32)
    is_within_word = np.ones(num_chars, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        state = (
            (state ^ state >> 15) * np.uint32(0x85EBCA6B)
            + symbols[offset : offset + num_chars]
        ) * np.uint32(0x9E3779B1)
        hashes[:, offset] = state >> 32 - _BUCKET_BITS
        if offset < 2:
            is_valid[:, offset] = (
                is_letter[:num_chars] | is_letter[offset : offset + num_chars]
            )
        else:
            is_within_word &= is_letter[offset - 1 : offset - 1 + num_chars]
            is_valid[:, offset] = is_within_word
    valid_indices = np.flatnonzero(is_valid)
    return hashes.ravel()[valid_indices], np.searchsorted(
        valid_indices, _MAX_SUBWORD_LENGTH * counts_to_offsets(list(map(len, padded)))
    )


def iter_subword_bags(texts: pa.Array) -> Iterator[Bag]:
    """Yield the bag of subwords for each full text."""
    for chunk in iter_text_slices(texts, _SLICE_BYTES):
        words, offsets = _split_words(texts[chunk])
        bucket_ids, word_offsets = hash_subwords(words.dictionary)
        for word_ids in np.split(words.indices.to_numpy(), offsets[1:-1]):
            word_ids, word_counts = np.unique(word_ids, return_counts=True)
            lengths = word_offsets[word_ids + 1] - word_offsets[word_ids]
            buckets, inverse = np.unique(
                bucket_ids[concat_ranges(word_offsets[word_ids], lengths)],
                return_inverse=True,
            )
            counts = np.bincount(inverse, np.repeat(word_counts, lengths))
            yield Bag(
                buckets, counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
            )


def fit(
    bags: list[Bag],
    labels: list[str],
    dimensions: int,
    epochs: int,
    rate: float,
    seed: int,
) -> LanguageModel:
    """Minimise cross-entropy using mini-batch SGD with a linearly decaying learning ``rate``."""
    languages = tuple(sorted(set(labels)))
    label_ids = _encode_labels(labels, languages)
    is_seen = np.zeros(1 << _BUCKET_BITS, bool)
    for bag in bags:
        is_seen[bag.buckets] = True
    buckets = np.flatnonzero(is_seen)
    bucket_to_row = np.cumsum(is_seen, dtype=np.int32) - 1

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    num_steps = max(_MIN_STEPS, epochs * len(bags) // _BATCH_SIZE) if languages else 0
    batches = np.resize(rng.permutation(len(bags)), (num_steps, _BATCH_SIZE))
    for step, batch in enumerate(batches):
        inputs = [(bucket_to_row[bags[i].buckets], bags[i].shares()) for i in batch]
        hidden = np.stack(
            [weights @ embeddings.take(rows, axis=0) for rows, weights in inputs]
        )
        error = _softmax(hidden @ output)
        error[np.arange(len(batch)), label_ids[batch]] -= 1
        error *= rate * (1 - step / num_steps)
        for (rows, weights), gradient in zip(inputs, error @ output.T):
            embeddings[rows] = embeddings.take(rows, axis=0) - np.outer(
                weights, gradient
            )
        output -= hidden.T @ error / len(batch)
    return LanguageModel(languages, buckets, embeddings, output)


def calibrate(
    model: LanguageModel, bags: list[Bag], labels: list[str], error_cost: float
) -> LanguageModel:
    """Fit the softmax temperature and then the rejection threshold on held-out examples.

    The threshold is at least 0.5 and minimises the total cost on the examples, where accepting a wrong
    prediction costs ``error_cost`` times as much as rejecting a correct one.
    """
    label_ids = _encode_labels(labels, model.languages)
    lengths = np.array([bag.counts.sum() for bag in bags])
    valid_indices = np.flatnonzero((label_ids >= 0) & (lengths > 0))
    if not len(valid_indices):
        return model
    label_ids, logits, lengths = (
        label_ids[valid_indices],
        np.stack([model.bag_logits(bags[i]) for i in valid_indices]),
        lengths[valid_indices],
    )

    def loss(candidate: LanguageModel) -> float:
        # As in Platt scaling, label smoothing keeps the scale finite when every example is classified correctly.
        log_probs = np.log(candidate.probabilities(logits, lengths) + 1e-300)
        smoothing = 1 / (len(label_ids) + 2)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(label_ids)), label_ids].mean()
            - smoothing * log_probs.mean()
        )

    model = replace(model, full_length=min(int(lengths.max()), _SUBWORD_COUNT_CAP))
    model = min(
        (
            replace(model, scale=s, length_power=p)
            for s, p in product(_CALIBRATION_SCALES, _LENGTH_POWERS)
        ),
        key=loss,
    )
    scores = model.probabilities(logits, lengths).max(axis=1)
    order = np.argsort(scores, kind="stable")
    rejection_gains = np.where(logits.argmax(axis=1) == label_ids, -1, error_cost)[
        order
    ]
    first_accepted = order[np.argmax(np.cumsum(rejection_gains) - rejection_gains)]
    if first_accepted == order[0]:
        return model
    return replace(model, threshold=max(model.threshold, float(scores[first_accepted])))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace, which no subword spans. Return dictionary-encoded words and per-text offsets."""
    data, offsets = utf8_buffer(texts)
    is_boundary = np.append(np.frombuffer(data, np.uint8) <= ord(" "), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return cut(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_labels(labels: list[str], languages: tuple[str, ...]) -> np.ndarray:
    language_to_id = {language: i for i, language in enumerate(languages)}
    return np.array([language_to_id.get(label, -1) for label in labels], np.int64)


def _gather_sums(
    table: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the selected rows per segment, one column at a time so memory does not grow with the language count."""
    row_indices = row_indices.astype(np.intp)
    return np.stack(
        [row_sums(column[row_indices], offsets, np.float64) for column in table.T],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

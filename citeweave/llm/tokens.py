"""Token counting and encoding with a published byte-level BPE vocabulary."""

import base64
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    to_list_array,
)
from citeweave.llm.words import cut, iter_text_slices, utf8_buffer

# Pre-tokenization regex, applied before the BPE merges. Whitespace matches are capped in length because a very
# long run would overflow the regex engine's stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.array(
    [byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_COUNT_BATCH_BYTES = 1 << 23
_ENCODE_BATCH_BYTES = 1 << 22


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load an encoding from a BPE ranks file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder of byte_bpe_50k.tiktoken."
        )
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Tokenizer:
    """BPE tokenizer, loaded once and broadcast to executors. The end-of-text token is the first id past the vocabulary."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        encoding = load_encoding(path)
        self.end_of_text = encoding.n_vocab
        self._encoding = spark.sparkContext.broadcast(encoding)

    def count(self, text: Column | str) -> Column:
        """Return the exact token count of a text, or 0 for null. Duplicates within a batch are tokenized only once."""
        encoding = self._encoding

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.zeros(len(texts), np.int64)
            for batch in iter_text_slices(texts, _COUNT_BATCH_BYTES):
                distinct = texts[batch].dictionary_encode(null_encoding="encode")
                counts[batch] = count_tokens_by_word(
                    encoding.value, distinct.dictionary
                )[distinct.indices.to_numpy()]
            return pa.array(counts)

        return count_tokens(text)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by the end-of-text token. For use inside a Spark task."""
        encoded = []
        for batch in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
            ids, offsets = encode_by_word(self._encoding.value, texts[batch])
            ids_with_eot = np.insert(ids, offsets[1:], self.end_of_text)
            encoded += (
                ids_with_eot[start:end]
                for start, end in pairwise(offsets + np.arange(len(offsets)))
            )
        return encoded

    def pieces(
        self, text: Column | str, starts: Column | str, counts: Column | str
    ) -> Column:
        """Return slices of a text's token ids (including end-of-text), packed as binary in the smallest dtype that fits."""
        packed_dtype = np.min_scalar_type(self.end_of_text)

        @F.arrow_udf("array<binary>")
        def slice_tokens(
            texts: pa.Array, slice_starts: pa.Array, slice_sizes: pa.Array
        ) -> pa.Array:
            pieces = []
            for batch in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
                ranges_per_text = map(
                    zip, slice_starts[batch].to_pylist(), slice_sizes[batch].to_pylist()
                )
                for ids, ranges in zip(self.encode(texts[batch]), ranges_per_text):
                    pieces.append(
                        [
                            ids[start : start + size].astype(packed_dtype).tobytes()
                            for start, size in ranges
                        ]
                    )
            return pa.array(pieces, pa.list_(pa.binary()))

        return slice_tokens(text, starts, counts)

    def concatenate(
        self, pieces: Column | str, length: Column | str, pad_token_id: int
    ) -> Column:
        """Unpack and concatenate ``pieces`` into one array of token ids, right-padded to ``length``."""
        packed_dtype = np.min_scalar_type(self.end_of_text)

        @F.arrow_udf("array<int>")
        def concat_pieces(rows: pa.Array, lengths: pa.Array) -> pa.Array:
            offsets = counts_to_offsets(lengths.to_numpy())
            ids = np.full(offsets[-1], pad_token_id, np.int32)
            for start, row in zip(offsets, rows):
                row_ids = np.frombuffer(b"".join(row.as_py()), packed_dtype)
                ids[start : start + len(row_ids)] = row_ids
            return to_list_array(ids, offsets)

        return concat_pieces(pieces, length)


def count_tokens_by_word(encoding: tiktoken.Encoding, texts: pa.Array) -> np.ndarray:
    """Return the number of tokens in each text."""
    words, indices, offsets = _dictionary_encode_words(texts)
    return row_sums(
        np.array([len(encoding.encode_ordinary(word)) for word in words], np.int64)[
            indices
        ],
        offsets,
    )


def encode_by_word(
    encoding: tiktoken.Encoding, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts, and each text's offset into them."""
    words, indices, offsets = _dictionary_encode_words(texts)
    encoded = list(map(encoding.encode_ordinary, words))
    counts = np.fromiter(map(len, encoded), np.int64)
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    return (
        ids[concat_ranges(counts_to_offsets(counts)[indices], counts[indices])],
        counts_to_offsets(counts[indices])[offsets],
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and each text's offset into those indices.

    The split pattern always breaks before a word's leading space, so each distinct word only needs encoding once.
    """
    data, offsets = utf8_buffer(texts)
    raw_bytes = np.frombuffer(data, np.uint8)
    space_indices = np.flatnonzero(raw_bytes[:-1] == ord(" "))
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[raw_bytes[space_indices + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = cut(data, boundaries).dictionary_encode()
    return (
        words.dictionary.to_pylist(),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )

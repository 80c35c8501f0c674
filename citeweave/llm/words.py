"""Vectorized tokenization and token hashing on the UTF-8 bytes of an Arrow column."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    splitmix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
# These lookup tables map each byte to a class id. A token is a run of bytes with the same non-zero class.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_buffer(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and each text's offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return memoryview(data)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(data: memoryview, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 data at ``offsets`` into a zero-copy string array."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``target_bytes`` long, to limit a task's memory use."""
    _, offsets = utf8_buffer(texts)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def token_bounds(
    data: bytes, offsets: np.ndarray, class_table: bytes = WORD_BYTE_CLASSES
) -> tuple[np.ndarray, ...]:
    """Return the start and end positions of the tokens in ``data``, and the token offsets of each text."""
    class_ids = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.append(run_start_mask(class_ids), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    return starts, boundaries[token_indices + 1], np.searchsorted(starts, offsets)


def token_hashes(
    texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each token after ASCII lowercasing, and the token offsets of each text."""
    view, offsets = utf8_buffer(texts)
    data = bytes(view).lower()
    starts, ends, token_offsets = token_bounds(data, offsets, class_table)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_tokens = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_tokens] - 1) // 8
    chunk_indices = concat_ranges(1, chunk_counts)
    positions = np.repeat(starts[long_tokens], chunk_counts) + 8 * chunk_indices
    chunks = (
        uint64_windows[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_tokens], chunk_counts) - positions, 8)
        ]
    )
    hashes[long_tokens] += row_sums(
        splitmix64(chunks ^ splitmix64(chunk_indices)), counts_to_offsets(chunk_counts)
    )
    return hashes, token_offsets


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Returns 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for text_slice in iter_text_slices(texts):
            data, offsets = utf8_buffer(texts[text_slice])
            counts[text_slice] = np.diff(token_bounds(bytes(data), offsets)[2])
        return pa.array(counts)

    return count_words(text)

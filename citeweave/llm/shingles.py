"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from citeweave.llm.words import token_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each full text, sorted ascending, and the set offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words produces a single
    shingle of all its words, and a null or blank text produces none.
    """
    word_hashes, word_offsets = token_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad after each text so that shingles never cross text boundaries and short texts fill a whole window.
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift - width]

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingles = splitmix64(window_hashes[concat_ranges(starts, shingle_counts)])
    offsets = counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

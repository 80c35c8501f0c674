"""The partition scheme for exact Jaccard joins of Deng, Li, Wen and Feng (VLDB 2015).

Similar sets differ in at most H tokens, where H is determined by their sizes. Partition the token universe into
segments and assign each segment a threshold of 0, 1 or 2 such that the thresholds sum to H + 1. By the pigeonhole
principle, the sets then differ by less than the threshold in some segment: their subsets there are either equal or
one deletion apart. Any allocation gives exact results, so each probe uses the cheapest.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
)

_MAX_SET_SIZE = 1 << 31
# A band has 25% more segments than a probe needs, plus this many, so that probes can skip expensive ones.
_SPARE_SEGMENTS = 8


@dataclass(frozen=True)
class Segments:
    """Sets partitioned into segments. An entry is a set in one size band: its own, or the next (``is_guest``).

    ``sets``, ``is_guest`` and ``distances`` hold one value per entry; ``distances`` is the maximum Hamming distance
    to a similar set in that band. ``offsets`` delimits each entry's ``signatures``, and ``token_offsets`` delimits
    each signature's ``tokens``.
    """

    sets: np.ndarray
    is_guest: np.ndarray
    distances: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    token_offsets: np.ndarray
    tokens: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token deleted."""
        return np.repeat(self.signatures, np.diff(self.token_offsets)) - self.tokens


class PartitionScheme:
    """Size bands and their segments for a Jaccard threshold. Two sets are compared in the larger set's band."""

    def __init__(self, threshold: float):
        if not 0 < threshold < 1:
            raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(self.largest_partner(upper_bounds[-1] + 1))
        self.tops = np.array(upper_bounds)
        self.segment_counts = (
            self.max_distance(self.tops, self.tops) + 1
        ) * 5 // 4 + _SPARE_SEGMENTS

    def largest_partner(self, sizes):
        """Return the maximum size of a set that can be similar to one of the given size."""
        return sizes * self.whole // self.shared

    def max_distance(self, sizes, other_sizes):
        """Return the maximum Hamming distance between similar sets of the given sizes."""
        return (
            (sizes + other_sizes)
            * (self.whole - self.shared)
            // (self.whole + self.shared)
        )

    def are_similar(self, overlaps, sizes, other_sizes):
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return overlaps * self.whole >= (sizes + other_sizes - overlaps) * self.shared

    def cut(
        self, tokens: np.ndarray, offsets: np.ndarray, guests: bool = True
    ) -> Segments:
        """Partition sets of sorted hashes into segments. A signature hashes the band, segment and token subset."""
        sizes = np.diff(offsets)
        bands = np.searchsorted(self.tops, sizes)
        band_mask = np.stack(
            [sizes > 0, guests & (self.largest_partner(sizes) > self.tops[bands])],
            axis=1,
        )
        sets, in_next_band = np.nonzero(band_mask)
        bands = bands[sets] + in_next_band
        sizes = sizes[sets]
        segment_counts = self.segment_counts[bands]
        tokens = tokens[concat_ranges(offsets[sets], sizes)]
        entry_offsets = counts_to_offsets(segment_counts)

        segment_ids = (tokens >> np.uint64(32)).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 32
        segment_ids += np.repeat(entry_offsets[:-1], sizes)
        token_offsets = counts_to_offsets(
            np.bincount(segment_ids, minlength=entry_offsets[-1])
        )
        subset_sums = np.diff(np.insert(np.cumsum(tokens), 0, 0)[token_offsets])
        signatures = (
            splitmix64(concat_ranges(bands + 1 << 32, segment_counts)) + subset_sums
        )
        distances = self.max_distance(
            sizes, np.minimum(self.largest_partner(sizes), self.tops[bands])
        )
        return Segments(
            sets,
            in_next_band,
            distances,
            entry_offsets,
            signatures,
            token_offsets,
            tokens,
        )


def allocate_thresholds(
    equal_costs: np.ndarray, neighbour_costs: np.ndarray, total: int
) -> np.ndarray:
    """Greedily allocate a threshold of 0, 1 or 2 per segment, summing to ``total``, cheapest increments first.

    A segment's first increment costs the number of sets with an equal subset, and its second the number of sets
    that are one deletion away.
    """
    costs = np.concatenate([equal_costs, np.maximum(equal_costs, neighbour_costs)])
    return np.bincount(
        np.argsort(costs, kind="stable")[:total] % len(equal_costs),
        minlength=len(equal_costs),
    )


class _PostingLists(NamedTuple):
    """One posting list for each signature that was looked up."""

    postings: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def sets(self, mask: np.ndarray) -> np.ndarray:
        return self.postings[concat_ranges(self.starts[mask], self.counts[mask])]


class _InvertedIndex:
    """Maps each signature to the sets that contain it."""

    def __init__(self, signatures: np.ndarray, sets: np.ndarray):
        order = np.argsort(signatures)
        self.signatures = signatures[order]
        self.sets = sets[order]

    def find(self, signatures: np.ndarray) -> _PostingLists:
        starts = np.searchsorted(self.signatures, signatures)
        return _PostingLists(
            self.sets,
            starts,
            np.searchsorted(self.signatures, signatures, "right") - starts,
        )


class SegmentIndex:
    """An index of the segment subsets of a block of sets and their one-deletion neighbourhoods."""

    def __init__(
        self, scheme: PartitionScheme, tokens: np.ndarray, offsets: np.ndarray
    ):
        self.scheme = scheme
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        segments = scheme.cut(tokens, offsets)
        set_ids = segments.sets[offsets_to_row_indices(segments.offsets)]
        self._subsets = _InvertedIndex(segments.signatures, set_ids)
        self._deletions = _InvertedIndex(
            segments.deletions(), np.repeat(set_ids, np.diff(segments.token_offsets))
        )
        self._vocabulary, self._token_numbers = np.unique(tokens, return_inverse=True)

    def candidates(self, tokens: np.ndarray, larger_too: bool = True) -> np.ndarray:
        """Return a superset of the indexed sets similar to ``tokens``, excluding larger sets unless ``larger_too``."""
        size = len(tokens)
        probe = self.scheme.cut(tokens, np.array([0, size]), guests=larger_too)
        exact_hits = self._subsets.find(probe.signatures)
        insertion_hits = self._deletions.find(probe.signatures)
        deletion_hits = self._subsets.find(probe.deletions())

        neighbour_counts = insertion_hits.counts + row_sums(
            deletion_hits.counts, probe.token_offsets
        )
        thresholds = np.concatenate(
            [
                allocate_thresholds(
                    exact_hits.counts[start:end],
                    neighbour_counts[start:end],
                    distance + 1,
                )
                for (start, end), distance in zip(
                    pairwise(probe.offsets), probe.distances
                )
            ]
        )
        is_candidate = np.zeros(len(self.sizes), bool)
        is_candidate[exact_hits.sets(thresholds > 0)] = True
        is_candidate[insertion_hits.sets(thresholds > 1)] = True
        is_candidate[
            deletion_hits.sets(np.repeat(thresholds > 1, np.diff(probe.token_offsets)))
        ] = True
        max_size = self.scheme.largest_partner(size) if larger_too else size
        return np.flatnonzero(
            is_candidate
            & (self.sizes <= max_size)
            & (self.scheme.largest_partner(self.sizes) >= size)
        )

    def overlaps(self, tokens: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of ``tokens`` with each of the given indexed ``sets``."""
        token_ids = np.searchsorted(self._vocabulary, tokens).clip(
            max=len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[token_ids[self._vocabulary[token_ids] == tokens]] = True
        candidate_token_ids = self._token_numbers[
            concat_ranges(self.offsets[sets], self.sizes[sets])
        ]
        return row_sums(
            in_probe[candidate_token_ids], counts_to_offsets(self.sizes[sets]), np.int64
        )

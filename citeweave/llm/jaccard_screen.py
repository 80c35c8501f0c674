"""The first pass of the Jaccard join, a prefilter that proves most documents have no match.

A segment whose subset occurs in no other document differs from every other set by at least one token. A set with
more such segments than the maximum distance to a match is pruned: its cheapest probe allocation hits only empty
posting lists. Signatures are truncated and packed into arrays for the shuffle; a hash collision only passes an
extra document to the exact join.

The same count over individual shingles identifies sets with too many unique shingles to match each other.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    run_start_mask,
    splitmix64,
    to_list_array,
)
from citeweave.llm.pigeonhole import PartitionScheme
from citeweave.llm.shingles import shingle_sets
from citeweave.llm.words import iter_text_slices

_WEIGHT_PER_BUCKET = 1 << 22
_TEXT_BYTES_PER_BATCH = 1 << 22
_MESSAGES_SCHEMA = (
    "bucket int, is_margin boolean, owners array<long>, values array<int>"
)

# Maps a batch of texts to each entry's owner key and maximum distance, and each segment's or shingle's entry index
# and signature.
SignatureExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]


def screening_key(text_hash: Column) -> Column:
    """Return a text's key in ``find_candidate_texts``. The lowest bit is reserved to flag its ``is_guest`` entry."""
    return text_hash.bitwiseAND(-2).alias("screening_key")


def find_candidate_texts(
    docs: DataFrame, scheme: PartitionScheme, width: int, weight: int
) -> DataFrame:
    """Return the ``screening_key`` of every text that may have a match. ``weight`` approximates the shingle count."""
    return _filter_by_unique_signatures(
        docs, partial(_segment_signatures, scheme, width), weight
    )


def find_tight_texts(
    docs: DataFrame, scheme: PartitionScheme, width: int, weight: int
) -> DataFrame:
    """Return the ``screening_key`` of the *tight* texts. Every similar pair includes at least one tight text.

    A pair's maximum distance is a fixed fraction of the sum of its two set sizes. A set is *loose* if more than that
    fraction of its shingles occur in no other set, as with pages generated from one template, and tight otherwise.
    """
    return _filter_by_unique_signatures(
        docs, partial(_shingle_signatures, scheme, width), 2 * weight
    )


def _filter_by_unique_signatures(
    docs: DataFrame, cut: SignatureExtractor, weight: int
) -> DataFrame:
    """Return the ``screening_key`` of texts with an entry whose unique signature count is within its maximum distance."""
    texts = docs.select(screening_key(F.xxhash64("text")), "text")
    num_partitions = session.get_shuffle_partitions(docs.sparkSession)
    buckets = num_partitions * (weight // (num_partitions * _WEIGHT_PER_BUCKET) + 1)

    def count_shared(parcels: pa.Table) -> pa.Table:
        return _count_shared_signatures(buckets, parcels)

    messages = texts.mapInArrow(
        partial(_emit_signatures, cut, buckets), _MESSAGES_SCHEMA
    ).repartitionById(num_partitions, "bucket")
    margin_updates = (
        messages.groupBy("bucket")
        .applyInArrow(count_shared, _MESSAGES_SCHEMA)
        .repartitionById(num_partitions, "bucket")
    )
    totals = margin_updates.groupBy("bucket").applyInArrow(
        _sum_margins_by_owner, "owner long, margin long, entries long"
    )
    return totals.filter("margin <= 0 OR entries > 1").select(
        screening_key(F.col("owner"))
    )


def _emit_signatures(
    cut: SignatureExtractor, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each slice's distinct signatures, and each entry's margin: unique signature count minus maximum distance.

    A signature that repeats within a slice is already known to be shared. It is emitted once with no owner, so a
    duplicate cluster of any size adds only one copy of the signature per slice to a bucket.
    """
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            owners, distances, entries, signatures = cut(batch[text_slice])
            is_first, is_singleton = _distinct_and_singleton_masks(signatures)
            margins = (
                np.bincount(entries[is_singleton], minlength=len(owners)) - distances
            )
            yield _pack_by_bucket(
                splitmix64(owners),
                buckets,
                True,
                owners,
                np.where(owners == 0, 0, margins),
            )
            signature_owners = np.where(is_singleton, owners[entries], 0)[is_first]
            signatures = signatures[is_first]
            yield _pack_by_bucket(
                signatures, buckets, False, signature_owners, signatures
            )


def _segment_signatures(
    scheme: PartitionScheme, width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each entry's owner and maximum distance, and each non-empty segment's entry index and signature."""
    parts, entry_offset = [], 0
    for text_slice in iter_text_slices(batch["text"]):
        segments = scheme.cut(*shingle_sets(batch["text"][text_slice], width))
        owners = (
            batch["screening_key"][text_slice].to_numpy()[segments.sets]
            + segments.is_guest
        )
        is_nonempty = np.diff(segments.token_offsets) > 0
        entries = entry_offset + offsets_to_row_indices(segments.offsets)[is_nonempty]
        parts.append(
            (
                owners,
                segments.distances,
                entries,
                splitmix64(segments.signatures[is_nonempty]),
            )
        )
        entry_offset += len(owners)
    return tuple(map(np.concatenate, zip(*parts)))


def _shingle_signatures(
    scheme: PartitionScheme, width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return one entry per text, with its contribution to a pair's maximum distance and its shingles as signatures."""
    parts = [
        shingle_sets(batch["text"][text_slice], width)
        for text_slice in iter_text_slices(batch["text"])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    entries = np.repeat(np.arange(len(sizes)), sizes)
    signatures = np.concatenate([tokens for tokens, _ in parts])
    return (
        batch["screening_key"].to_numpy(),
        scheme.max_distance(sizes, 0),
        entries,
        signatures,
    )


def _distinct_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and the values that occur exactly once."""
    order = np.argsort(values)
    run_starts = np.append(run_start_mask(values[order]), True)
    is_first = np.empty(len(values), bool)
    is_singleton = np.empty(len(values), bool)
    is_first[order], is_singleton[order] = (
        run_starts[:-1],
        run_starts[:-1] & run_starts[1:],
    )
    return is_first, is_singleton


def _pack_by_bucket(
    hashes: np.ndarray,
    buckets: int,
    is_margin: bool,
    owners: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    """Pack owners and the low 32 bits of ``values`` into one row per bucket, chosen by the high 32 bits of ``hashes``."""
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "is_margin": np.full(len(offsets) - 1, is_margin),
            "owners": to_list_array(owners[order], offsets),
            "values": to_list_array(values[order].astype(np.int32), offsets),
        }
    )


def _count_shared_signatures(buckets: int, parcels: pa.Table) -> pa.Table:
    """Forward the margins, and emit a decrement for each of an owner's signatures that turns out to be shared.

    Any bucket can produce decrements for an owner, so they are packed like the signatures and sent to its bucket.
    """
    is_margin = parcels["is_margin"].to_numpy()
    margins = parcels.filter(is_margin)
    signatures = parcels.filter(~is_margin)
    shared_owners = from_list_array(signatures["owners"])[0][
        ~_distinct_and_singleton_masks(from_list_array(signatures["values"])[0])[1]
    ]
    shared_owners, shared_counts = np.unique(
        shared_owners[shared_owners != 0], return_counts=True
    )
    owners = from_list_array(margins["owners"])[0]
    forwarded_margins = _pack_by_bucket(
        splitmix64(owners), buckets, True, owners, from_list_array(margins["values"])[0]
    )
    return pa.Table.from_batches(
        [
            forwarded_margins,
            _pack_by_bucket(
                splitmix64(shared_owners), buckets, False, shared_owners, -shared_counts
            ),
        ]
    )


def _sum_margins_by_owner(parcels: pa.Table) -> pa.Table:
    """Return one row per owner with its margin after decrements and its number of entries."""
    owners, offsets = from_list_array(parcels["owners"])
    owners, owner_indices = np.unique(owners, return_inverse=True)
    margins = np.bincount(owner_indices, from_list_array(parcels["values"])[0])
    entry_counts = np.bincount(
        owner_indices, parcels["is_margin"].to_numpy()[offsets_to_row_indices(offsets)]
    )
    return pa.table(
        {
            "owner": owners,
            "margin": margins.astype(np.int64),
            "entries": entry_counts.astype(np.int64),
        }
    )

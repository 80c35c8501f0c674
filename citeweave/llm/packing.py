"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

Only documents that exceed the maximum length are split. Each piece, longest first, is assigned to the open
sequence with the least remaining capacity that fits it, regardless of that sequence's length. If none fits, a new
sequence is opened at the length with the lowest cost per token it can still be filled with. Finally, each sequence
is resized to the cheapest length that holds its contents. This follows the variable-size heuristic of
Crainic et al., 2011.

``pack_tokens`` turns texts into packed sequences with one shuffle. ``plan_sequences`` only computes placements and
shuffles no text, which is useful for comparing lengths and costs; ``assemble_sequences`` executes a saved plan.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from operator import neg
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from citeweave.llm.rows import document_key, first_row_per_key
from citeweave.llm.tokens import Tokenizer
from citeweave.llm.words import utf8_buffer
from citeweave.sources.scratch import materialize

_SHARD_BITS = 32
_COPIES_PER_BATCH = 64
_SLOTS_PER_BATCH = 1 << 19
# Added to the text size of each copy to bound the number of tiny pieces in a shard.
_COPY_OVERHEAD_BYTES = 128


class _Piece(NamedTuple):
    """A contiguous token range from one copy of the text at index ``row`` of a shard."""

    row: int
    copy: int
    token_start: int
    ids: np.ndarray


def training_costs(
    lengths: Sequence[int], model_width: int = 4096, overhead: int = 128
) -> dict[int, float]:
    """Return the cost of each sequence length in tokens: fixed overhead, token slots and quadratic attention."""
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def plan_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float],
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign all document tokens to sequences whose lengths are the keys of ``costs``.

    Returns one row per piece: ``sequence_id, sequence_length, offset, doc_id, text_hash, copy, token_start,
    n_tokens``. Each document includes one end-of-text token. Pieces are hash-partitioned into shards of about
    ``shard_pieces``, which are packed independently; the result does not depend on the input partitioning.

    Null and empty texts produce no pieces. Ids may be null or duplicated: ``text_hash`` distinguishes such
    documents, and every duplicate row is packed, as ``copy`` 0, 1 and so on. Ties are broken by hash. A long text
    spans as many sequences as it needs, other columns are ignored, and empty input returns no rows.
    """
    longest = _max_sequence_length(costs)
    token_counts = materialize(
        docs.select(document_key(), tokenizer.count("text").alias("tokens"))
    ).filter("tokens > 0")
    [total_pieces] = token_counts.agg(
        F.sum(F.expr(f"tokens DIV {longest} + 1"))
    ).first()
    num_shards = (total_pieces or 0) // shard_pieces + 1

    copies = (
        token_counts.groupBy("key", "tokens")
        .count()
        .selectExpr("*", "explode(sequence(0, count - 1)) AS copy")
    )
    pieces = copies.withColumn(
        "token_start", F.explode(F.sequence(F.lit(0), "tokens", F.lit(longest)))
    ).selectExpr(
        "key.doc_id",
        "key.text_hash",
        "copy",
        "token_start",
        f"least(tokens + 1 - token_start, {longest}) AS n_tokens",
        "xxhash64(key, copy, token_start) AS lot",
    )

    def pack_shard(shard_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("n_tokens", "descending"), ("lot", "ascending")]
        ).drop_columns("lot")
        bins, offsets, lengths = map(
            np.array, best_fit_decreasing(table["n_tokens"].to_pylist(), costs)
        )
        placements = {
            "sequence_id": bins + (shard_key[0].as_py() << _SHARD_BITS),
            "sequence_length": lengths[bins],
        }
        return pa.table(
            {
                **placements,
                "offset": offsets,
                **dict(zip(table.column_names, table.columns)),
            }
        )

    output_template = pieces.selectExpr(
        "0L AS sequence_id", "0L AS sequence_length", "0L AS offset", "* EXCEPT (lot)"
    )
    return pieces.groupBy(F.pmod("lot", F.lit(num_shards))).applyInArrow(
        pack_shard, output_template.schema.toNullable()
    )


def pack_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float],
    padding: int = -1,
    shard_bytes: int = 1 << 23,
) -> DataFrame:
    """Pack all document tokens into training sequences, with the columns described in ``assemble_sequences``.

    Duplicate rows are counted before the shuffle, so a text is shuffled and encoded once for up to 64 copies.
    Texts with more copies are distributed across all tasks. Each task packs shards of about ``shard_bytes`` of text,
    handling even and odd copies separately so that the two copies of a doubled document never share a sequence.
    Rows are processed in sorted order, so task retries are deterministic, but the output depends on the number of
    partitions.

    Null and empty texts produce no tokens. Ids may be null or duplicated, and every duplicate row is packed, as
    copy 0, 1 and so on. Among pieces of equal length, the smaller id is placed first. A long text spans as many
    sequences as it needs, other columns are ignored, and empty input returns no rows.
    """
    sequences_per_batch = _SLOTS_PER_BATCH // _max_sequence_length(costs) + 1
    schema = (
        "sequence_length long, n_tokens long, input_ids array<int>, "
        f"doc_ids array<{docs.select('doc_id').dtypes[0][1]}>, "
        "offsets array<long>, copies array<long>, token_starts array<long>"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            pieces = _split_into_pieces(shard, tokenizer, max(costs))
            for parity in (0, 1):
                sequences = _pack_pieces(
                    [piece for piece in pieces if piece.copy % 2 == parity], costs
                )
                for start in range(0, len(sequences), sequences_per_batch):
                    yield _to_record_batch(
                        sequences[start : start + sequences_per_batch],
                        shard["doc_id"],
                        padding,
                    )

    def pack_texts(texts: DataFrame) -> DataFrame:
        sorted_texts = texts.sortWithinPartitions("key", "first_copy")
        end_copy = f"least(first_copy + {_COPIES_PER_BATCH}, copies) AS end_copy"
        return sorted_texts.selectExpr(
            "key.doc_id", "text", "first_copy", end_copy
        ).mapInArrow(pack_partition, schema)

    keyed_texts = docs.filter(F.col("text") != "").select(document_key(), "text")
    deduped = keyed_texts.groupBy("key").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    is_hot = F.col("copies") > _COPIES_PER_BATCH
    hot_texts = deduped.filter(is_hot).selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BATCH})) AS first_copy"
    )
    rebalanced = hot_texts.repartition(
        session.get_shuffle_partitions(docs.sparkSession), "key", "first_copy"
    )
    packed = pack_texts(
        deduped.filter(~is_hot).selectExpr("*", "0L AS first_copy")
    ).union(pack_texts(rebalanced))
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack ``sizes``, given in descending order. Return each item's bin and offset, and each bin's length."""
    suffix_sums = list(accumulate(reversed(sizes), initial=0))[::-1]

    def cost_per_token(length: int, item_idx: int) -> float:
        capacity = length - sizes[item_idx]
        first_fit_idx = bisect_left(sizes, -capacity, item_idx + 1, key=neg)
        return costs[length] / (
            sizes[item_idx] + min(capacity, suffix_sums[first_fit_idx])
        )

    bins, offsets, loads = [], [], []
    capacities = []
    bins_by_capacity = defaultdict(list)
    for item_idx, size in enumerate(sizes):
        best_fit_idx = bisect_left(capacities, size)
        if best_fit_idx < len(capacities):
            capacity = capacities[best_fit_idx]
            bin_idx = bins_by_capacity[capacity].pop()
            if not bins_by_capacity[capacity]:
                del capacities[best_fit_idx]
        else:
            _, capacity = min(
                (cost_per_token(length, item_idx), length)
                for length in costs
                if length >= size
            )
            bin_idx = len(loads)
            loads.append(0)
        bins.append(bin_idx)
        offsets.append(loads[bin_idx])
        loads[bin_idx] += size
        if not bins_by_capacity[capacity - size]:
            insort(capacities, capacity - size)
        bins_by_capacity[capacity - size].append(bin_idx)
    return (
        bins,
        offsets,
        [
            min((costs[length], length) for length in costs if length >= load)[1]
            for load in loads
        ],
    )


def assemble_sequences(
    docs: DataFrame, pieces: DataFrame, tokenizer: Tokenizer, padding: int = -1
) -> DataFrame:
    """Build the sequences planned by ``plan_sequences``: ``(sequence_id, sequence_length, n_tokens, input_ids, ...)``.

    ``input_ids`` holds ``n_tokens`` ids and is padded to the sequence length. The arrays ``doc_ids``, ``offsets``,
    ``copies`` and ``token_starts`` describe its pieces in order. A text is shuffled once, and encoded once for up
    to 64 copies. The job fails if a piece's text is missing from ``docs``.
    """
    doc_key = F.struct("doc_id", "text_hash").alias("document")
    texts = first_row_per_key(
        docs.withColumn("text_hash", F.xxhash64("text")).select(doc_key, "text"),
        "document",
    )
    placement = F.struct(
        "sequence_id",
        "sequence_length",
        "offset",
        "doc_id",
        "copy",
        "token_start",
        "n_tokens",
    )
    placements = pieces.groupBy(doc_key, F.expr(f"copy DIV {_COPIES_PER_BATCH}")).agg(
        F.collect_list(placement).alias("places")
    )
    required_text = F.expr(
        "nvl(text, raise_error('No text was given for the packed document ' || string(document)))"
    )
    encoded = placements.join(texts, "document", "left").select(
        "places",
        tokenizer.pieces(required_text, "places.token_start", "places.n_tokens").alias(
            "ids"
        ),
    )
    encoded_pieces = encoded.selectExpr("inline(arrays_zip(places, ids))").select(
        "places.*", "ids"
    )

    # Pieces of the same sequence rarely share a task, so map-side aggregation would not reduce the shuffle.
    sequences = (
        encoded_pieces.repartition("sequence_id")
        .groupBy("sequence_id", "sequence_length")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sort_array(
                F.collect_list(
                    F.struct("offset", "doc_id", "copy", "token_start", "ids")
                )
            ).alias("parts"),
        )
    )
    assembled = sequences.withColumn(
        "input_ids", tokenizer.concatenate("parts.ids", "sequence_length", padding)
    )
    array_fields = {
        "doc_ids": "doc_id",
        "offsets": "offset",
        "copies": "copy",
        "token_starts": "token_start",
    }
    return assembled.withColumns(
        {name: F.col("parts")[field] for name, field in array_fields.items()}
    ).drop("parts")


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    return max(costs)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards, flushing each once it reaches ``shard_bytes`` of text, counting all copies."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        copy_counts = batch["end_copy"].to_numpy() - batch["first_copy"].to_numpy()
        row_sizes = (
            np.diff(utf8_buffer(batch["text"])[1]) + _COPY_OVERHEAD_BYTES
        ) * copy_counts
        start = 0
        for end, row_size in enumerate(row_sizes.tolist(), 1):
            if (buffered_bytes := buffered_bytes + row_size) >= shard_bytes:
                yield pa.concat_batches([*buffer, batch[start:end]])
                buffer, buffered_bytes, start = [], 0, end
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _split_into_pieces(
    shard: pa.RecordBatch, tokenizer: Tokenizer, longest: int
) -> list[_Piece]:
    """Split every copy of a shard's texts into pieces, longest first. Copies share their token ids in memory."""
    copy_ranges = map(
        range, shard["first_copy"].to_pylist(), shard["end_copy"].to_pylist()
    )
    pieces = (
        _Piece(row, copy, start, ids[start : start + longest])
        for row, (ids, copy_range) in enumerate(
            zip(tokenizer.encode(shard["text"]), copy_ranges)
        )
        for copy in copy_range
        for start in range(0, len(ids), longest)
    )
    return sorted(pieces, key=lambda piece: -len(piece.ids))


def _pack_pieces(
    pieces: list[_Piece], costs: Mapping[int, float]
) -> list[tuple[int, list[_Piece]]]:
    """Bin-pack the pieces and return a ``(length, pieces)`` tuple for each sequence."""
    bins, _, lengths = best_fit_decreasing([len(piece.ids) for piece in pieces], costs)
    pieces_by_bin = [[] for _ in lengths]
    for bin_idx, piece in zip(bins, pieces):
        pieces_by_bin[bin_idx].append(piece)
    return list(zip(lengths, pieces_by_bin))


def _to_record_batch(
    sequences: list[tuple[int, list[_Piece]]], doc_ids: pa.Array, padding: int
) -> pa.RecordBatch:
    lengths, pieces_by_sequence = zip(*sequences)
    rows, copies, token_starts, ids = zip(
        *(piece for pieces in pieces_by_sequence for piece in pieces)
    )
    slot_offsets = counts_to_offsets(lengths)
    piece_offsets = counts_to_offsets(list(map(len, pieces_by_sequence)))
    token_offsets = counts_to_offsets(list(map(len, ids)))
    n_tokens = np.diff(token_offsets[piece_offsets])
    input_ids = np.full(slot_offsets[-1], padding, np.int32)
    input_ids[concat_ranges(slot_offsets[:-1], n_tokens)] = np.concatenate(ids)
    piece_columns = {
        "doc_ids": doc_ids.take(np.array(rows)),
        "offsets": token_offsets[:-1]
        - token_offsets[piece_offsets][offsets_to_row_indices(piece_offsets)],
        "copies": np.array(copies),
        "token_starts": np.array(token_starts),
    }
    sequence_columns = {
        "sequence_length": np.array(lengths),
        "n_tokens": n_tokens,
        "input_ids": to_list_array(input_ids, slot_offsets),
    }
    return pa.record_batch(
        sequence_columns
        | {
            name: to_list_array(values, piece_offsets)
            for name, values in piece_columns.items()
        }
    )

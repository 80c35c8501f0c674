"""Distributed suffix array construction and repeat detection over multiple symbol sequences.

Suffixes are sorted by prefix doubling with discarding (Dementiev et al., 2008). A suffix's *name* is an
order-preserving id for its first k symbols. Ranking pairs of names k positions apart doubles k, and a suffix is
discarded once its name is unique. A symbol that occurs only once cannot be part of a repeat, so no suffix starts
there; like the end of a sequence, it terminates preceding suffixes with a unique sentinel.

The input is ``sequences (sequence, symbols)``, a materialized table with distinct integer ids.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.rows import balanced_join
from citeweave.operators.ordering import add_row_index
from citeweave.sources.scratch import materialize

_POSITION_KEYS = ("sequence", "offset")
_UNBOUNDED = 1 << 62


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array ``(rank, sequence, offset, names)``, with names for prefix lengths 1, 2, 4, ..."""
    positions = sequences.selectExpr(
        "sequence", "posexplode(symbols) AS (offset, symbol)"
    )
    state = _rank_by_keys(positions, ["symbol"], min_ties=2).selectExpr(
        "sequence",
        "bigint(offset)",
        "new_name AS name",
        "array(new_name) AS names",
        "true AS is_tied",
    )
    resolved_dfs = []
    while True:
        state = materialize(_with_lookahead_rank(state, width=1 << len(resolved_dfs)))
        resolved_dfs.append(
            state.filter("names IS NOT NULL AND NOT is_tied").select(
                "sequence", "offset", "names"
            )
        )
        if state.filter("is_tied").isEmpty():
            return add_row_index(
                reduce(DataFrame.union, resolved_dfs), ["names"], "rank"
            )
        state = _rank_by_keys(state.filter("is_needed"), ["name", "onward"]).selectExpr(
            "sequence",
            "offset",
            "new_name AS name",
            "IF(is_tied, array_append(names, new_name), NULL) AS names",
            "ties > 1 AS is_tied",
        )


def _rank_by_keys(df: DataFrame, keys: list[str], min_ties: int = 1) -> DataFrame:
    """Add ``new_name``, an id ordered by ``keys``, and ``ties``, its row count. Keys are aggregated before sorting."""
    key_counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("ties"))
        .filter(F.col("ties") >= min_ties)
    )
    ranked_keys = key_counts.orderBy(*keys).withColumn(
        "new_name", F.monotonically_increasing_id()
    )
    return balanced_join(df, ranked_keys, keys, _POSITION_KEYS)


def _with_lookahead_rank(state: DataFrame, width: int) -> DataFrame:
    """Add the name ``width`` positions ahead, and flag rows whose own name may be needed in a later iteration."""
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    sentinel = -1 - F.monotonically_increasing_id()
    lookahead = F.max("name").over(sequence_window.rangeBetween(width, width))
    follows_tie = (
        F.max("is_tied")
        .over(sequence_window.rangeBetween(-width, -width))
        .eqNullSafe(True)
    )
    with_lookahead = state.withColumns(
        {"onward": lookahead, "is_needed": F.col("is_tied") | follows_tie}
    )
    return with_lookahead.withColumn("onward", F.coalesce("onward", sentinel))


def find_frequent_symbol_positions(
    suffixes: DataFrame, min_sequences: int
) -> DataFrame:
    """Return ``(sequence, offset)`` for every repeated symbol that occurs in at least ``min_sequences`` sequences."""
    positions = suffixes.selectExpr(*_POSITION_KEYS, "names[0] AS name")
    sequence_counts = positions.groupBy("name").agg(
        F.count_distinct("sequence").alias("sequences")
    )
    frequent_symbols = sequence_counts.filter(
        F.col("sequences") >= min_sequences
    ).select("name")
    return balanced_join(
        positions, frequent_symbols, ["name"], _POSITION_KEYS, "left_semi"
    ).drop("name")


def compute_lcp_array(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return ``(rank, sequence, offset, lcp)``: each suffix's longest common prefix (LCP) with the previous rank.

    The names shared by two adjacent suffixes bound the LCP to within a factor of two, and comparing symbols gives
    the exact length. Pairs with the same alignment in one window of ``width`` positions end at the same mismatch,
    so they share a single comparison.
    """
    previous = suffixes.selectExpr(
        "rank + 1 AS rank", "struct(sequence, offset, names) AS before"
    )
    pairs = suffixes.join(previous, "rank", "left").withColumn(
        "shared", _common_prefix_length("names", "before.names")
    )
    pairs = materialize(
        pairs.withColumn("before", F.col("before").dropFields("names")).drop("names")
    )

    aligned = pairs.filter("shared > 0").selectExpr(
        "*",
        "before.sequence AS other",
        "before.offset - offset AS shift",
        "shiftleft(1L, int(shared) - 1) AS width",
    )
    matches = aligned.groupBy(
        "sequence",
        "other",
        "shift",
        "width",
        F.expr("offset DIV width").alias("window"),
    ).agg(
        F.min("offset").alias("first"),
        F.collect_list(F.struct("rank", "offset")).alias("members"),
    )
    matches = _with_symbols(
        matches, sequences, "other", F.col("first") + F.col("shift"), "theirs"
    )
    matches = _with_symbols(matches, sequences, "sequence", F.col("first"), "ours")
    match_ends = matches.withColumn(
        "end", F.col("first") + F.col("width") + _common_prefix_length("ours", "theirs")
    )
    matched = match_ends.select("sequence", "end", F.inline("members")).withColumn(
        "lcp", F.col("end") - F.col("offset")
    )
    unmatched = pairs.filter("shared IS NULL OR shared = 0").selectExpr(
        "rank", "sequence", "offset", "0L AS lcp"
    )
    return unmatched.union(matched.select(*unmatched.columns))


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _with_symbols(
    matches: DataFrame,
    sequences: DataFrame,
    sequence_col: str,
    start: Column,
    output_col: str,
) -> DataFrame:
    """Add the ``width`` symbols at ``start + width`` of the sequence in ``sequence_col``, reading each sequence once."""

    def add_symbol_slice(match: Column) -> Column:
        slice_start = (match["start"] + match["width"] + 1).cast("int")
        length = match["width"].cast("int")
        return match.withField(output_col, F.slice("symbols", slice_start, length))

    by_sequence = matches.withColumn("start", start).groupBy(
        F.col(sequence_col).alias("owner")
    )
    by_sequence = by_sequence.agg(F.collect_list(F.struct("*")).alias("matches"))
    return by_sequence.join(sequences.toDF("owner", "symbols"), "owner").select(
        F.inline(F.transform("matches", add_symbol_slice))
    )


def longest_previous_factors(
    sequences: DataFrame, block_ranks: int = 1 << 12, suffixes: DataFrame | None = None
) -> DataFrame:
    """Return ``(sequence, offset, length)``: the longest substring at each position that also starts earlier.

    The length is the depth of the innermost LCP interval in which the suffix is not the earliest. Each block of
    ``block_ranks`` ranks resolves its inner intervals. The few suffixes that might have a longer match outside
    their block are regrouped into blocks ``block_ranks`` times wider. Pass ``suffixes`` to reuse a suffix array.
    """
    suffixes = build_suffix_array(sequences) if suffixes is None else suffixes
    num_suffixes = suffixes.count()
    width = 1
    resolved_dfs = []
    unresolved = compute_lcp_array(suffixes, sequences).selectExpr(
        "*", "0L AS length", "true AS is_open"
    )
    while width < num_suffixes:
        width *= block_ranks
        blocks = unresolved.groupBy(F.expr(f"rank DIV {width}"))
        scanned = materialize(
            blocks.applyInArrow(_scan_block, unresolved.schema.toNullable())
        )
        resolved_dfs.append(scanned.filter("NOT is_open"))
        unresolved = scanned.filter("is_open")
    return (
        reduce(DataFrame.union, resolved_dfs, unresolved)
        .filter("length > 0")
        .select("sequence", "offset", "length")
    )


def _scan_block(block: pa.Table) -> pa.Table:
    """Match each suffix to the nearest earlier one on each side, and recompute ``lcp`` between unresolved suffixes.

    Other blocks do not need a resolved suffix: its match starts earlier and shares as long a prefix with them.
    """
    block = block.sort_by("rank")
    positions = list(zip(block["sequence"].to_pylist(), block["offset"].to_pylist()))
    lcp = block["lcp"].to_pylist()
    left_match, left_boundary_lcp = _lcp_with_nearest_earlier(positions, lcp)
    right_match, right_boundary_lcp = _lcp_with_nearest_earlier(
        positions[::-1], [_UNBOUNDED, *lcp[:0:-1]]
    )
    length = np.maximum.reduce(
        [block["length"].to_numpy(), left_match, right_match[::-1]]
    )
    is_unresolved = np.maximum(left_boundary_lcp, right_boundary_lcp[::-1]) > length

    unresolved_indices = np.flatnonzero(is_unresolved)
    merged_lcp = np.array(lcp)
    merged_lcp[unresolved_indices] = np.minimum.reduceat(
        merged_lcp, np.insert(unresolved_indices[:-1] + 1, 0, 0)
    )
    key_columns = {name: block[name] for name in ("rank", "sequence", "offset")}
    return pa.table(
        key_columns | {"lcp": merged_lcp, "length": length, "is_open": is_unresolved}
    )


def _lcp_with_nearest_earlier(
    positions: list[tuple[int, int]], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding entry that starts earlier, or else with the block boundary."""
    match_lcp, boundary_lcp = np.zeros((2, len(positions)), np.int64)
    stack = []
    for index, (position, min_lcp) in enumerate(zip(positions, lcp)):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        (match_lcp if stack else boundary_lcp)[index] = min_lcp
        stack.append((position, min_lcp))
    return match_lcp, boundary_lcp

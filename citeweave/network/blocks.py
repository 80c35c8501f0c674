"""Iterative neighbour aggregation that shuffles packed numeric arrays instead of rows keyed by id.

Papers are hash-partitioned into blocks of bounded size, one per task. The edges between two blocks are grouped into
bundles that share an endpoint, and a superstep shuffles at most one value per bundle. The shared endpoint stores one
entry for the whole bundle, so a high-degree paper's edges are spread across its neighbours' blocks, avoiding skew.

The state of a block is a matrix with one column per paper and one row, called a lane, per quantity.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.network.messaging import create_superstep_session
from citeweave.operators.graph import CitationGraph
from citeweave.sources.scratch import WorkingTable, checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 4_000_000
_OTHER_END = {"src": "dst", "dst": "src"}
# A packet holds one value per bundle from the peer block, or one value per paper if peer is null.
# Only packets of a checkpointed state have totals.
_PACKETS_SCHEMA = "block INT, peer INT, end STRING, lane INT, mask BINARY, numbers BINARY, totals ARRAY<DOUBLE>"
_PACKETS_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "peer": pa.int32(), "end": pa.string(), "lane": pa.int32()}
    | {"mask": pa.binary(), "numbers": pa.binary(), "totals": pa.list_(pa.float64())}
)
# A side maps a block's local paper indices to bundle indices, for one peer block and one endpoint (src or dst).
_SIDES_SCHEMA = "block INT, peer INT, end STRING, papers BINARY, bundles BINARY, degrees BINARY, ids ARRAY<{}>"


@dataclass(frozen=True)
class Superstep:
    """One round of sum aggregation along the edges, from the endpoints in ``senders`` to the opposite endpoints.

    ``split(state, out_degree)`` returns the lanes that papers retain and the lanes they send to every neighbour.
    Incoming values are added to the leading retained lanes, matched by index.
    """

    senders: tuple[str, ...]
    split: Callable[
        [np.ndarray, np.ndarray], tuple[Sequence[np.ndarray], Sequence[np.ndarray]]
    ]


class BlockGraph:
    """Cached edge bundles and a checkpointed state, initially two lanes: each paper's out-degree and in-degree."""

    def __init__(self, spark: SparkSession, sides: DataFrame, ids: DataFrame):
        self.sides = sides
        self._spark = spark
        self._ids = ids
        self._saved: WorkingTable | None = None

    def advance(
        self,
        initialize: Callable[[np.ndarray], np.ndarray],
        steps: Sequence[Superstep],
        finalize: Callable[
            [np.ndarray, np.ndarray], tuple[np.ndarray, Sequence[float]]
        ],
    ) -> list[np.ndarray]:
        """Run ``steps`` on ``initialize(state)`` as one job, checkpoint the next state and free the shuffle files.

        ``finalize(state, updated_state)`` returns a block's next state and a few totals. Returns each block's totals.
        """

        def make_stage(
            step: Superstep | None, is_first: bool
        ) -> Callable[[pa.Table, pa.Table], pa.Table]:
            def process_block(sides: pa.Table, packets: pa.Table) -> pa.Table:
                block = _Block(sides, packets)
                state = initialize(block.saved()) if is_first else block.received()
                rows = (
                    block.send(step, state)
                    if step
                    else block.save(*finalize(block.saved(), state))
                )
                return pa.Table.from_pylist(list(rows), _PACKETS_ARROW_SCHEMA)

            return process_block

        packets = saved_state = self._state()
        for i, step in enumerate([*steps, None]):
            incoming = (
                packets
                if step or packets is saved_state
                else packets.union(saved_state)
            ).groupBy("block")
            packets = (
                self.sides.groupBy("block")
                .cogroup(incoming)
                .applyInArrow(make_stage(step, i == 0), _PACKETS_SCHEMA)
            )
        self._saved = (
            self._saved.replaced_by(packets) if self._saved else WorkingTable(packets)
        )
        totals = sorted(
            self._saved.frame.filter("lane = 0").select("block", "totals").collect()
        )
        return [np.array(row.totals) for row in totals]

    def rows(self, **lanes: int) -> DataFrame:
        """Return ``id`` and the given state lanes as named columns, materialized and bound to the caller's session."""

        def unpack(ids: pa.Table, packets: pa.Table) -> pa.Table:
            state = _Block(ids.drop_columns("ids"), packets).saved()
            return pa.table(
                {"id": ids["ids"][0].values}
                | {name: state[lane] for name, lane in lanes.items()}
            )

        schema = self._ids.selectExpr(
            "get(ids, 0) AS id", *(f"double(NULL) AS {name}" for name in lanes)
        ).schema
        papers = (
            self._ids.groupBy("block")
            .cogroup(self._state().groupBy("block"))
            .applyInArrow(unpack, schema)
        )
        return session.bind_to_session(WorkingTable(papers).frame, self._spark)

    def _state(self) -> DataFrame:
        return (
            self._saved.frame
            if self._saved
            else self.sides.sparkSession.createDataFrame([], _PACKETS_SCHEMA).limit(0)
        )


@contextmanager
def in_blocks(
    graph: CitationGraph, edges_per_block: int = EDGES_PER_BLOCK
) -> Iterator[BlockGraph]:
    """Partition and cache ``graph`` for repeated supersteps. Results must be fetched before the context exits."""
    spark = create_superstep_session(
        graph.spark, graph.mentions.count(), edges_per_block
    )
    # The UDFs return Arrow's regular string and binary types, not the large variants.
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "false")
    edges = session.bind_to_session(graph.edges, spark)
    block_keys = _find_partition_keys(spark)
    id_type = edges.select(F.coalesce("src", "dst")).dtypes[0][1]
    schema = _SIDES_SCHEMA.format(id_type)
    id_cols = {end: F.col(end).cast(id_type) for end in _OTHER_END}
    block_cols = {
        f"{end}_block": F.lit(block_keys)[F.pmod(F.xxhash64(ids), len(block_keys))]
        for end, ids in id_cols.items()
    }
    bundled = (
        edges.withColumns(id_cols | block_cols)
        .groupBy(*block_cols)
        .applyInArrow(_bundle_edges, schema)
    )
    indexed = WorkingTable(bundled.groupBy("block").applyInArrow(_index_papers, schema))
    sides = checkpoint(
        indexed.frame.drop("ids").repartition("block").sortWithinPartitions("block")
    ).persist()
    try:
        yield BlockGraph(graph.spark, sides, indexed.frame.filter("peer IS NULL"))
    finally:
        sides.unpersist()
        indexed.discard()


def _find_partition_keys(spark: SparkSession) -> list[int]:
    """Find one integer key that hashes to each shuffle partition. Consecutive keys would collide and cause skew."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = spark.range(32 * num_partitions, numPartitions=1).selectExpr(
        "int(id) AS label"
    )
    min_keys = candidates.groupBy(F.pmod(F.hash("label"), num_partitions)).agg(
        F.min("label")
    )
    return sorted(key for _, key in min_keys.collect())


def _bundle_edges(edges: pa.Table) -> pa.Table:
    """Build the src and dst sides for one pair of blocks, bundling each edge by its more frequent endpoint."""
    encoded = {
        end: edges[end].combine_chunks().dictionary_encode() for end in _OTHER_END
    }
    src, dst = (
        encoded[end].indices.to_numpy().astype(np.int64) for end in ("src", "dst")
    )
    bundle_by_src = np.bincount(src)[src] > np.bincount(dst)[dst]
    bundle_keys = np.where(bundle_by_src, -1 - src, dst)
    order = np.argsort(bundle_keys, kind="stable")
    _, offsets, sizes = np.unique(
        bundle_keys[order], return_index=True, return_counts=True
    )
    bundles = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    sides = []
    for end, is_shared in (
        ("src", bundle_by_src[order]),
        ("dst", ~bundle_by_src[order]),
    ):
        is_entry = ~is_shared
        is_entry[offsets] = True
        degrees = np.where(is_shared, sizes[bundles], 1)[is_entry].astype(np.int32)
        block, peer = (
            edges[f"{name}_block"][0].as_py() for name in (end, _OTHER_END[end])
        )
        ids = edges[end].combine_chunks().take(order[is_entry])
        sides.append(
            _build_side_table(
                block, peer, end, ids, bundles=bundles[is_entry], degrees=degrees
            )
        )
    return pa.concat_tables(sides)


def _index_papers(sides: pa.Table) -> pa.Table:
    """Dictionary-encode the ids in a block's sides, and append a row with the dictionary and each paper's degrees."""
    encoded = pc.list_flatten(sides["ids"]).combine_chunks().dictionary_encode()
    indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum(pc.list_value_length(sides["ids"]).to_numpy())[:-1],
    )
    ids, indexed = encoded.dictionary, []
    degrees = np.zeros((2, len(ids)))
    for side, papers in zip(sides.drop_columns("ids").to_pylist(), indices):
        np.add.at(
            degrees[int(side["end"] == "dst")],
            papers,
            np.frombuffer(side["degrees"], np.int32).astype(float),
        )
        bundles = np.frombuffer(side["bundles"], np.int32)
        indexed.append(
            _build_side_table(
                side["block"],
                side["peer"],
                side["end"],
                ids[:0],
                papers=papers,
                bundles=bundles,
            )
        )
    return pa.concat_tables(
        [
            *indexed,
            _build_side_table(
                sides["block"][0].as_py(), None, None, ids, degrees=degrees
            ),
        ]
    )


def _build_side_table(
    block: int, peer: int | None, end: str | None, ids: pa.Array, **arrays: np.ndarray
) -> pa.Table:
    packed = {
        name: [arrays[name].tobytes() if name in arrays else b""]
        for name in ("papers", "bundles", "degrees")
    }
    key_values = {"block": block, "peer": peer, "end": end}
    keys = {
        name: pa.array([value], _PACKETS_ARROW_SCHEMA.field(name).type)
        for name, value in key_values.items()
    }
    return pa.table(
        keys | packed | {"ids": pa.ListArray.from_arrays([0, len(ids)], ids)}
    )


class _Block:
    """Task-local view of one block: its sides of the edge bundles and its incoming packets."""

    def __init__(self, sides: pa.Table, packets: pa.Table):
        self._label = sides["block"][0].as_py()
        self._packets = packets
        self._sides = {}
        for row, (peer, end) in enumerate(
            zip(sides["peer"].to_pylist(), sides["end"].to_pylist())
        ):
            if peer is None:
                self._degrees = np.frombuffer(
                    sides["degrees"][row].as_buffer()
                ).reshape(2, -1)
            else:
                buffers = (
                    sides[name][row].as_buffer() for name in ("papers", "bundles")
                )
                self._sides[peer, end] = [
                    np.frombuffer(buffer, np.int32) for buffer in buffers
                ]

    def saved(self) -> np.ndarray:
        packets = self._packets.filter(self._packets["totals"].is_valid()).to_pylist()
        return self._lanes(packets) if packets else self._degrees

    def received(self) -> np.ndarray:
        packets = [
            packet for packet in self._packets.to_pylist() if packet["totals"] is None
        ]
        state = self._lanes([packet for packet in packets if packet["peer"] is None])
        incoming = {
            (p["lane"], p["peer"], p["end"]): p
            for p in packets
            if p["peer"] is not None
        }
        # Sum in a fixed order so that floating-point rounding is deterministic across task retries.
        for (lane, peer, end), packet in sorted(incoming.items()):
            papers, bundles = self._sides[peer, end]
            np.add.at(
                state[lane],
                *_sparse_updates(
                    papers, _decode_sparse(packet, bundles[-1] + 1).take(bundles)
                ),
            )
        return state

    def send(self, step: Superstep, state: np.ndarray) -> Iterator[dict]:
        retained, outgoing = step.split(state, self._degrees[0])
        yield from (
            {"block": self._label, "lane": lane, **_encode_sparse(values)}
            for lane, values in enumerate(retained)
        )
        for lane, values in enumerate(outgoing):
            for (peer, end), (papers, bundles) in self._sides.items():
                if end in step.senders and (entries := values.take(papers)).any():
                    header = {
                        "block": peer,
                        "peer": self._label,
                        "end": _OTHER_END[end],
                        "lane": lane,
                    }
                    yield header | _encode_sparse(
                        np.bincount(*_sparse_updates(bundles, entries))
                    )

    def save(self, state: np.ndarray, totals: Sequence[float]) -> Iterator[dict]:
        for lane, values in enumerate(state):
            yield {
                "block": self._label,
                "lane": lane,
                "totals": [float(total) for total in totals],
                **_encode_sparse(values),
            }

    def _lanes(self, packets: list[dict]) -> np.ndarray:
        state = np.empty((len(packets), self._degrees.shape[1]))
        for packet in packets:
            state[packet["lane"]] = _decode_sparse(packet, state.shape[1])
        return state


def _sparse_updates(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values for a scatter-add, dropping zeros if they are the majority."""
    mask = values != 0
    selection = (
        np.flatnonzero(mask) if 2 * np.count_nonzero(mask) < len(mask) else slice(None)
    )
    return indices[selection], values[selection].astype(float, copy=False)


def _encode_sparse(values: np.ndarray) -> dict[str, bytes]:
    """Losslessly encode ``values`` as a bitmask plus the non-zero values, stored as int8 if they all fit."""
    mask = values != 0
    nonzero = values.compress(mask).astype(float, copy=False)
    as_int8 = nonzero.clip(-128, 127).astype(np.int8)
    return {
        "mask": np.packbits(mask).tobytes(),
        "numbers": (as_int8 if (as_int8 == nonzero).all() else nonzero).tobytes(),
    }


def _decode_sparse(packet: dict, size: int) -> np.ndarray:
    indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(packet["mask"], np.uint8)).view(bool)
    )
    values = np.zeros(
        size, np.int8 if len(packet["numbers"]) == len(indices) else float
    )
    values[indices] = np.frombuffer(packet["numbers"], values.dtype)
    return values

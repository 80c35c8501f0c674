"""Pregel-style message passing: the join that sends each paper's state to its neighbours in every superstep."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_salt_count,
    replicate_across_salts,
    add_salt,
)
from citeweave.sources.scratch import WorkingTable, checkpoint

Step = Callable[[DataFrame], DataFrame]

# Supersteps per job. Checkpointing the state after each job bounds both plan size and work lost on failure.
STEPS_PER_CHECKPOINT = 8
MIN_LINKS_PER_TASK = 50_000
_LINKS_PER_TASK = 2_000_000
# For supersteps that send a whole vector, or many rows, along each link.
HEAVY_STEP_LINKS_PER_TASK = 500_000
_FIXED_PARTITIONING_CONF = {
    **session.SHUFFLE_CLEANUP_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    # Let identical supersteps reuse one generated class, even across sessions, to avoid repeated warm-up.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class MessagePassingGraph:
    """Adjacency lists, cached and partitioned by sender so that a superstep shuffles only its messages."""

    spark: SparkSession
    lists: DataFrame
    link_count: int
    keys: list[str]
    payload: list[str]
    pieces: Column | None
    copies: Column | None

    def send(
        self, state: DataFrame, condition: str = "true", *, keep: bool = True
    ) -> DataFrame:
        """Send the ``state`` rows that match ``condition`` along their links; ``id`` becomes the receiver.

        With ``keep``, every input row is also returned unchanged and flagged ``own``. A single aggregation can then
        merge the previous state with the messages, so chained supersteps read each state only once.
        """
        state_cols = [name for name in state.columns if name != "id"]
        join_keys = self.keys
        is_first_list = "coalesce(_chunk, 0) = 0"
        if self.pieces is not None:
            state = replicate_across_salts(
                state, F.when(F.expr(condition), self.pieces).otherwise(1), "_piece"
            )
            join_keys = [*join_keys, "_piece"]
            is_first_list = f"{is_first_list} AND _piece = 0"
        if self.copies is not None:
            # A row that sends no messages needs no links, so it can take any salt.
            salt_count = F.when(
                F.expr(condition), _link_replication_factor(self.copies, self.pieces)
            ).otherwise(self.copies)
            state, join_keys = add_salt(state, salt_count, "_copy"), [
                *join_keys,
                "_copy",
            ]
        receivers = f"IF(({condition}) AND _to IS NOT NULL, _to, array())"
        own_row_count = "0"
        if keep:
            receivers = f"concat(IF({is_first_list}, array(id), array()), {receivers})"
            own_row_count = f"int({is_first_list})"
        messages = state.join(
            self.lists, join_keys, "left" if keep else "inner"
        ).selectExpr(
            f"posexplode({receivers}) AS (_slot, id)",
            f"{own_row_count} AS _own_rows",
            *state_cols,
            *self.payload,
        )
        payload_exprs = [
            f"get({name}, _slot - _own_rows) AS {name}" for name in self.payload
        ]
        return messages.selectExpr(
            "id", *state_cols, *payload_exprs, "_slot < _own_rows AS own"
        )

    def send_in_parts(self, state: DataFrame) -> list[DataFrame]:
        """Split the output of ``send`` by receiver hash into batches that are each small enough for one job."""
        num_batches = max(
            1, math.ceil(self.link_count / session.get_messages_per_job(self.spark))
        )
        messages = self.send(state)
        return [
            messages.filter(f"pmod(xxhash64(id), {num_batches}) = {batch}")
            for batch in range(num_batches)
        ]

    def save(
        self, state: DataFrame, replacing: WorkingTable | None = None
    ) -> WorkingTable:
        """Compute and checkpoint ``state``, then release its shuffle files and the checkpoint it replaces."""
        state_table = WorkingTable(state, runner=self.lists.sparkSession)
        if replacing:
            replacing.discard()
        return state_table

    def repeat(self, state_table: WorkingTable, step: Step, steps: int) -> WorkingTable:
        """Replace ``state_table`` with the state after ``steps`` supersteps. Larger graphs run fewer per job."""
        steps_per_job = max(
            1, session.get_messages_per_job(self.spark) // max(1, self.link_count)
        )
        for completed_steps in range(0, steps, steps_per_job):
            state = state_table.frame
            for _ in range(min(steps_per_job, steps - completed_steps)):
                state = step(state)
            state_table = self.save(state, replacing=state_table)
        return state_table

    def settle(
        self,
        state: DataFrame,
        step: Step,
        active_condition: str,
        steps_per_save: int = STEPS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Repeat ``step`` until no row matches ``active_condition`` (no iteration limit); return the saved state."""
        state_table = None
        while True:
            for _ in range(steps_per_save):
                state = step(state)
            state_table = self.save(state, replacing=state_table)
            state = state_table.frame
            if state.filter(active_condition).isEmpty():
                return state

    def spread(
        self,
        state: DataFrame,
        keys: Sequence[str],
        step: Step,
        active_col: str,
        update_condition: str = "false",
    ) -> DataFrame:
        """Like ``settle``, for mostly inactive states: shuffle only the rows changed since the last checkpoint.

        The boolean ``active_col`` flags the rows that have yet to send. The output of ``step`` is upserted on ``keys``:
        it replaces an existing row only if ``update_condition`` holds, which sees that row as ``known_<name>`` columns.
        """
        value_cols = [name for name in state.columns if name not in (*keys, active_col)]
        state_table = self.save(state)
        while not (active := state_table.frame.filter(active_col)).isEmpty():
            known = state_table.frame.selectExpr(
                *keys,
                "true AS is_known",
                *(f"{name} AS known_{name}" for name in value_cols),
            )
            known = (
                session.bind_to_session(known, self.lists.sparkSession)
                .repartition(*keys)
                .sortWithinPartitions(*keys)
            )
            known.persist()
            try:
                for _ in range(STEPS_PER_CHECKPOINT):
                    candidates = step(active).join(known, list(keys), "left")
                    active = candidates.filter(
                        f"is_known IS NULL OR {update_condition}"
                    ).select(*state.columns)
                latest_exprs = (
                    f"IF({active_col} IS NULL, known_{name}, {name}) AS {name}"
                    for name in value_cols
                )
                merged = active.join(known, list(keys), "full").selectExpr(
                    *keys, *latest_exprs, f"{active_col} IS TRUE AS {active_col}"
                )
                state_table = self.save(merged, replacing=state_table)
            finally:
                known.unpersist()
        return state_table.frame

    def sweep(self, start: str, merge_expr: str) -> DataFrame:
        """Return the keys and one value per vertex of a DAG, computed in topological order using each link once.

        The expression ``start`` gives the initial value and may reference ``waiting``, the vertex's in-degree.
        The aggregate ``merge_expr`` combines it with incoming values. A vertex sends once it has received a message
        from every predecessor, and is removed from the state at the next checkpoint.
        """
        endpoints = self.lists.selectExpr(
            "posexplode(concat(array(id), _to)) AS (_slot, id)", *self.keys[1:]
        )
        in_degrees = endpoints.groupBy(*self.keys).agg(
            F.expr("count_if(_slot > 0) AS waiting")
        )
        state = session.bind_to_session(in_degrees, self.spark).selectExpr("*", start)
        finished = []
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    self.send(state, "waiting = 0")
                    .groupBy(*self.keys)
                    .agg(
                        F.expr("sum(IF(own AND waiting > 0, waiting, -1)) AS waiting"),
                        F.expr(merge_expr),
                    )
                )
            saved_state = self.save(state).frame
            finished.append(saved_state.filter("waiting < 0").drop("waiting"))
            state = saved_state.filter("waiting >= 0")
            if state.filter("waiting = 0").isEmpty():
                return reduce(DataFrame.union, finished)


@contextmanager
def network(
    links: DataFrame,
    lanes: Sequence[str] = (),
    crowded: HotKeys | None = None,
    links_per_task: int = _LINKS_PER_TASK,
) -> Iterator[MessagePassingGraph]:
    """Build a cached graph from ``links`` ``(id, to, ...)``. Pass a materialized table, as it is scanned three times.

    ``lanes`` are additional join keys between state rows and links. Any other link columns are delivered as the
    message payload. The links of a hot sender are salted across several tasks. The links of a ``crowded`` id, one
    expected to have very many state rows, are replicated to several tasks. The partition count is chosen so that
    each task gets at most roughly ``links_per_task`` links.

    ``save`` runs the supersteps in an isolated session that uses the same partitioning for all shuffles, so each
    superstep's output is already co-partitioned for the next join. Results must be saved before the context exits.
    """
    spark, keys = links.sparkSession, ["id", *lanes]
    payload_cols = [name for name in links.columns if name not in (*keys, "to")]
    link_count = links.count()
    salt_count = get_salt_count(
        "id", find_hot_keys(links, "id")[0], session.get_rows_per_salt(spark)
    )
    partition_keys = keys
    if salt_count is not None:
        links, partition_keys = add_salt(links, salt_count, "_piece", ["to"]), [
            *keys,
            "_piece",
        ]
    replica_count = (
        get_salt_count("id", crowded, session.get_rows_per_salt(spark))
        if crowded
        else None
    )
    if replica_count is not None:
        links, partition_keys = replicate_across_salts(
            links, _link_replication_factor(replica_count, salt_count), "_copy"
        ), [*partition_keys, "_copy"]

    row_index = (
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy("to")) - 1
    )
    adjacency_lists = (
        links.withColumn("_chunk", F.floor(row_index / session.get_list_limit(spark)))
        .groupBy(*partition_keys, "_chunk")
        .agg(F.collect_list(F.struct("to", *payload_cols)).alias("_links"))
        .select(
            *partition_keys,
            "_chunk",
            F.col("_links.to").alias("_to"),
            *(f"_links.{name}" for name in payload_cols),
        )
        .sortWithinPartitions(*partition_keys)
    )
    superstep_session = create_superstep_session(spark, link_count, links_per_task)
    adjacency_lists = checkpoint(
        session.bind_to_session(adjacency_lists, superstep_session)
    ).persist()
    try:
        yield MessagePassingGraph(
            spark,
            adjacency_lists,
            link_count,
            keys,
            payload_cols,
            salt_count,
            replica_count,
        )
    finally:
        adjacency_lists.unpersist()


def create_superstep_session(
    spark: SparkSession, links: int, links_per_task: int
) -> SparkSession:
    """Create an isolated session with a fixed shuffle partition count, sized for the number of ``links``."""
    num_partitions = _compute_task_count(spark, links, links_per_task)
    return session.create_isolated_session(
        spark,
        {
            **_FIXED_PARTITIONING_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )


def _compute_task_count(spark: SparkSession, links: int, links_per_task: int) -> int:
    """Return the task count for the fewest full waves (one task per core) that ``links_per_task`` allows.

    In every superstep, each task reports to the driver and writes a shuffle block for every other task, even if tiny.
    """
    tasks_per_wave = min(
        session.choose_partition_count(spark, links, MIN_LINKS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return tasks_per_wave * max(1, math.ceil(links / (tasks_per_wave * links_per_task)))


def _link_replication_factor(copies: Column, salt_count: Column | None) -> Column:
    """Return ``copies``, or 1 for links that are already salted across several tasks."""
    return copies if salt_count is None else F.when(salt_count > 1, 1).otherwise(copies)


def to_bidirectional_links(edges: DataFrame) -> DataFrame:
    """Return a forward and a reverse link ``(id, to, forward, ...)`` per edge, keeping its other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    directions = "struct(src AS id, dst AS to, true AS forward), struct(dst AS id, src AS to, false AS forward)"
    return edges.selectExpr(f"inline(array({directions}))", *other_cols)

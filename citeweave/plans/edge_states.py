"""Incrementally maintain a table of open and closed citations without recomputing or rewriting the whole graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.closure import flag_closed_edges
from citeweave.operators.graph import CitationGraph
from citeweave.operators.neighbourhood import read_edges_for_papers, expand_with_citers
from citeweave.plans.loads import apply_puts
from citeweave.sources import filesystem, keyed_table
from citeweave.sources.merged_table import MergeOnReadTable
from citeweave.sources.scratch import materialize

_STATE_EXPR = "IF(is_closed, 'closed', 'open')"


def save_edge_states(spark: SparkSession, table: str, states: str) -> DataFrame:
    """Write ``(src, dst, is_closed)`` for every edge of the keyed table to the table ``states``."""
    state_table, citer_index = _open_state_tables(spark, states)
    version = (state_table.last_batch() or 0) + 1
    graph = CitationGraph.from_papers(keyed_table.scan_papers(spark, table))
    citer_index.upsert(graph.mentions, version, replace=True)
    states_df = flag_closed_edges(graph).selectExpr(
        "src", "dst", f"{_STATE_EXPR} AS state", f"{version}L AS version"
    )
    state_table.upsert(states_df, version, replace=True)
    return read_edge_states(spark, states)


def read_edge_states(spark: SparkSession, states: str) -> DataFrame:
    """Read the saved ``(src, dst, is_closed)`` of every edge."""
    state_table, _ = _open_state_tables(spark, states, must_exist=True)
    return (
        state_table.read()
        .filter("state != 'absent'")
        .selectExpr("src", "dst", "state = 'closed' AS is_closed")
    )


def update_edge_states(
    spark: SparkSession,
    table: str,
    puts: DataFrame,
    states: str,
    initial: str | None = None,
) -> DataFrame:
    """Apply ``puts`` to the keyed table, incrementally update the ``states`` table and return the changes.

    Returns ``(src, dst, state_before, state_after)``, where a state is ``closed``, ``open`` or ``absent``. Reads
    of both tables are pruned to the files of the affected papers, and only changed states are written.
    Changes are computed against the saved states, so the update is idempotent and can be retried after a
    failure between the two table writes. See ``apply_puts`` for ``initial``.
    """
    state_table, citer_index = _open_state_tables(spark, states, must_exist=True)
    version = state_table.last_batch() + 1
    apply_puts(spark, table, puts, initial)

    def read_papers_by_id(ids: DataFrame) -> DataFrame:
        return keyed_table.unpack_refs(
            keyed_table.read_candidate_rows_for_keys(spark, table, ids)
        ).join(ids, "id", "left_semi")

    affected_ids = expand_with_citers(
        citer_index, puts.select("row_key"), before=version
    )
    required_ids = read_papers_by_id(affected_ids).select(
        F.explode(F.array_append("refs", F.col("id"))).alias("id")
    )
    subgraph = CitationGraph.from_papers(
        read_papers_by_id(materialize(required_ids.distinct()))
    ).materialized()

    old_states = _get_latest_states(
        read_edges_for_papers(state_table, affected_ids)
    ).selectExpr("src", "dst", "state AS state_before")
    new_states = flag_closed_edges(subgraph, affected_ids).selectExpr(
        "src", "dst", f"{_STATE_EXPR} AS state_after"
    )
    joined_df = old_states.join(new_states, ["src", "dst"], "full").fillna(
        "absent", ["state_before", "state_after"]
    )
    changes = materialize(joined_df.filter("state_before != state_after"))
    citer_index.upsert(
        changes.filter("state_before = 'absent'").select("src", "dst"), version
    )
    state_table.upsert(
        changes.selectExpr(
            "src", "dst", "state_after AS state", f"{version}L AS version"
        ),
        version,
    )
    return changes


def _open_state_tables(
    spark: SparkSession, states: str, must_exist: bool = False
) -> tuple[MergeOnReadTable, MergeOnReadTable]:
    """Open the state table (keyed by ``src``) and citer index (by ``dst``). The state write commits a version."""
    state_table = MergeOnReadTable(
        spark,
        states,
        "src STRING, dst STRING, state STRING, version BIGINT",
        _get_latest_states,
        key="src",
    )
    if must_exist and state_table.last_batch() is None:
        raise FileNotFoundError(f"No states have been saved in {states}.")
    index_path = filesystem.join(states, "citers")
    return state_table, MergeOnReadTable(
        spark,
        index_path,
        "src STRING, dst STRING",
        lambda edges: edges.distinct(),
        key="dst",
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = F.max_by("state", "version").alias("state")
    return states.groupBy("src", "dst").agg(
        latest_state, F.max("version").alias("version")
    )

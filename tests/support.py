"""Test helpers for building small DataFrames and comparing results."""

import inspect
import os
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeweave import CitationGraph, session
from citeweave.sources import tables

# Limits low enough that a few rows trigger the plans for hot keys and long lists.
TINY_LIMITS = {session.LIST_LIMIT_KEY: "6", session.ROWS_PER_PIECE_KEY: "8"}


def make_graph(spark, edges):
    """Build a graph from (src, dst) pairs, or from a string in which ``1>2`` means that paper 1 cites paper 2."""
    if isinstance(edges, str):
        edges = [tuple(map(int, edge.split(">"))) for edge in edges.split()]
    return CitationGraph(make_df(spark, list(edges), "src BIGINT, dst BIGINT"))


def make_df(spark, records, schema):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_arrow_table(records, schema):
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def _sort_key(record):
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in record]
    )


def rows(df):
    """Collect all rows of a DataFrame as tuples, in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared approximately."""
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in record
        )
        for record in sorted(expected, key=_sort_key)
    ]
    assert rows(df) == expected_rows


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in tables.SCHEMAS:
        path = tables.table_path(data_dir, name)
        file_pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def fetch_rows(data_dir, sql):
    """Run a DuckDB query against the data directory and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as a DuckDB query against the data directory."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())


def get_sql_definitions(queries):
    """Map each query name to the ``<NAME>_SQL`` constant in its function's module, skipping queries without one."""
    sql_by_name = {
        name: vars(inspect.getmodule(query)).get(f"{name.upper()}_SQL")
        for name, query in queries.items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}


def fetch_non_loop_edges(data_dir):
    """Return the distinct citation edges in the data directory, excluding self-loops."""
    return set(fetch_rows(data_dir, "SELECT src, dst FROM citations WHERE src <> dst"))


def largest_partition_share(df):
    """Return the fraction of the DataFrame's rows in its largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is filled on exit with the metrics of each Spark stage that ran in the block."""
    scala_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = scala_context.dagScheduler().nextStageId()
    yield stages
    scala_context.listenerBus().waitUntilEmpty()
    attempts = map(
        scala_context.statusStore().lastStageAttempt,
        range(first_stage_id, scala_context.dagScheduler().nextStageId()),
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())

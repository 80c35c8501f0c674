"""Spark session helpers and accessors for the library's configuration."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LIST_LIMIT_KEY = "spark.citeweave.listLimit"
ROWS_PER_PIECE_KEY = "spark.citeweave.rowsPerPiece"
TABLE_BUCKETS_KEY = "spark.citeweave.tableBuckets"
FILE_ROWS_KEY = "spark.citeweave.fileRows"
MESSAGES_PER_JOB_KEY = "spark.citeweave.messagesPerJob"

# For jobs in which every step writes its output to a table, after which its shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ROWS_PER_TASK = 1_000_000
_BYTES_PER_TASK = 8 << 20


def get_list_limit(spark: SparkSession) -> int:
    """Return the maximum number of ids in an intermediate array. Longer lists stay exploded as rows."""
    return int(spark.conf.get(LIST_LIMIT_KEY, "1024"))


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the maximum number of rows per join key that a lookup join sends to a single task."""
    return int(spark.conf.get(ROWS_PER_PIECE_KEY, "50000"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new table that is updated in batches."""
    return int(spark.conf.get(TABLE_BUCKETS_KEY, "16"))


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the maximum number of rows that a load or a batch of puts writes to one keyed table file."""
    return int(spark.conf.get(FILE_ROWS_KEY, "500000"))


def get_messages_per_job(spark: SparkSession) -> int:
    """Return roughly how many vector messages an iterative job sends before saving state and freeing shuffle files."""
    return int(spark.conf.get(MESSAGES_PER_JOB_KEY, "100000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, rows: int, min_rows_each: int) -> int:
    """Return the shuffle partition count, reduced if ``rows`` is too small for about ``min_rows_each`` in each."""
    return min(get_shuffle_partitions(spark), rows // min_rows_each + 1)


def build_session(
    app_name: str = "citeweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording a call site for every column expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Jobs share many generated classes, which the default cache size of 100 would evict and recompile.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` overridden by ``settings``, leaving ``spark`` unchanged."""
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    return isolated_session


def create_small_task_session(spark: SparkSession, rows: int) -> SparkSession:
    """Create an isolated session for shuffles of up to ``rows`` rows that cleans up shuffle files after each job.

    Spark sizes tasks by compressed bytes. Ids compress so well that the defaults give each task many millions of
    rows, causing sorts and hash tables to spill.
    """
    num_partitions = str(max(get_shuffle_partitions(spark), rows // _ROWS_PER_TASK + 1))
    settings = {
        **SHUFFLE_CLEANUP_CONF,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_TASK),
        "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": str(_BYTES_PER_TASK // 8),
        "parquet.block.size": str(_BYTES_PER_TASK),
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return create_isolated_session(spark, settings)


def create_expanding_join_session(
    spark: SparkSession, rows_in: int, rows_out: int
) -> SparkSession:
    """Create a small-task session for a job with a join that expands ``rows_in`` rows to ``rows_out``.

    Spark coalesces partitions by input size, not output size, so the target size is divided by the join's fan-out.
    """
    join_session = create_small_task_session(spark, rows_out)
    task_bytes = _BYTES_PER_TASK * rows_in // rows_out
    join_session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(task_bytes)
    )
    join_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", str(task_bytes // 8)
    )
    return join_session


def bind_to_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan bound to ``spark``, so it runs with that session's configuration."""
    if frame.sparkSession is spark:
        return frame
    view_name = f"citeweave_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Working tables in the cluster's shared checkpoint directory.

Materializing an intermediate result there truncates its lineage and lets it survive executor loss. Unlike
an RDD checkpoint, it also gives the optimizer accurate size statistics.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from citeweave import session
from citeweave.sources import filesystem

_temporary_tables: ContextVar[list["WorkingTable"] | None] = ContextVar(
    "temporary_tables", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="citeweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "work") -> str:
    """Return a unique path in the shared checkpoint directory."""
    app_dir = f"citeweave-{spark.sparkContext.applicationId}"
    return filesystem.join(
        _get_checkpoint_root(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


class WorkingTable:
    """A DataFrame materialized to its own scratch directory; ``frame`` reads it back.

    If a ``runner`` session is given, its config applies only to the materialization, not to downstream queries.
    """

    def __init__(self, df: DataFrame, runner: SparkSession | None = None):
        self._spark = df.sparkSession
        self._runner = runner
        self._folder = new_scratch_path(self._spark)
        session.bind_to_session(df, runner or self._spark).write.parquet(self._folder)
        self.frame = self._spark.read.schema(df.schema).parquet(self._folder)
        if (tracked_tables := _temporary_tables.get()) is not None:
            tracked_tables.append(self)

    def discard(self) -> None:
        """Delete this table's directory. ``frame`` must not be used afterwards."""
        fs, hadoop_path = filesystem.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def replaced_by(self, df: DataFrame) -> "WorkingTable":
        """Materialize the next iteration's state, then delete this table."""
        next_table = WorkingTable(df, self._runner)
        self.discard()
        return next_table


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a working table and return a DataFrame that reads it back."""
    return WorkingTable(df).frame


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def temporary_tables() -> Iterator[list[WorkingTable]]:
    """On exit, delete all working tables created in the block, except those removed from the yielded list."""
    tables: list[WorkingTable] = []
    token = _temporary_tables.set(tables)
    try:
        yield tables
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.discard()

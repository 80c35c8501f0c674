"""Parquet directories that are hash-bucketed and sorted by a key.

Spark can sort-merge join on the key without shuffling or sorting such a table, but only if the catalog holds its
bucket spec. Here the bucket count is stored in the directory itself, and the table is registered in the catalog only
while it is being opened. It can therefore be referenced by path, with or without a metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from citeweave.sources import filesystem

# Without this, Spark uses the bucketing but still re-sorts each bucket.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_BUCKET_METADATA_NAME = "_buckets"


def write(rows: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write ``rows`` to a new directory with one sorted file per bucket."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(buckets, key)
        .write.option("maxRecordsPerFile", 0)
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    with _temp_external_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=_qualify_path(spark, folder)
        )
    filesystem.write_text(
        spark, filesystem.join(folder, _BUCKET_METADATA_NAME), str(buckets)
    )


def read(spark: SparkSession, folder: str, key: str, schema: str) -> DataFrame | None:
    """Read a directory that ``write`` bucketed by ``key``, or return None if it has no bucket metadata."""
    if not filesystem.list_names(spark, folder, _BUCKET_METADATA_NAME):
        return None
    num_buckets = int(
        filesystem.read_text(spark, filesystem.join(folder, _BUCKET_METADATA_NAME))
    )
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temp_external_table(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :folder"
        spark.sql(statement, {"folder": _qualify_path(spark, folder)})
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files in place."""
    table_name = f"citeweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
    fs, hadoop_path = filesystem.get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toString()

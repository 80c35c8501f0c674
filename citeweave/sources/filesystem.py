"""Helpers for marker files, directory listings and small text files on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_INITIAL_READ_BYTES = 1 << 12


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class by its full name, avoiding a Py4J call and a failed class lookup per package level."""
    return getattr(spark._jvm, name)


def _java_paths_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array of paths to strings without a Py4J call per element."""
    joined = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def exact_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters, so readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory, a glob or a missing path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    paths = _java_paths_to_strings(
        spark,
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
    )
    return sorted(path.rpartition("/")[2] for path in paths)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, avoiding the per-file Py4J call of ``DataFrame.inputFiles``."""
    return _java_paths_to_strings(df.sparkSession, df._jdf.inputFiles())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a temporary file, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = join(folder, f"_draft{name}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise FileExistsError(f"Cannot create {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path, limit=2**31 - 1).decode()


def read_bytes(spark: SparkSession, path: str, limit: int, offset: int = 0) -> bytes:
    """Read up to ``limit`` bytes of a file, starting at ``offset``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def head_search(
    spark: SparkSession, wanted: bytes, limit: int
) -> Callable[[str], bool]:
    """Return a predicate on file URIs: whether roughly the first ``limit`` decompressed bytes contain ``wanted``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    open_file = _get_java_class(
        spark, "org.apache.spark.io.HadoopCodecStreams"
    ).createInputStream

    def head_contains(uri: str) -> bool:
        head = b""
        with closing(open_file(hadoop_conf, path_class(unquote(uri)))) as stream:
            while wanted not in head and len(head) < limit:
                if not (chunk := stream.readNBytes(len(head) or _INITIAL_READ_BYTES)):
                    break
                head += chunk
        return wanted in head

    return head_contains

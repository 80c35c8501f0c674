"""Read and write pair files: one ``src,dst`` per line, with no header, quoting or trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources import snapshots


def write_pairs(pairs_df: DataFrame, output_dir: str, label: str = "") -> None:
    """Write ``(src, dst)`` rows, including duplicates, as a new snapshot in ``output_dir``."""
    lines_df = pairs_df.select(F.concat_ws(",", "src", "dst"))
    snapshots.publish_snapshot(
        pairs_df.sparkSession, output_dir, lines_df.write.text, label
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs written by ``write_pairs``.

    Lines are split on the last comma, because a stored key may contain commas but a stored reference cannot.
    """
    lines_df = spark.read.text(
        snapshots.resolve_snapshot_path(spark, path), lineSep="\n"
    )
    with_dst_df = lines_df.withColumn("dst", F.substring_index("value", ",", -1))
    return with_dst_df.selectExpr(
        "left(value, length(value) - length(dst) - 1) AS src", "dst"
    )


def read_candidate_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(src, dst)`` from externally produced pair files; see ``parse_candidate_pairs``."""
    return parse_candidate_pairs(
        spark.read.text(snapshots.resolve_snapshot_path(spark, path)), "value"
    )


def parse_candidate_pairs(lines_df: DataFrame, column: str) -> DataFrame:
    """Parse ``(src, dst)`` from lines with exactly two non-empty comma-separated fields, skipping all others."""
    line = F.col(column)
    return lines_df.filter(line.rlike(r"\A[^,]+,[^,]+\z")).select(
        F.substring_index(line, ",", 1).alias("src"),
        F.substring_index(line, ",", -1).alias("dst"),
    )

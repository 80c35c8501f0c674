"""Write the one-line closure summary report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.sources import filesystem

# Each format takes the closed citation count followed by the total citation count.
SUMMARY_FORMATS = {"labelled": "Count: %d, Total: %d", "tuple": "(%d,%d)"}
SUMMARY_FILE_NAME = "summary.txt"


def write_summary(
    totals_df: DataFrame, output_dir: str | None, style: str = "labelled"
) -> DataFrame:
    """Collect the single totals row, add its ``summary_line``, and write that line to ``output_dir`` if given.

    Any previous summary is overwritten. The returned DataFrame is built from literals, so using it does not
    recompute the counts.
    """
    totals_df = totals_df.withColumn(
        "summary_line",
        F.format_string(SUMMARY_FORMATS[style], "closed_edges", "total_edges"),
    )
    [row] = totals_df.collect()
    spark = totals_df.sparkSession
    if output_dir:
        filesystem.write_text(
            spark,
            filesystem.join(output_dir, SUMMARY_FILE_NAME),
            row.summary_line + "\n",
        )
    return spark.range(1, numPartitions=1).select(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(totals_df.schema, row)
        )
    )

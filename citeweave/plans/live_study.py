"""Yearly closure study on a keyed table that is bootstrapped from a dump and updated by streaming upserts."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.closure import closure_by_paper, closure_rate
from citeweave.operators.graph import CitationGraph
from citeweave.operators.papers import deduplicate_by_id
from citeweave.sources import keyed_table, snapshots, tables
from citeweave.sources.dumps import scan_tagged
from citeweave.sources.text_records import Paths
from citeweave.streaming.feeds import read_feed
from citeweave.streaming.keyed_table import UpsertJob
from citeweave.studies.closure_breakdowns import paper_closure_aggregates


def live_study(
    spark: SparkSession,
    paths: Paths,
    feed: str,
    table: str,
    output: str,
    *,
    separator: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load a tagged dump with publication years, apply the upserts from a feed, and write the yearly report.

    The dump is loaded only once. Later runs on the same table process only the writes since the previous run.
    """
    job = UpsertJob(spark, table)
    papers = scan_tagged(spark, paths, separator).select(
        "id", "position", "refs", "pub_year"
    )
    job.load(keyed_table.pack_refs(deduplicate_by_id(papers, "position")))
    job.catch_up(read_feed(spark, feed, tables.SCHEMAS["paper_puts"], files_per_batch))
    return yearly_report(spark, table, output)


def yearly_report(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the keyed table's paper count, closed edges, total edges and closure rate per publication year.

    Papers without a stored year are grouped under a null year.
    """
    rows = keyed_table.read_rows(spark, table, years=True)
    graph = CitationGraph.from_papers(keyed_table.unpack_refs(rows))
    rates = closure_by_paper(graph, rows.selectExpr("row_key AS paper_id", "pub_year"))
    yearly_totals = rates.groupBy("pub_year").agg(*paper_closure_aggregates())
    return snapshots.write_table(
        yearly_totals.withColumn("closure_rate", closure_rate()), output
    )

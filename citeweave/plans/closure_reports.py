"""Jobs that build closure reports from dump files or the keyed table."""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.closure import closure_by_paper, compute_closure_totals
from citeweave.operators.graph import CitationGraph, AdjacencyListGraph
from citeweave.operators.papers import deduplicate_by_id
from citeweave.operators.strategies import close_pairs_lookup
from citeweave.operators.two_hop import join_two_hop_mentions
from citeweave.plans.loads import load_dump, get_quarantine_path
from citeweave.sources import (
    buckets,
    filesystem,
    keyed_table,
    pair_files,
    scratch,
    snapshots,
)
from citeweave.sources.dumps import read_papers, scan_tagged
from citeweave.sources.reports import write_summary
from citeweave.sources.text_records import Paths
from citeweave.studies.closure_breakdowns import summarize_closure_by_year

logger = logging.getLogger(__name__)


def _load_stored_graph(spark: SparkSession, table: str) -> CitationGraph:
    return AdjacencyListGraph(keyed_table.scan_papers(spark, table))


def closure_from_dump(
    spark: SparkSession,
    id_type: str,
    paths: Paths,
    output: str | None = None,
    *,
    dump_format: str | None = None,
    strict: bool = False,
    separator: str | None = None,
    strategy: str = "intersect",
) -> DataFrame:
    """Count a dump's closed and distinct citations, and write ``(closed,total)`` to ``output`` if given.

    Records with duplicate ids are merged. ``dump_format`` defaults to JSON lines for UUID dumps and to
    tagged text otherwise.
    """
    dump_format = dump_format or ("json" if id_type == "uuid" else "tagged")
    papers = read_papers(
        spark,
        paths,
        dump_format,
        id_type,
        strict=strict,
        quarantine=get_quarantine_path(output or scratch.new_scratch_path(spark)),
        separator=separator,
        repeats_merge=True,
    )
    return write_summary(
        compute_closure_totals(CitationGraph.from_papers(papers), strategy=strategy),
        output,
        "tuple",
    )


def closure_from_table(
    spark: SparkSession,
    table: str,
    output: str | None = None,
    *,
    strategy: str = "intersect",
) -> DataFrame:
    """Count the keyed table's closed citations and total references, including duplicates.

    Writes ``Count: closed, Total: total`` to ``output`` if given. A bucketed, sorted table needs no shuffle
    or sort; only the citations are shuffled, to join them with the cited papers' reference lists.
    """
    with session.temporary_settings(spark, buckets.BUCKET_ORDERING_CONF):
        totals = compute_closure_totals(
            _load_stored_graph(spark, table), count_repeats=True, strategy=strategy
        )
        return write_summary(totals, output, "labelled")


def load_then_closure(
    spark: SparkSession,
    paths: Paths,
    dump_format: str,
    table: str,
    output: str,
    *,
    strict: bool = False,
    separator: str | None = None,
) -> DataFrame:
    """Run ``load_dump`` and then ``closure_from_table``. After a failure, either step can be rerun on its own."""
    loaded_df = load_dump(
        spark, paths, dump_format, table, strict=strict, separator=separator
    )
    report = closure_from_table(spark, table, output)
    return report.select(
        F.lit(loaded_df.count()).cast("long").alias("papers_loaded"), "*"
    )


def closure_via_pair_files(
    spark: SparkSession, table: str, pairs_folder: str
) -> DataFrame:
    """Count closed citations in two stages, staging all two-hop pairs as intermediate text files.

    The pair files are labelled with a fingerprint of the source table. The first stage is skipped if
    complete files already exist for the current fingerprint.
    Returns ``(lines_written, distinct_pairs, closed_edges, total_edges)``.
    """
    rows = keyed_table.read_rows(spark, table)
    graph = CitationGraph.from_papers(keyed_table.unpack_refs(rows))
    fingerprint = _fingerprint_input_files(rows)
    if snapshots.get_latest_label(spark, pairs_folder) == fingerprint:
        logger.info("Resuming from the pair files in %s", pairs_folder)
    else:
        pair_files.write_pairs(
            join_two_hop_mentions(graph), pairs_folder, label=fingerprint
        )

    pair_lines = pair_files.read_pairs(spark, pairs_folder).selectExpr(
        "src", "dst", "1 AS lines", "0 AS mentions"
    )
    combined_df = pair_lines.union(graph.mentions.selectExpr("src", "dst", "0", "1"))
    pair_counts = combined_df.groupBy("src", "dst").agg(
        F.sum("lines").alias("lines"), F.sum("mentions").alias("mentions")
    )
    return pair_counts.selectExpr(
        "coalesce(sum(lines), 0) AS lines_written",
        "count_if(lines > 0) AS distinct_pairs",
        "count_if(lines > 0 AND mentions > 0) AS closed_edges",
        "coalesce(sum(mentions), 0) AS total_edges",
    )


def _fingerprint_input_files(df: DataFrame) -> str:
    """Return a hash that changes when an input file of ``df`` is added, removed or rewritten. Reads only metadata."""
    files = df.sparkSession.read.format("binaryFile").load(
        [unquote(uri) for uri in df.inputFiles()]
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def check_pair_files(spark: SparkSession, pairs_path: str, table: str) -> DataFrame:
    """Return ``(src, dst, line_count)`` for the files' candidate pairs that are citations in the keyed table."""
    matched_pairs = close_pairs_lookup(
        pair_files.read_candidate_pairs(spark, pairs_path),
        _load_stored_graph(spark, table),
    )
    return matched_pairs.withColumnRenamed("pair_count", "line_count")


def closure_study(
    spark: SparkSession, paths: Paths, output: str, *, separator: str | None = None
) -> DataFrame:
    """Write the ``by_paper`` and ``by_year`` tables for a tagged dump under ``output``, and return ``by_year``.

    Records are deduplicated by id, keeping the last one in the dump.
    """
    parsed_df = scan_tagged(spark, paths, separator)
    deduplicated_df = deduplicate_by_id(
        parsed_df.select("id", "position", "refs", "pub_year"), "position"
    )
    papers = scratch.materialize(deduplicated_df.drop("position"))
    rates = closure_by_paper(
        CitationGraph.from_papers(papers),
        papers.selectExpr("id AS paper_id", "pub_year"),
    )
    by_paper = snapshots.write_table(rates, filesystem.join(output, "by_paper"))
    return snapshots.write_table(
        summarize_closure_by_year(by_paper), filesystem.join(output, "by_year")
    )

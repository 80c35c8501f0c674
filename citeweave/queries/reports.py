"""Report and export queries. Each run writes to a new directory under the checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.adjacency import reverse_edges
from citeweave.operators.closure import compute_closure_totals
from citeweave.operators.two_hop import join_two_hop_mentions, find_two_hop_pairs
from citeweave.plans import closure_reports
from citeweave.queries.inputs import (
    CITATION_CTES,
    STORED_GRAPH_CTES,
    load_citation_graph,
    get_store_path,
    load_stored_graph,
)
from citeweave.sources import exports, pair_files, reports
from citeweave.sources.scratch import new_scratch_path

_PAIR_LINE_CTES = f"""
{STORED_GRAPH_CTES},
lines AS (SELECT x.src, y.dst FROM mentions x JOIN mentions y ON x.dst = y.src)
"""


def closure_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keyed table's closed citation count, total reference count and closure rate."""
    return closure_reports.closure_from_table(
        spark, get_store_path(data_dir), new_scratch_path(spark, "report")
    )


CLOSURE_FROM_STORE_SQL = f"""
WITH {STORED_GRAPH_CTES}
SELECT *, closed_edges / nullif(total_edges, 0) AS closure_rate,
    'Count: ' || closed_edges || ', Total: ' || total_edges AS summary_line
FROM (SELECT count(*) AS closed_edges, (SELECT count(*) FROM mentions) AS total_edges FROM flagged WHERE is_closed)
"""


def closure_via_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keyed table's closed citations in two restartable stages, staging the two-hop pairs on disk."""
    return closure_reports.closure_via_pair_files(
        spark, get_store_path(data_dir), new_scratch_path(spark, "pairs")
    )


CLOSURE_VIA_PAIR_FILES_SQL = f"""
WITH {_PAIR_LINE_CTES}
SELECT count(*) AS lines_written, count(DISTINCT (src, dst)) AS distinct_pairs,
    (SELECT count(*) FROM flagged WHERE is_closed) AS closed_edges, (SELECT count(*) FROM mentions) AS total_edges
FROM lines
"""


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the citation feed's closure totals as a one-line report."""
    return reports.write_summary(
        compute_closure_totals(load_citation_graph(spark, data_dir)),
        new_scratch_path(spark, "report"),
    )


WRITE_SUMMARY_SQL = f"""
WITH {CITATION_CTES}
SELECT count(*) FILTER (is_closed) AS closed_edges, count(*) AS total_edges,
    closed_edges / nullif(total_edges, 0) AS closure_rate,
    'Count: ' || closed_edges || ', Total: ' || total_edges AS summary_line
FROM flagged
"""


def pairs_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed table's two-hop pairs, including duplicates, to pair files and read them back."""
    pairs_dir = new_scratch_path(spark, "pairs")
    pair_files.write_pairs(
        join_two_hop_mentions(load_stored_graph(spark, data_dir)), pairs_dir
    )
    return pair_files.read_pairs(spark, pairs_dir)


PAIRS_ROUNDTRIP_SQL = f"WITH {_PAIR_LINE_CTES} SELECT src, dst FROM lines"


def export_range_sorted(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Export the feed's edges globally sorted by cited and citing paper, and read them back."""
    edges = reverse_edges(load_citation_graph(spark, data_dir).edges)
    return exports.export_range_sorted(
        edges, ["cited", "citing"], new_scratch_path(spark, "export"), files
    )


def export_clustered_pairs(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Export the keyed table's two-hop pairs clustered by citing paper, and read them back."""
    pairs = find_two_hop_pairs(load_stored_graph(spark, data_dir)).select("src", "dst")
    return exports.export_clustered(
        pairs, "src", "dst", new_scratch_path(spark, "export"), files
    )


def export_clustered(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Export the keyed table's edges clustered by citing paper, and read them back."""
    edges = load_stored_graph(spark, data_dir).edges
    return exports.export_clustered(
        edges, "src", "dst", new_scratch_path(spark, "export"), files
    )

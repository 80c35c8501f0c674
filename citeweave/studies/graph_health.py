"""Profiling and data quality checks for a citation graph, useful before a large run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.graph import CitationGraph


def graph_profile(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Return a one-row profile of raw ``citations`` and their catalog. ``two_hop_paths`` predicts join cost.

    Every metric is keyed by paper id, so two aggregations produce all counts without a join.
    """
    pairs = (
        citations.groupBy("src", "dst")
        .count()
        .selectExpr("*", "src IS NOT NULL AND dst IS NOT NULL AS complete")
    )
    endpoints = pairs.select(
        "*", F.posexplode(F.array("src", "dst")).alias("end", "id")
    ).selectExpr("id", "end = 0 AS cites", "complete", "src = dst AS is_self", "count")
    node_records = endpoints.unionByName(
        papers.selectExpr("paper_id AS id", "true AS listed"), allowMissingColumns=True
    )
    node_stats = node_records.groupBy("id").agg(
        F.expr("count_if(listed) AS catalog_rows"),
        F.expr("count_if(complete AND cites) AS out_degree"),
        F.expr("count_if(complete AND NOT cites) AS in_degree"),
        F.expr("count_if(is_self AND cites) AS self_edges"),
        F.expr("sum(count) FILTER (WHERE cites AND complete) AS raw_edges"),
        F.expr("sum(count) FILTER (WHERE cites AND NOT complete) AS incomplete_rows"),
    )
    return node_stats.selectExpr(
        "sum(catalog_rows) AS paper_count",
        "sum(incomplete_rows) AS incomplete_rows",
        "sum(raw_edges) AS raw_edges",
        "sum(out_degree) AS distinct_edges",
        "sum(self_edges) AS self_edges",
        "sum(in_degree) FILTER (WHERE catalog_rows = 0) AS dangling_edges",
        "count_if(catalog_rows > 0 AND in_degree + out_degree = 0) AS isolated_papers",
        "max(in_degree) AS max_in_degree",
        "max(out_degree) AS max_out_degree",
        "sum(in_degree * out_degree) AS two_hop_paths",
    ).fillna(0)


def degree_distribution(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Count papers per direction (``in``, ``out``) and degree, with the share that have at least that degree."""
    nodes = graph.degrees().join(papers.selectExpr("paper_id AS id"), "id", "full")
    degrees = nodes.selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    ).fillna(0)
    histogram = degrees.groupBy("direction", "degree").agg(
        F.count("*").alias("paper_count")
    )
    # A graph with m edges has at most sqrt(2m) distinct degrees, so these window partitions stay small.
    direction_window = Window.partitionBy("direction")
    share = F.sum("paper_count").over(
        direction_window.orderBy(F.desc("degree"))
    ) / F.sum("paper_count").over(direction_window)
    return histogram.withColumn("share_at_least", share)


def citation_anomalies(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(src, dst, anomaly)`` for self, mutual and future citations, and those involving unknown papers."""
    # Grouping by the undirected pair deduplicates edges and finds mutual citations in a single shuffle.
    undirected_edges = graph.mentions.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).agg(F.expr("max(src <= dst) AS upward"), F.expr("max(src > dst) AS downward"))
    edges = undirected_edges.selectExpr(
        "stack(2, low, high, upward, high, low, downward) AS (src, dst, present)",
        "upward AND downward AS mutual",
    ).filter("present")
    enriched_edges = graph.with_both_ends(
        edges, papers.selectExpr("paper_id", "pub_year", "true AS listed")
    )
    anomaly_rules = {
        "self": "src = dst",
        "mutual": "mutual",
        "future": "src_pub_year < dst_pub_year",
        "unknown_src": "src_listed IS NULL",
        "unknown_dst": "dst_listed IS NULL",
    }
    anomalies = F.array(
        *(F.when(F.expr(condition), name) for name, condition in anomaly_rules.items())
    )
    return enriched_edges.select(
        "src", "dst", F.explode(anomalies).alias("anomaly")
    ).filter("anomaly IS NOT NULL")

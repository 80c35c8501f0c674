"""Closure metrics broken down by year, venue, author, citation age, and citing or cited paper.

``papers`` is the catalog: unique on ``paper_id``, with ``pub_year``, ``venue`` and ``authors``. Edge
closure is always computed on the full graph, including ids that are missing from the catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.catalog import normalize_authors, decade, normal_name
from citeweave.operators.closure import (
    closure_by_paper,
    closure_by_source,
    closure_rate,
    edge_count_aggregates,
    flag_closed_edges,
)
from citeweave.operators.graph import CitationGraph
from citeweave.operators.routes import TwoHopRoutes
from citeweave.operators.triplets import triplets
from citeweave.sources.scratch import materialize


def paper_closure_aggregates() -> list[Column]:
    """Return the ``paper_count``, ``closed_edges`` and ``total_edges`` aggregates for ``closure_by_paper`` rows."""
    return [
        F.count("paper_id").alias("paper_count"),
        F.sum("closed_edges").alias("closed_edges"),
        F.sum("total_edges").alias("total_edges"),
    ]


def summarize_closure_by_year(paper_closure: DataFrame) -> DataFrame:
    """Compute the rate over all edges (``pooled_rate``) and the per-paper mean (``mean_rate``) by ``pub_year``."""
    yearly_stats = paper_closure.groupBy("pub_year").agg(
        *paper_closure_aggregates(), F.avg("closure_rate").alias("mean_rate")
    )
    return yearly_stats.select(
        *yearly_stats.columns[:-1], closure_rate().alias("pooled_rate"), "mean_rate"
    )


def closure_by_year(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``summarize_closure_by_year`` plus ``cumulative_rate``, the pooled rate of all papers up to each year."""
    yearly_stats = summarize_closure_by_year(
        closure_by_paper(graph, papers.select("paper_id", "pub_year"))
    )
    has_year = F.col("pub_year").isNotNull()
    # The window stays small because there is only one row per year.
    cumulative_window = Window.partitionBy(has_year).orderBy("pub_year")
    rate = F.try_divide(
        F.sum("closed_edges").over(cumulative_window),
        F.sum("total_edges").over(cumulative_window),
    )
    return yearly_stats.withColumn("cumulative_rate", F.when(has_year, rate))


def closure_by_venue(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Roll up closure to the grains ``venue_decade``, ``venue`` and ``all``. Null venues and years form groups too."""
    paper_dimensions = papers.select(
        "paper_id",
        normal_name(F.col("venue")).alias("venue"),
        decade(F.col("pub_year")).alias("pub_decade"),
    )
    grain = F.when(F.grouping("venue") == 1, "all").when(
        F.grouping("pub_decade") == 1, "venue"
    )
    groups = closure_by_paper(graph, paper_dimensions).rollup("venue", "pub_decade")
    totals = groups.agg(
        *paper_closure_aggregates(), grain.otherwise("venue_decade").alias("grain")
    )
    return totals.select(
        "grain", *totals.columns[:-1], closure_rate().alias("closure_rate")
    )


def closure_by_author(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Compute the closure of each author's references and count those that cite the author's own papers."""
    paper_authors = papers.select(
        "paper_id", normalize_authors(F.col("authors")).alias("authors")
    )
    edges = materialize(flag_closed_edges(graph))

    paper_edge_counts = paper_authors.join(
        edges.groupBy(F.col("src").alias("paper_id")).agg(*edge_count_aggregates()),
        "paper_id",
        "left",
    )
    totals = (
        paper_edge_counts.withColumn("author", F.explode("authors"))
        .groupBy("author")
        .agg(*paper_closure_aggregates())
    )

    shared_author = F.explode(F.array_intersect("src_authors", "dst_authors")).alias(
        "author"
    )
    self_citation_counts = (
        graph.with_both_ends(edges, paper_authors, "inner")
        .select(shared_author, "is_closed")
        .groupBy("author")
        .agg(
            F.count("*").alias("own_edges"),
            F.count_if("is_closed").alias("closed_own_edges"),
        )
    )
    author_stats = totals.join(self_citation_counts, "author", "left").fillna(0)
    return author_stats.select(
        *totals.columns,
        closure_rate().alias("closure_rate"),
        "own_edges",
        "closed_own_edges"
    )


def closure_by_citation_age(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Compute closure by ``age_years``: the citing year minus the cited year, or null if either is unknown."""
    edges = graph.with_both_ends(
        flag_closed_edges(graph), papers.select("paper_id", "pub_year")
    )
    age = F.expr("bigint(src_pub_year) - dst_pub_year").alias("age_years")
    return (
        edges.groupBy(age)
        .agg(*edge_count_aggregates())
        .withColumn("closure_rate", closure_rate())
    )


def closure_by_list_length(graph: CitationGraph) -> DataFrame:
    """Compute closure by reference list length. Longer lists have more candidate witnesses."""
    counts_by_length = (
        closure_by_source(graph)
        .groupBy(F.col("total_edges").alias("list_length"))
        .agg(
            F.count("*").alias("paper_count"),
            F.count_if(F.col("closed_edges") > 0).alias("papers_with_closed"),
            F.sum("closed_edges").alias("closed_edges"),
        )
    )
    return counts_by_length.withColumn(
        "closure_rate", closure_rate(F.col("paper_count") * F.col("list_length"))
    )


def closure_by_cited_paper(graph: CitationGraph) -> DataFrame:
    """Compute the closure rate of each cited paper's incoming edges and their most frequent witness."""
    all_triplets = materialize(triplets(graph))
    closed_counts = all_triplets.groupBy(F.col("c").alias("id")).agg(
        F.count_distinct("a").alias("closed_edges")
    )
    witness_counts = all_triplets.groupBy("c", "b").count()
    top_witness_expr = F.min_by(F.struct("b", "count"), F.struct(-F.col("count"), "b"))
    top_witnesses = witness_counts.groupBy(F.col("c").alias("id")).agg(
        top_witness_expr.alias("best")
    )
    cited_papers = (
        graph.edge_counts("dst", "total_edges")
        .join(closed_counts, "id", "left")
        .join(top_witnesses, "id", "left")
    )
    return cited_papers.fillna(0, ["closed_edges"]).select(
        F.col("id").alias("paper_id"),
        "closed_edges",
        "total_edges",
        closure_rate().alias("closure_rate"),
        F.col("best.b").alias("top_witness"),
        F.coalesce("best.count", F.lit(0)).alias("top_witness_edges"),
    )


def venue_citation_flows(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Count total and closed edges per venue pair, with the pair's share of the citing venue's outgoing edges."""
    venues = papers.select("paper_id", normal_name(F.col("venue")).alias("venue"))
    flows = (
        graph.with_both_ends(flag_closed_edges(graph), venues)
        .groupBy("src_venue", "dst_venue")
        .agg(*edge_count_aggregates())
    )
    share = F.col("total_edges") / F.sum("total_edges").over(
        Window.partitionBy("src_venue")
    )
    return flows.select(
        "src_venue",
        "dst_venue",
        "total_edges",
        "closed_edges",
        share.alias("out_share"),
    )


def closure_probability(graph: CitationGraph) -> DataFrame:
    """Compute the probability of a direct citation given the number of two-hop paths between two distinct papers."""
    paths = TwoHopRoutes(graph.without_self_citations())
    self_pairs = (
        []
        if paths.members is None
        else [paths.members.selectExpr("id AS src", "id AS dst")]
    )
    pair_counts = (
        paths.count(self_pairs)
        .groupBy("path_count", "bundled")
        .agg(
            F.count_if(F.expr("src != dst")).alias("pair_count"),
            F.count_if("is_edge").alias("cited_pairs"),
            F.count("*").alias("listed"),
        )
    )
    if paths.members is not None:
        # Bundled pairs that were not enumerated above have no additional paths and no direct citation.
        pair_counts = materialize(pair_counts)
        remaining_counts = paths.bundled_pairs().union(
            pair_counts.selectExpr("bundled", "-listed")
        )
        pair_counts = pair_counts.drop("bundled", "listed").union(
            remaining_counts.selectExpr("bundled", "pair_count", "0")
        )
    totals = pair_counts.groupBy("path_count").agg(
        F.sum("pair_count").alias("pair_count"),
        F.sum("cited_pairs").alias("cited_pairs"),
    )
    return totals.filter("path_count > 0 AND pair_count > 0").selectExpr(
        "*", "cited_pairs / pair_count AS probability"
    )

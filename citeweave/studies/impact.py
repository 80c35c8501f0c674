"""Citation impact metrics for papers, venues and authors. Self-citations (a paper citing itself) are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.catalog import normalize_authors, normal_name
from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import top_n_per_group
from citeweave.operators.triplets import triplets


def most_cited_per_year(
    graph: CitationGraph, papers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most cited papers per year, with each citation count relative to the mean for that year."""
    citer_counts = (
        graph.without_self_citations()
        .edge_counts("dst", "citer_count")
        .withColumnRenamed("id", "paper_id")
    )
    dated_papers = papers.filter("pub_year IS NOT NULL").select(
        "paper_id", "pub_year", "title"
    )
    paper_stats = dated_papers.join(citer_counts, "paper_id", "left").fillna(
        0, ["citer_count"]
    )
    yearly_means = paper_stats.groupBy("pub_year").agg(
        F.avg("citer_count").alias("mean_citers")
    )
    top_papers = top_n_per_group(
        paper_stats.filter("citer_count > 0"),
        "pub_year",
        [F.desc("citer_count"), "paper_id"],
        count,
    )
    return top_papers.join(yearly_means, "pub_year").selectExpr(
        "pub_year",
        "place",
        "paper_id",
        "title",
        "citer_count",
        "citer_count / mean_citers AS relative_impact",
    )


def venue_impact_factor(
    graph: CitationGraph, papers: DataFrame, window_years: int = 2
) -> DataFrame:
    """Compute each venue's citations in ``report_year`` per paper published in the preceding ``window_years``."""
    graph = graph.without_self_citations()
    dated_papers = papers.filter("pub_year IS NOT NULL").select(
        "paper_id",
        F.col("pub_year").cast("long").alias("year"),
        normal_name(F.col("venue")).alias("venue"),
    )
    publications = dated_papers.selectExpr(
        "venue",
        f"explode(sequence(year + 1, year + {window_years})) AS report_year",
        "true AS is_paper",
    )
    edges = graph.with_both_ends(graph.edges, dated_papers, "inner")
    window_edges = edges.filter(f"src_year - dst_year BETWEEN 1 AND {window_years}")
    events = publications.union(
        window_edges.selectExpr("dst_venue", "src_year", "false")
    ).filter("venue IS NOT NULL")
    counts = events.groupBy("venue", "report_year").agg(
        F.count_if("is_paper").alias("paper_count"),
        F.count_if(~F.col("is_paper")).alias("citation_count"),
    )
    return counts.withColumn(
        "impact_factor", F.col("citation_count") / F.col("paper_count")
    )


def author_h_index(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Compute each author's paper count, citation count, and h-index with and without author self-citations."""
    graph = graph.without_self_citations()
    paper_authors = papers.select(
        F.col("paper_id").alias("id"),
        normalize_authors(F.col("authors")).alias("authors"),
    )
    shared_author = F.explode(F.array_intersect("src_authors", "dst_authors")).alias(
        "author"
    )
    author_self_citations = graph.with_both_ends(
        graph.edges, paper_authors, "inner"
    ).select(F.col("dst").alias("id"), shared_author)
    author_papers = (
        paper_authors.join(graph.edge_counts("dst", "citers"), "id", "left")
        .select("id", "citers", F.explode("authors").alias("author"))
        .join(
            author_self_citations.groupBy("id", "author").agg(
                F.count("*").alias("own_citers")
            ),
            ["id", "author"],
            "left",
        )
        .fillna(0, ["citers", "own_citers"])
    )
    # Pre-aggregate by citation count so window partitions stay small, even for a hot key like a placeholder name.
    citation_counts = author_papers.selectExpr(
        "author",
        "stack(2, false, citers, true, citers - own_citers) AS (external, level)",
    )
    histogram = citation_counts.groupBy("author", "external", "level").count()
    cumulative_papers = F.sum("count").over(
        Window.partitionBy("author", "external").orderBy(F.desc("level"))
    )
    return (
        histogram.withColumn("h", F.least("level", cumulative_papers))
        .groupBy("author")
        .agg(
            F.expr("sum(count) FILTER (WHERE NOT external) AS paper_count"),
            F.expr("sum(count * level) FILTER (WHERE NOT external) AS citation_count"),
            F.expr("max(h) FILTER (WHERE NOT external) AS h_index"),
            F.expr("max(h) FILTER (WHERE external) AS h_index_external"),
        )
    )


def disruption_index(graph: CitationGraph) -> DataFrame:
    """Compute the disruption index of each paper that has both references and citations.

    ``disruption`` ranges from -1 (every citing paper also cites one of the paper's references) to 1 (none does).
    """
    graph = graph.without_self_citations()
    consolidating_counts = (
        triplets(graph)
        .groupBy(F.col("b").alias("id"))
        .agg(F.count_distinct("a").alias("citers"))
    )
    focal_papers = graph.degrees().filter("in_degree > 0 AND out_degree > 0")
    return (
        focal_papers.join(consolidating_counts, "id", "left")
        .fillna(0, ["citers"])
        .selectExpr(
            "id AS paper_id",
            "citers AS consolidating_citers",
            "in_degree - citers AS disrupting_citers",
            "(in_degree - 2 * citers) / in_degree AS disruption",
        )
    )

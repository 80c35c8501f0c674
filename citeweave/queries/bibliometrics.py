"""Queries for citation graph data quality, the impact of papers, venues and authors, and paper similarity."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.queries.inputs import (
    CATALOG_CTES,
    CITATION_CTES,
    catalog,
    load_citation_graph,
)
from citeweave.sources import tables
from citeweave.studies import graph_health, impact, similarity

_NODE_CTES = f"""
{CITATION_CTES},
nodes AS (
    SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS edges_in,
        (SELECT count(*) FROM edges WHERE src = id) AS edges_out
    FROM (SELECT paper_id AS id FROM papers UNION SELECT src FROM edges UNION SELECT dst FROM edges))
"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for profiling the graph before a run."""
    return graph_health.graph_profile(
        tables.load(spark, data_dir, "citations"), catalog(spark, data_dir)
    )


GRAPH_PROFILE_SQL = f"""
WITH {_NODE_CTES}
SELECT (SELECT count(*) FROM papers) AS paper_count,
    (SELECT count(*) FROM citations WHERE src IS NULL OR dst IS NULL) AS incomplete_rows,
    (SELECT count(*) FROM mentions) AS raw_edges,
    (SELECT count(*) FROM edges) AS distinct_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_edges,
    (SELECT count(*) FROM edges ANTI JOIN papers ON dst = paper_id) AS dangling_edges,
    count(*) FILTER (edges_in + edges_out = 0) AS isolated_papers,
    coalesce(max(edges_in), 0) AS max_in_degree, coalesce(max(edges_out), 0) AS max_out_degree,
    (SELECT count(*) FROM paths) AS two_hop_paths
FROM nodes
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by in-degree (citing papers) and by out-degree (references)."""
    return graph_health.degree_distribution(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_NODE_CTES},
degrees AS (SELECT 'in' AS direction, edges_in AS degree FROM nodes UNION ALL SELECT 'out', edges_out FROM nodes)
SELECT direction, degree, count(*) AS paper_count,
    (SELECT avg((degree >= d.degree)::INT) FROM degrees WHERE direction = d.direction) AS share_at_least
FROM degrees d GROUP BY direction, degree
"""


def citation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous citations that can distort closure rates."""
    return graph_health.citation_anomalies(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


CITATION_ANOMALIES_SQL = f"""
WITH {CITATION_CTES}
SELECT src, dst, 'self' AS anomaly FROM edges WHERE src = dst
UNION ALL SELECT *, 'mutual' FROM (FROM proper_edges INTERSECT SELECT dst, src FROM proper_edges)
UNION ALL SELECT src, dst, 'future' FROM edges, papers x, papers y
    WHERE x.paper_id = src AND y.paper_id = dst AND x.pub_year < y.pub_year
UNION ALL SELECT src, dst, 'unknown_src' FROM edges ANTI JOIN papers ON src = paper_id
UNION ALL SELECT src, dst, 'unknown_dst' FROM edges ANTI JOIN papers ON dst = paper_id
"""


def most_cited_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most cited papers of each publication year."""
    return impact.most_cited_per_year(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


MOST_CITED_PER_YEAR_SQL = f"""
WITH {CITATION_CTES},
counted AS (SELECT *, (SELECT count(*) FROM proper_edges WHERE dst = paper_id) AS citer_count FROM papers)
SELECT pub_year, row_number() OVER (PARTITION BY pub_year ORDER BY citer_count DESC, paper_id)::INT AS place,
    paper_id, title, citer_count, citer_count / avg(citer_count) OVER (PARTITION BY pub_year) AS relative_impact
FROM counted WHERE pub_year IS NOT NULL QUALIFY place <= 10 AND citer_count > 0
"""


def venue_impact_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-year impact factor per venue and year."""
    return impact.venue_impact_factor(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


VENUE_IMPACT_FACTOR_SQL = f"""
WITH {CITATION_CTES}, {CATALOG_CTES},
windows AS (SELECT paper_id, venue, pub_year::BIGINT + unnest([1, 2]) AS report_year FROM venues),
received AS (
    SELECT dst AS paper_id, pub_year AS report_year, src FROM proper_edges JOIN papers ON src = papers.paper_id)
SELECT venue, report_year, count(DISTINCT paper_id) AS paper_count, count(src) AS citation_count,
    citation_count / paper_count AS impact_factor
FROM windows LEFT JOIN received USING (paper_id, report_year)
WHERE venue IS NOT NULL AND report_year IS NOT NULL GROUP BY venue, report_year
"""


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's citation count, and their h-index with and without self-citations."""
    return impact.author_h_index(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


AUTHOR_H_INDEX_SQL = f"""
WITH {CITATION_CTES}, {CATALOG_CTES},
counted AS (
    SELECT c.author, count(src) AS citers, count(src) - count(own.author) AS outsiders,
        row_number() OVER (PARTITION BY c.author ORDER BY citers DESC) AS place,
        row_number() OVER (PARTITION BY c.author ORDER BY outsiders DESC) AS outside_place
    FROM credits c
        LEFT JOIN proper_edges ON dst = c.paper_id
        LEFT JOIN credits own ON own.paper_id = src AND own.author = c.author
    GROUP BY c.author, c.paper_id)
SELECT author, count(*) AS paper_count, sum(citers)::BIGINT AS citation_count,
    count(*) FILTER (citers >= place) AS h_index, count(*) FILTER (outsiders >= outside_place) AS h_index_external
FROM counted GROUP BY author
"""


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's disruption index, based on whether its citers also cite its references."""
    return impact.disruption_index(load_citation_graph(spark, data_dir))


DISRUPTION_INDEX_SQL = f"""
WITH {CITATION_CTES},
citers AS (
    SELECT dst, EXISTS (FROM triplets WHERE a = src AND b = dst AND c NOT IN (a, b)) AS consolidates
    FROM proper_edges WHERE dst IN (SELECT src FROM proper_edges))
SELECT dst AS paper_id, count(*) FILTER (consolidates) AS consolidating_citers,
    count(*) FILTER (NOT consolidates) AS disrupting_citers,
    (disrupting_citers - consolidating_citers) / count(*) AS disruption
FROM citers GROUP BY dst
"""


def suggest_missing_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paper, return the top five papers it does not cite, ranked by how many of its references cite them."""
    return similarity.suggest_missing_citations(load_citation_graph(spark, data_dir))


SUGGEST_MISSING_CITATIONS_SQL = f"""
WITH {CITATION_CTES}
SELECT a AS src, row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, c)::INT AS place, c AS dst,
    count(*) AS path_count
FROM paths ANTI JOIN edges e ON a = e.src AND c = e.dst
WHERE a <> b AND b <> c AND a <> c GROUP BY a, c QUALIFY place <= 5
"""


def related_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paper, return the top ten co-cited papers, ranked by Jaccard similarity of their citers."""
    return similarity.related_papers(load_citation_graph(spark, data_dir))


RELATED_PAPERS_SQL = f"""
WITH {CITATION_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM proper_edges),
pairs AS (
    SELECT x.dst AS paper_id, y.dst AS related_id, count(*) AS co_citers,
        count(*) / (x.n + y.n - count(*)) AS similarity
    FROM sized x JOIN sized y ON x.src = y.src AND x.dst <> y.dst GROUP BY x.dst, y.dst, x.n, y.n)
SELECT paper_id, row_number() OVER (PARTITION BY paper_id ORDER BY similarity DESC, related_id)::INT AS place,
    related_id, co_citers, similarity
FROM pairs WHERE co_citers >= 2 QUALIFY place <= 10
"""


def bibliographic_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of papers with at least five shared references and a Jaccard similarity of at least 0.5."""
    return similarity.bibliographic_coupling(load_citation_graph(spark, data_dir))


BIBLIOGRAPHIC_COUPLING_SQL = f"""
WITH {CITATION_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM proper_edges)
SELECT x.src AS paper_a, y.src AS paper_b, count(*) AS shared_refs, count(*) / (x.n + y.n - count(*)) AS similarity
FROM sized x JOIN sized y ON x.dst = y.dst AND x.src < y.src
GROUP BY x.src, y.src, x.n, y.n HAVING shared_refs >= 5 AND similarity >= 0.5
"""

"""Closure metrics for the citation feed, grouped by paper, year, venue, author and other dimensions."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import closure
from citeweave.queries.inputs import (
    CATALOG_CTES,
    CITATION_CTES,
    catalog,
    load_citation_graph,
)
from citeweave.studies import closure_breakdowns as breakdowns

_BY_PAPER_CTES = f"""
{CITATION_CTES},
{CATALOG_CTES},
by_paper AS (
    SELECT venues.*, coalesce(closed_edges, 0) AS closed, coalesce(total_edges, 0) AS total
    FROM venues LEFT JOIN by_source USING (paper_id))
"""
_CLOSURE_AGGREGATES = "count(*) AS paper_count, sum(closed)::BIGINT AS closed_edges, sum(total)::BIGINT AS total_edges"


def closure_by_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each paper's references that are also cited by another of its references."""
    papers = catalog(spark, data_dir).select("paper_id")
    return closure.closure_by_paper(
        load_citation_graph(spark, data_dir), papers, keep_unlisted=True
    )


CLOSURE_BY_PAPER_SQL = f"""
WITH {CITATION_CTES}
SELECT paper_id, coalesce(s.closed_edges, 0) AS closed_edges, coalesce(s.total_edges, 0) AS total_edges,
    s.closed_edges / s.total_edges AS closure_rate
FROM papers FULL JOIN by_source s USING (paper_id)
"""


def closure_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual and cumulative closure rates by publication year."""
    return breakdowns.closure_by_year(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


CLOSURE_BY_YEAR_SQL = f"""
WITH {_BY_PAPER_CTES}
SELECT pub_year, {_CLOSURE_AGGREGATES}, closed_edges / nullif(total_edges, 0) AS pooled_rate,
    avg(closed / nullif(total, 0)) AS mean_rate,
    (SELECT sum(closed) / nullif(sum(total), 0) FROM by_paper WHERE pub_year <= p.pub_year) AS cumulative_rate
FROM by_paper p GROUP BY pub_year
"""


def closure_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up closure rates per venue and decade, per venue, and overall."""
    return breakdowns.closure_by_venue(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


CLOSURE_BY_VENUE_SQL = f"""
WITH {_BY_PAPER_CTES},
grains AS (
    SELECT 'venue_decade' AS grain, venue, (floor(pub_year / 10) * 10)::INT AS pub_decade, closed, total
    FROM by_paper
    UNION ALL SELECT 'venue', venue, NULL, closed, total FROM by_paper
    UNION ALL SELECT 'all', NULL, NULL, closed, total FROM by_paper)
SELECT grain, venue, pub_decade, {_CLOSURE_AGGREGATES}, closed_edges / nullif(total_edges, 0) AS closure_rate
FROM grains GROUP BY grain, venue, pub_decade
"""


def closure_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's closure rate and the contribution of self-citations to it."""
    return breakdowns.closure_by_author(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


CLOSURE_BY_AUTHOR_SQL = f"""
WITH {_BY_PAPER_CTES}
SELECT c.author, count(DISTINCT c.paper_id) AS paper_count, count(*) FILTER (is_closed) AS closed_edges,
    count(dst) AS total_edges, closed_edges / nullif(total_edges, 0) AS closure_rate,
    count(own.author) AS own_edges, count(own.author) FILTER (is_closed) AS closed_own_edges
FROM credits c
    LEFT JOIN flagged ON src = c.paper_id
    LEFT JOIN credits own ON own.paper_id = dst AND own.author = c.author
GROUP BY c.author
"""


def closure_by_citation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure rates by the number of years between the citing and the cited paper."""
    return breakdowns.closure_by_citation_age(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


CLOSURE_BY_CITATION_AGE_SQL = f"""
WITH {CITATION_CTES}
SELECT x.pub_year::BIGINT - y.pub_year AS age_years, count(*) FILTER (is_closed) AS closed_edges,
    count(*) AS total_edges, closed_edges / total_edges AS closure_rate
FROM flagged LEFT JOIN papers x ON x.paper_id = src LEFT JOIN papers y ON y.paper_id = dst
GROUP BY age_years
"""


def closure_by_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure rates by the length of the citing paper's reference list."""
    return breakdowns.closure_by_list_length(load_citation_graph(spark, data_dir))


CLOSURE_BY_LIST_LENGTH_SQL = f"""
WITH {CITATION_CTES}
SELECT total_edges AS list_length, count(*) AS paper_count,
    count(*) FILTER (s.closed_edges > 0) AS papers_with_closed, sum(s.closed_edges)::BIGINT AS closed_edges,
    sum(s.closed_edges) / sum(total_edges) AS closure_rate
FROM by_source s GROUP BY total_edges
"""


def closure_by_cited_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure rate of each paper's incoming citations and its most frequent intermediate paper."""
    return breakdowns.closure_by_cited_paper(load_citation_graph(spark, data_dir))


CLOSURE_BY_CITED_PAPER_SQL = f"""
WITH {CITATION_CTES},
best AS (
    SELECT c AS dst, b, count(*) AS n FROM triplets GROUP BY c, b
    QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, b) = 1)
SELECT dst AS paper_id, count(*) FILTER (is_closed) AS closed_edges, count(*) AS total_edges,
    closed_edges / total_edges AS closure_rate, b AS top_witness, coalesce(n, 0) AS top_witness_edges
FROM flagged LEFT JOIN best USING (dst) GROUP BY dst, b, n
"""


def venue_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and closed citations for each pair of citing and cited venues."""
    return breakdowns.venue_citation_flows(
        load_citation_graph(spark, data_dir), catalog(spark, data_dir)
    )


VENUE_CITATION_FLOWS_SQL = f"""
WITH {_BY_PAPER_CTES}
SELECT x.venue AS src_venue, y.venue AS dst_venue, count(*) AS total_edges,
    count(*) FILTER (is_closed) AS closed_edges, count(*) / sum(count(*)) OVER (PARTITION BY x.venue) AS out_share
FROM flagged LEFT JOIN venues x ON x.paper_id = src LEFT JOIN venues y ON y.paper_id = dst
GROUP BY x.venue, y.venue
"""


def closing_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a direct citation given the number of two-hop paths between two papers."""
    return breakdowns.closure_probability(load_citation_graph(spark, data_dir))


CLOSING_PROBABILITY_SQL = f"""
WITH {CITATION_CTES},
pairs AS (SELECT a, c, count(*) AS path_count FROM paths WHERE a <> b AND b <> c AND a <> c GROUP BY a, c)
SELECT path_count, count(*) AS pair_count, count(src) AS cited_pairs, cited_pairs / pair_count AS probability
FROM pairs LEFT JOIN edges ON a = src AND c = dst GROUP BY path_count
"""

"""Edge, path, triplet and co-citation queries over the citation feed."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import closure, cocitation, two_hop
from citeweave.operators.triplets import triplets as find_triplets
from citeweave.queries.inputs import CITATION_CTES, load_citation_graph


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct citations."""
    return load_citation_graph(spark, data_dir).edges


DISTINCT_EDGES_SQL = f"WITH {CITATION_CTES} SELECT src, dst FROM edges"


def edge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations before and after deduplication."""
    return closure.count_edges(load_citation_graph(spark, data_dir))


EDGE_TOTALS_SQL = f"""
WITH {CITATION_CTES}
SELECT (SELECT count(*) FROM mentions) AS raw_edges, count(*) AS distinct_edges FROM edges
"""


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path ``(a, b, c)`` where ``a`` cites ``b`` and ``b`` cites ``c``."""
    return two_hop.find_two_hop_paths(load_citation_graph(spark, data_dir))


TWO_HOP_PATHS_SQL = f"WITH {CITATION_CTES} SELECT a, b, c FROM paths"


def two_hop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of papers connected by a two-hop path, with their path counts."""
    return two_hop.find_two_hop_pairs(load_citation_graph(spark, data_dir))


TWO_HOP_PAIRS_SQL = f"""
WITH {CITATION_CTES} SELECT a AS src, c AS dst, count(*) AS path_count FROM paths GROUP BY a, c
"""


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transitive triplet ``(a, b, c)``: ``a`` cites both ``b`` and ``c``, and ``b`` cites ``c``."""
    return find_triplets(load_citation_graph(spark, data_dir))


TRIPLETS_SQL = f"WITH {CITATION_CTES} SELECT a, b, c FROM triplets"


def closed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citations closed by a two-hop path, with the count and lowest id of their intermediate papers."""
    return closure.get_closed_edges_with_witnesses(load_citation_graph(spark, data_dir))


CLOSED_EDGES_SQL = f"""
WITH {CITATION_CTES}
SELECT a AS src, c AS dst, count(*) AS witness_count, min(b) AS first_witness FROM triplets GROUP BY a, c
"""


def closed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the closed citations."""
    return closure.count_closed_edges(load_citation_graph(spark, data_dir))


CLOSED_COUNT_SQL = (
    f"WITH {CITATION_CTES} SELECT count(*) AS closed_edges FROM flagged WHERE is_closed"
)


def closure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall closure rate over distinct and raw citations, with and without self-citations."""
    return closure.closure_summary(load_citation_graph(spark, data_dir))


CLOSURE_SUMMARY_SQL = f"""
WITH {CITATION_CTES},
proper_closed AS (
    SELECT src, dst FROM proper_edges
    INTERSECT SELECT x.src, y.dst FROM proper_edges x JOIN proper_edges y ON x.dst = y.src),
counts AS (
    SELECT 'with_self' AS graph_variant, count(*) FILTER (is_closed) AS closed_edges,
        count(*) AS distinct_edges, (SELECT count(*) FROM mentions) AS raw_edges
    FROM flagged
    UNION ALL
    SELECT 'without_self', (SELECT count(*) FROM proper_closed), count(*),
        (SELECT count(*) FROM mentions WHERE src <> dst)
    FROM proper_edges)
SELECT *, closed_edges / nullif(distinct_edges, 0) AS distinct_rate,
    closed_edges / nullif(raw_edges, 0) AS raw_rate
FROM counts
"""


def co_reference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each paper, all ordered pairs of distinct papers that it cites."""
    return cocitation.generate_co_reference_pairs(load_citation_graph(spark, data_dir))


_CO_REFERENCE_CTES = f"""
{CITATION_CTES},
together AS (SELECT src AS a, x.dst AS b, y.dst AS c FROM edges x JOIN edges y USING (src) WHERE b <> c)
"""
CO_REFERENCE_PAIRS_SQL = f"WITH {_CO_REFERENCE_CTES} SELECT a, b, c FROM together"


def co_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each ordered pair of co-cited papers, the papers that cite both."""
    return cocitation.compute_co_citation_counts(load_citation_graph(spark, data_dir))


CO_CITATION_COUNTS_SQL = f"""
WITH {_CO_REFERENCE_CTES} SELECT b, c, count(*) AS co_citers FROM together GROUP BY b, c
"""


def co_cited_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citations whose endpoints are also co-cited."""
    return cocitation.find_co_cited_edges(load_citation_graph(spark, data_dir))


CO_CITED_EDGES_SQL = f"""
WITH {_CO_REFERENCE_CTES}
SELECT src, dst, count(*) AS co_citers FROM edges JOIN together ON src = b AND dst = c GROUP BY src, dst
"""

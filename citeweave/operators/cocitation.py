"""Co-citation operators for papers that are cited together.

A list of k references yields k*(k-1) ordered pairs, and the first two operators cover all of them by definition.
Long lists are salted across tasks. ``find_co_cited_edges`` and the similarity studies avoid generating the pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_many_to_many_join
from citeweave.operators.triplets import triplets


def generate_co_reference_pairs(graph: CitationGraph) -> DataFrame:
    """Return ``(a, b, c)`` where ``a`` cites the distinct papers ``b`` and ``c``, in both orders."""
    hot_keys = graph.hot["src"]
    return salted_many_to_many_join(
        graph.edges.toDF("a", "b"), graph.edges.toDF("a", "c"), "a", hot_keys, hot_keys
    ).filter("b != c")


def count_co_citers(graph: CitationGraph) -> DataFrame:
    """Return ``(b, c, co_citers)`` with ``b < c``: the number of papers that cite both."""
    return (
        generate_co_reference_pairs(graph)
        .filter("b < c")
        .groupBy("b", "c")
        .agg(F.count("*").alias("co_citers"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: once unchanged and once with ``b`` and ``c`` swapped."""
    other_cols = [name for name in pairs.columns if name not in ("b", "c")]
    return pairs.selectExpr(
        "inline(array(struct(b, c), struct(c AS b, b AS c)))", *other_cols
    )


def compute_co_citation_counts(graph: CitationGraph) -> DataFrame:
    """Return ``(b, c, co_citers)`` in both orders. Only one order is shuffled; the other is derived by swapping."""
    return symmetrize_pairs(count_co_citers(graph))


def find_co_cited_edges(graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst, co_citers)`` for the edges whose endpoints are co-cited, excluding self-citations."""
    triplets_by_edge = (
        triplets(graph)
        .filter("b != c")
        .groupBy(F.col("b").alias("src"), F.col("c").alias("dst"))
    )
    return triplets_by_edge.agg(F.count("*").alias("co_citers"))

"""Find transitive triplets, where paper ``a`` cites ``b`` and ``c``, and ``b`` also cites ``c``.

The naive plan enumerates all paths a->b->c and keeps those with an edge a->c, shuffling in-degree times
out-degree rows for every paper. This module intersects the references of ``a`` and ``b`` instead, so only
actual triplets are produced:

* two short lists are intersected as arrays in a single join;
* if a list is too long for an array, the *shorter* of the two is exploded to rows, and each row is
  looked up in the longer one.

Even for a paper that cites, or is cited by, a third of the graph, the cost is linear in its edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import salted_many_to_many_join

# Up to this many comparisons, a nested-loop scan of the two lists is faster than building a hash set per pair.
_MAX_SCAN_COMPARISONS = 2048


def triplets(graph: CitationGraph, sources: DataFrame | None = None) -> DataFrame:
    """Return each ``(a, b, c)`` with edges a->b, b->c and a->c exactly once. The three ids need not differ.

    If ``sources`` (a DataFrame of distinct ``id``) is given, return only triplets whose ``a`` is in it.
    """
    ref_lists = graph.short_lists
    first_hops = graph.mentions
    if sources is not None:
        ref_lists = ref_lists.join(sources, "id", "left_semi")
        first_hops = graph.join_at("src", first_hops, sources, "left_semi")
    hops_with_refs = ref_lists.select(
        F.col("id").alias("src"), F.explode_outer("refs").alias("dst"), "refs"
    )
    return _intersect_references(graph, graph, first_hops, hops_with_refs)


def find_shared_references(graph: CitationGraph, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, c)`` for each of the distinct ``pairs`` ``(a, b)`` and every ``c`` that both cite."""
    pair_graph = CitationGraph(pairs.selectExpr("a AS src", "b AS dst"), distinct=True)
    pairs_with_refs = pair_graph.join_at("src", pair_graph.edges, graph.short_lists)
    return _intersect_references(graph, pair_graph, pair_graph.edges, pairs_with_refs)


def _intersect_references(
    graph: CitationGraph,
    pair_graph: CitationGraph,
    pairs: DataFrame,
    pairs_with_refs: DataFrame,
) -> DataFrame:
    """Intersect the reference lists of each pair.

    ``pairs`` are mentions of ``pair_graph``; ``pairs_with_refs`` are those whose ``src`` has a short ``refs`` list.
    """
    # Spark's size estimate ignores that a list is replicated to each of its pairs, so neither side may be broadcast.
    dst_lists = graph.short_lists.withColumnRenamed("refs", "other_refs").hint("merge")
    num_comparisons = F.size("refs").cast("long") * F.size("other_refs")
    candidates = F.when(
        num_comparisons <= _MAX_SCAN_COMPARISONS, F.col("other_refs")
    ).otherwise(F.array_intersect("refs", "other_refs"))
    shared_refs = (
        pair_graph.join_at("dst", pairs_with_refs, dst_lists)
        .select("src", "dst", "refs", F.explode(candidates).alias("cited"))
        .filter("array_contains(refs, cited)")
        .drop("refs")
    )
    if graph.long_lists is not None:
        shared_refs = shared_refs.union(_probe_long_lists(graph, pair_graph, pairs))
    return shared_refs.toDF("a", "b", "c")


def _probe_long_lists(
    graph: CitationGraph, pair_graph: CitationGraph, pairs: DataFrame
) -> DataFrame:
    with_lengths = pair_graph.with_both_ends(
        pairs, graph.long_lists.toDF("id", "length")
    ).fillna(0, ["src_length", "dst_length"])
    pairs = (
        with_lengths.filter("src_length > 0 OR dst_length > 0")
        .distinct()
        .selectExpr(
            "src",
            "dst",
            "IF(src_length <= dst_length, src, dst) AS shorter",
            "IF(src_length <= dst_length, dst, src) AS longer",
        )
    )
    with_refs = pairs.join(graph.short_lists.toDF("shorter", "refs"), "shorter")
    short_probes = with_refs.select(*pairs.columns, F.explode("refs").alias("cited"))
    long_probes = salted_many_to_many_join(
        pairs,
        graph.long_list_edges.toDF("shorter", "cited"),
        "shorter",
        None,
        graph.hot["src"],
    )
    longer_refs = graph.long_list_edges.toDF("longer", "cited")
    return (
        short_probes.unionByName(long_probes)
        .join(longer_refs, ["longer", "cited"])
        .select("src", "dst", "cited")
    )

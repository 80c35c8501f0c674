"""Find detours using per-paper arrays of the endpoints of short walks.

An edge s->t has a detour through another reference ``a`` of ``s`` if a walk from ``a`` reaches ``t`` without using that
edge. Endpoints are collected once per paper and reused for all its citers, so walks are never exploded into rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.graph import CitationGraph
from citeweave.operators.skew import get_salt_count, replicate_across_salts, add_salt
from citeweave.sources.scratch import materialize

UNDECIDED = 0
# The final arrays are only scanned, never copied to the citers, so they may be this many times the list limit.
_LISTS_PER_SCAN = 16


def find_detours_from_walk_lists(graph: CitationGraph, longest: int) -> DataFrame:
    """Return ``(src, dst, detour_length)`` for every edge of a graph without self-citations; null means no detour.

    All edges of a paper are ``UNDECIDED`` if its references, or the walks from one of them, exceed the array limit.
    """
    adjacency_lists = materialize(graph.short_lists)
    hops = adjacency_lists.selectExpr("id AS src", "refs", "explode(refs) AS id")
    hops = add_salt(hops, _citer_salt_count(graph), "piece", ["src"])
    walk_lengths = range(1, longest)
    reached_refs_expr = ", ".join(
        f"array_intersect(ends{n}, refs)" for n in walk_lengths
    )
    candidates = (
        hops.join(
            _collect_walk_endpoints(
                graph, adjacency_lists, hops.drop("refs"), longest - 1
            ),
            ["id", "piece"],
        )
        .selectExpr(
            "*",
            f"posexplode(IF(is_whole, array({reached_refs_expr}), array(refs))) AS (place, targets)",
        )
        .selectExpr("*", "explode(targets) AS dst")
    )
    # Every walk back to src extends to dst via the direct edge, so only walks beyond that count are detours.
    avoids_direct_edge = " AND ".join(
        f"(place != {n - 1} OR NOT array_contains(ends{n - 1}, src) OR {_walk_count_expr(n, 'dst')} > {_walk_count_expr(n - 1, 'src')})"
        for n in walk_lengths[1:]
    )
    detour_lengths = candidates.filter(
        f"NOT is_whole OR dst != id AND {avoids_direct_edge or 'true'}"
    ).selectExpr("src", "dst", f"IF(is_whole, place + 2, {UNDECIDED}) AS detour_length")
    detour_lengths = detour_lengths.union(
        graph.edges.selectExpr("src", "dst", "int(NULL)")
    )
    if graph.long_list_edges is not None:
        detour_lengths = detour_lengths.union(
            graph.long_list_edges.select("src", "dst", F.lit(UNDECIDED))
        )
    return detour_lengths.groupBy("src", "dst").agg(
        F.min("detour_length").alias("detour_length")
    )


def _collect_walk_endpoints(
    graph: CitationGraph, adjacency_lists: DataFrame, hops: DataFrame, max_length: int
) -> DataFrame:
    """Return ``(id, piece, is_whole, ends1, ...)``: the endpoint of each walk of 1 to ``max_length`` edges."""
    list_limit = session.get_list_limit(graph.spark)

    def flag_and_replicate(df: DataFrame) -> DataFrame:
        # Papers with long lists have no rows in hops, so they must be flagged as incomplete in every iteration.
        if graph.long_lists is not None:
            df = df.unionByName(
                graph.long_lists.selectExpr("id", "false AS is_whole"),
                allowMissingColumns=True,
            )
        return replicate_across_salts(df, _citer_salt_count(graph), "piece")

    endpoints = flag_and_replicate(
        adjacency_lists.selectExpr("id", "true AS is_whole", "refs AS ends1")
    )
    for length in range(1, max_length):
        endpoint_cols = [f"ends{n}" for n in range(1, length + 1)]
        joined = hops.join(
            _drop_oversized_arrays(list_limit, endpoints), ["id", "piece"], "left"
        )
        keyed_by_citer = joined.select("src", "id", "is_whole", *endpoint_cols).toDF(
            "id", "cited", "is_whole", *endpoint_cols
        )
        endpoints = (
            flag_and_replicate(keyed_by_citer)
            .repartition("id", "piece")
            .groupBy("id", "piece")
            .agg(
                F.expr("every(is_whole IS NOT FALSE) AS is_whole"),
                F.collect_list("cited").alias("ends1"),
                *(
                    F.flatten(F.collect_list(name)).alias(f"ends{n}")
                    for n, name in enumerate(endpoint_cols, start=2)
                ),
            )
        )
    return _drop_oversized_arrays(_LISTS_PER_SCAN * list_limit, endpoints)


def _drop_oversized_arrays(max_size: int, endpoints: DataFrame) -> DataFrame:
    """Prepare ``endpoints`` for a join: if any array in a row exceeds ``max_size``, null all and clear ``is_whole``."""
    array_cols = [name for name in endpoints.columns if name.startswith("ends")]
    within_limit = " AND ".join(f"size({name}) <= {max_size}" for name in array_cols)
    flagged = endpoints.withColumn("is_whole", F.expr(f"is_whole AND {within_limit}"))
    # Force a sort-merge join: Spark's size estimate ignores array lengths, so neither side is safe to broadcast.
    return flagged.withColumns(
        {name: F.expr(f"IF(is_whole, {name}, NULL)") for name in array_cols}
    ).hint("merge")


def _citer_salt_count(graph: CitationGraph) -> Column:
    """Return the number of salts across which the citers of an ``id`` are distributed."""
    salt_count = get_salt_count(
        "id", graph.hot["dst"], session.get_rows_per_salt(graph.spark)
    )
    return F.lit(1) if salt_count is None else salt_count


def _walk_count_expr(length: int, paper_col: str) -> str:
    """Return a SQL expression that counts the walks of ``length`` edges ending at ``paper_col``."""
    return f"size(ends{length}) - size(array_remove(ends{length}, {paper_col}))"

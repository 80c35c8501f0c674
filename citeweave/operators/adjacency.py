"""Per-paper adjacency lists of references or citers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import add_row_index

_OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return ``(cited, citing)``: each edge keyed by the cited paper, keeping duplicates."""
    return edges.selectExpr("dst AS cited", "src AS citing")


def explode_distinct_edges(papers: DataFrame) -> DataFrame:
    """Return ``(src, dst, mention_count, first_place)`` per distinct reference, with its 1-based first position."""
    mentions = papers.select(
        F.col("id").alias("src"), F.posexplode("refs").alias("index", "dst")
    )
    return mentions.groupBy("src", "dst").agg(
        F.count("*").alias("mention_count"), (F.min("index") + 1).alias("first_place")
    )


def build_paged_adjacency_lists(
    graph: CitationGraph, key_col: str, output_col: str, page_size: int | None = None
) -> DataFrame:
    """Return ``(id, page, <output_col>)``: mentions grouped by ``key_col``, with neighbours in ascending order.

    Pages are numbered from 1 and hold at most ``page_size`` ids, so lists of any length are supported.
    """
    neighbour_col = _OPPOSITE_ENDPOINT[key_col]
    ids_per_page = page_size or session.get_list_limit(graph.spark)
    indexed = add_row_index(graph.mentions, [key_col, neighbour_col], "slot")
    offsets = indexed.groupBy(key_col).agg(F.min("slot").alias("first_slot"))
    page = F.expr(f"(slot - first_slot) DIV {ids_per_page} + 1").alias("page")
    with_offsets = graph.join_at(key_col, indexed, offsets)
    return with_offsets.groupBy(F.col(key_col).alias("id"), page).agg(
        F.sort_array(F.collect_list(neighbour_col)).alias(output_col)
    )


def build_adjacency_lists(
    graph: CitationGraph, key_col: str, output_col: str
) -> DataFrame:
    """Return ``(id, <output_col>)``: mentions grouped by ``key_col``, with neighbours in one ascending array.

    The lists of hot keys are sorted across tasks and concatenated only at the end. Each list must still fit in
    one row, which Spark limits to 2 GB; ``build_paged_adjacency_lists`` has no such limit.
    """

    def collect_neighbours(mentions: DataFrame) -> DataFrame:
        sorted_neighbours = F.sort_array(F.collect_list(_OPPOSITE_ENDPOINT[key_col]))
        return mentions.groupBy(F.col(key_col).alias("id")).agg(
            sorted_neighbours.alias(output_col)
        )

    rows_per_salt = session.get_rows_per_salt(graph.spark)
    hot_ids = [
        paper_id
        for paper_id, row_count in graph.hot[key_col].heaviest.items()
        if row_count > rows_per_salt
    ]
    if not hot_ids:
        return collect_neighbours(graph.mentions)
    is_hot = F.col(key_col).isin(hot_ids)
    pages = build_paged_adjacency_lists(
        CitationGraph(graph.mentions.filter(is_hot)), key_col, output_col, rows_per_salt
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", output_col)))[
        output_col
    ]
    return collect_neighbours(graph.mentions.filter(~is_hot)).union(
        pages.groupBy("id").agg(F.flatten(sorted_pages))
    )


def build_reference_lists(graph: CitationGraph, papers: DataFrame) -> DataFrame:
    """Return ``(id, refs)``: the distinct, sorted references of every citing paper and every id in ``papers``."""
    adjacency_lists = build_adjacency_lists(
        CitationGraph(graph.edges, distinct=True), "src", "refs"
    )
    return papers.join(adjacency_lists, "id", "full").select(
        "id", F.coalesce("refs", F.array()).alias("refs")
    )

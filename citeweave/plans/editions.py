"""Merge two bibliography editions with different paper id schemes into one citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.closure import flag_closed_edges
from citeweave.operators.dump_audit import match_papers
from citeweave.operators.graph import CitationGraph
from citeweave.operators.papers import deduplicate_by_id
from citeweave.sources import snapshots
from citeweave.sources.dumps import scan_tagged
from citeweave.sources.scratch import materialize
from citeweave.sources.text_records import Paths


def merge_editions(
    spark: SparkSession,
    int_paths: Paths,
    string_paths: Paths,
    output: str,
    *,
    separator: str | None = None
) -> DataFrame:
    """Merge the citations of the integer-id and string-id editions of a tagged dump into one table.

    Papers that match on title and year are merged. The canonical id is ``s:`` plus the string id if there is one,
    otherwise ``i:`` plus the raw integer id. Returns ``(src, dst, found_in, is_closed)`` as read back from
    ``output``, where ``found_in`` is ``int``, ``string`` or ``both``.
    """

    def load_edition(paths: Paths) -> DataFrame:
        records = scan_tagged(spark, paths, separator).select(
            "id", "position", "refs", "title", "pub_year"
        )
        return materialize(deduplicate_by_id(records, "position").drop("position"))

    int_papers = load_edition(int_paths)
    string_papers = load_edition(string_paths)
    id_mapping = match_papers(int_papers, string_papers).selectExpr(
        "first_id", "'s:' || second_id AS name"
    )
    int_graph = CitationGraph.from_papers(int_papers)
    int_edges = int_graph.with_both_ends(
        int_graph.mentions, materialize(id_mapping)
    ).selectExpr(
        "nvl(src_name, 'i:' || src) AS src",
        "nvl(dst_name, 'i:' || dst) AS dst",
        "true AS in_ints",
    )
    string_edges = CitationGraph.from_papers(string_papers).mentions.selectExpr(
        "'s:' || src", "'s:' || dst", "false"
    )
    found_in = F.expr(
        "CASE WHEN every(in_ints) THEN 'int' WHEN any(in_ints) THEN 'both' ELSE 'string' END"
    )
    edges = materialize(
        int_edges.union(string_edges)
        .groupBy("src", "dst")
        .agg(found_in.alias("found_in"))
    )
    return snapshots.write_table(
        edges.join(
            flag_closed_edges(CitationGraph(edges, distinct=True)), ["src", "dst"]
        ),
        output,
    )

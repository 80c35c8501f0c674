"""Find the subgraph of a stored graph that is affected by changes to a few reference lists.

Whether a->c is closed depends only on the reference lists of ``a`` and of the papers that ``a`` cites. When
some lists change, only those papers and their citers need to be recomputed.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.skew import salted_lookup_join
from citeweave.sources.merged_table import MergeOnReadTable
from citeweave.sources.scratch import materialize

_MAX_PUSHDOWN_KEYS = 500
# For longer IN lists, Parquet would compare only the min and max key against its page statistics.
_KEYS_PER_LIST = 10


def read_edges_for_papers(
    table: MergeOnReadTable, papers: DataFrame, before: int | None = None
) -> DataFrame:
    """Read the unmerged edge rows whose key is in the distinct ``papers``, scanning only the matching buckets."""
    edges = table.unmerged(papers, before).filter(
        _build_pushdown_filter(table.key, papers)
    )
    return salted_lookup_join(edges, papers.toDF(table.key), table.key, "left_semi")


def _build_pushdown_filter(column: str, papers: DataFrame) -> Column:
    """Build a key predicate for page skipping in sorted files, or a literal true if there are too many keys."""
    keys = [key for [key] in papers.dropna().limit(_MAX_PUSHDOWN_KEYS + 1).collect()]
    if len(keys) > _MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    key_chunks = (
        keys[start : start + _KEYS_PER_LIST]
        for start in range(0, len(keys), _KEYS_PER_LIST)
    )
    return reduce(or_, map(F.col(column).isin, key_chunks), F.lit(False))


def expand_with_citers(
    citers_table: MergeOnReadTable, papers: DataFrame, before: int | None = None
) -> DataFrame:
    """Return the distinct ``id`` of ``papers`` and their citers, using an edge table keyed by ``dst``."""
    papers = papers.toDF("id").distinct()
    return materialize(
        papers.union(
            read_edges_for_papers(citers_table, papers, before).select("src")
        ).distinct()
    )

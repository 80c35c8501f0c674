"""Citation graph abstraction shared by the graph operators."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from citeweave.sources.scratch import materialize


class CitationGraph:
    """Directed graph of citations ``(src, dst)``, where ``src`` cites ``dst``. Ids may be of any single type.

    Rows with a null endpoint are dropped. ``mentions`` keeps duplicate rows and ``edges`` deduplicates them;
    pass ``distinct=True`` to skip that shuffle when the input is already unique. Hot keys are detected by
    one Spark job on first use and cached for later operators on the same instance.
    """

    def __init__(self, citations: DataFrame, *, distinct: bool = False):
        self.spark = citations.sparkSession
        self.mentions = citations.select("src", "dst").filter(
            "src IS NOT NULL AND dst IS NOT NULL"
        )
        self.edges = self.mentions if distinct else self.mentions.distinct()

    @classmethod
    def from_papers(cls, papers: DataFrame) -> "CitationGraph":
        """Build a graph from reference lists ``(id, refs)``. Rows with the same id are merged."""
        return cls(
            papers.select(
                F.col("id").alias("src"), F.explode_outer("refs").alias("dst")
            )
        )

    def without_self_citations(self) -> "CitationGraph":
        """Return the graph with self-citations removed."""
        return CitationGraph(
            self.mentions.filter("src != dst"), distinct=self.edges is self.mentions
        )

    def reversed(self) -> "CitationGraph":
        """Return the graph with every edge reversed."""
        return CitationGraph(
            self.mentions.toDF("dst", "src"), distinct=self.edges is self.mentions
        )

    def undirected(self) -> "CitationGraph":
        """Return the undirected graph without self-loops, with one edge per linked pair and ``src < dst``."""
        non_self_edges = self.mentions.filter("src != dst")
        return CitationGraph(
            non_self_edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            )
        )

    def backward_in_time(self, papers: DataFrame) -> DataFrame:
        """Return ``(src, dst, src_pub_year, dst_pub_year)`` for edges to papers of an earlier year, forming a DAG."""
        with_years = self.with_both_ends(
            self.edges, papers.select("paper_id", "pub_year"), "inner"
        )
        return with_years.filter("src_pub_year > dst_pub_year").select(
            "src", "dst", "src_pub_year", "dst_pub_year"
        )

    def materialized(self) -> "CitationGraph":
        """Return a graph backed by materialized distinct edges, for jobs that scan them repeatedly."""
        return CitationGraph(materialize(self.edges), distinct=True)

    def in_small_tasks(self, rows_per_edge: int) -> "CitationGraph":
        """Materialize the edges and bind them to a session from ``create_small_task_session``.

        Derived DataFrames also run in that session. Materialize results there before binding them back to
        the caller's session.
        """
        edges = materialize(self.edges)
        small_task_session = session.create_small_task_session(
            self.spark, rows_per_edge * edges.count()
        )
        return CitationGraph(
            session.bind_to_session(edges, small_task_session), distinct=True
        )

    def degrees(self) -> DataFrame:
        """Return ``(id, in_degree, out_degree)`` for every id that appears in an edge."""
        endpoints = self.edges.select(
            F.posexplode(F.array("src", "dst")).alias("end", "id")
        )
        return endpoints.groupBy("id").agg(
            F.count_if(F.col("end") == 1).alias("in_degree"),
            F.count_if(F.col("end") == 0).alias("out_degree"),
        )

    def edge_counts(self, endpoint: str, output_col: str) -> DataFrame:
        """Return ``(id, <output_col>)``, the edge count per ``endpoint`` (``src`` or ``dst``)."""
        return self.edges.groupBy(F.col(endpoint).alias("id")).agg(
            F.count("*").alias(output_col)
        )

    @cached_property
    def hot(self) -> dict[str, HotKeys]:
        """Hot keys per endpoint: papers with very many references (``hot["src"]``) or citers (``hot["dst"]``)."""
        return dict(zip(("src", "dst"), find_hot_keys(self.mentions, "src", "dst")))

    def join_at(
        self, endpoint: str, edges: DataFrame, papers: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``edges`` on ``endpoint`` (``src`` or ``dst``) to the first column of ``papers``, salting hot keys."""
        lookup_df = papers.withColumnRenamed(papers.columns[0], endpoint)
        return salted_lookup_join(
            edges,
            lookup_df,
            endpoint,
            how,
            hot=self.hot[endpoint],
            spread_by=["src", "dst"],
        )

    def with_both_ends(
        self, edges: DataFrame, papers: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Apply ``join_at`` to both endpoints, adding each non-key column ``x`` as ``src_x`` and ``dst_x``."""
        for endpoint in ("src", "dst"):
            prefixed = papers.toDF(
                "id", *(f"{endpoint}_{name}" for name in papers.columns[1:])
            )
            edges = self.join_at(endpoint, edges, prefixed, how)
        return edges

    @cached_property
    def long_list_edges(self) -> DataFrame | None:
        """Materialized edges of papers whose mention count exceeds the list limit, or None if no ``src`` is hot."""
        if not self.hot["src"].most_rows:
            return None
        over_limit = (
            self.mentions.groupBy("src")
            .count()
            .filter(F.col("count") > session.get_list_limit(self.spark))
        )
        long_list_ids = materialize(over_limit.select("src").hint("rebalance"))
        return materialize(
            self.join_at("src", self.mentions, long_list_ids, "left_semi").distinct()
        )

    @cached_property
    def long_lists(self) -> DataFrame | None:
        """``(id, list_length)`` for the papers in ``long_list_edges``, or None if that is None."""
        if self.long_list_edges is None:
            return None
        return materialize(
            self.long_list_edges.groupBy("src")
            .count()
            .toDF("id", "list_length")
            .hint("rebalance")
        )

    @cached_property
    def short_lists(self) -> DataFrame:
        """``(id, refs)`` with the distinct references of every citing paper that is not in ``long_lists``."""
        mentions = self.mentions
        if self.long_lists is not None:
            mentions = self.join_at("src", mentions, self.long_lists, "left_anti")
        return mentions.groupBy(F.col("src").alias("id")).agg(
            F.collect_set("dst").alias("refs")
        )

    def list_lengths(self) -> DataFrame:
        """Return ``(id, list_length)`` per citing paper, reusing the shuffle if the plan also builds the lists."""
        lengths = self.short_lists.selectExpr("id", "bigint(size(refs)) AS list_length")
        return lengths if self.long_lists is None else lengths.union(self.long_lists)


class AdjacencyListGraph(CitationGraph):
    """Citation graph backed by papers ``(id, refs)`` with unique ids, such as those in the keyed table.

    Uses the stored reference lists directly instead of re-aggregating them from the edges.
    """

    def __init__(self, papers: DataFrame):
        super().__init__(CitationGraph.from_papers(papers).mentions)
        self._papers = papers.filter("id IS NOT NULL")

    @cached_property
    def long_list_edges(self) -> DataFrame | None:
        if not self.hot["src"].most_rows:
            return None
        over_limit = self._papers.filter(
            F.size("refs") > session.get_list_limit(self.spark)
        )
        return materialize(
            over_limit.selectExpr(
                "id AS src", "explode(array_distinct(refs)) AS dst"
            ).hint("rebalance")
        )

    @cached_property
    def short_lists(self) -> DataFrame:
        lists = self._papers.filter(F.size("refs") > 0)
        if self.long_lists is not None:
            lists = lists.filter(F.size("refs") <= session.get_list_limit(self.spark))
        return lists.select("id", F.array_distinct("refs").alias("refs"))

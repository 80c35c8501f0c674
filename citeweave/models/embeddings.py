"""Paper embeddings by iterated random projection (FastRP; Chen et al., 2019)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.network.messaging import (
    HEAVY_STEP_LINKS_PER_TASK,
    to_bidirectional_links,
    network,
)
from citeweave.operators.graph import CitationGraph
from citeweave.sources.scratch import WorkingTable


def paper_embeddings(
    graph: CitationGraph, dimensions: int = 32, steps: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``(paper_id, embedding)``: a unit vector per linked paper, similar for papers nearby in the graph.

    Each vector is initialized pseudo-randomly from a hash of the paper id, then repeatedly replaced by the
    normalized sum of itself and its neighbours' vectors. High-degree papers are down-weighted so that a hub does
    not collapse all embeddings together. Each dimension is a separate column, so sums are partially aggregated
    before the shuffle and no model has to fit on one machine. Each step is materialized and its messages are
    released. Large graphs are processed in batches, so only one batch of messages is on disk at a time.
    """
    links = to_bidirectional_links(graph.undirected().materialized().edges).drop(
        "forward"
    )
    dim_cols = [f"x{i}" for i in range(dimensions)]

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("id").agg(
            F.expr("max(IF(own, weight, NULL)) AS weight"),
            *(F.expr(f"sum({x} * weight / norm) AS {x}") for x in dim_cols),
        )

    def with_norm(vectors: DataFrame) -> DataFrame:
        return vectors.selectExpr(
            "*", f"sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)}) AS norm"
        )

    init_exprs = [
        f"xxhash64({seed}, {i}, id) / pow(2, 63) AS {x}" for i, x in enumerate(dim_cols)
    ]
    tables = [WorkingTable(links.groupBy("id").count())]
    vectors = with_norm(
        tables[0].frame.selectExpr("id", "1 / sqrt(count) AS weight", *init_exprs)
    )
    with network(links, links_per_task=HEAVY_STEP_LINKS_PER_TASK) as net:
        for _ in range(steps):
            prev_tables, tables = tables, [
                net.save(aggregate_messages(batch))
                for batch in net.send_in_parts(vectors)
            ]
            vectors = with_norm(
                reduce(DataFrame.union, (table.frame for table in tables))
            )
            for table in prev_tables:
                table.discard()
    return vectors.selectExpr(
        "id AS paper_id",
        f"array({', '.join(f'{x} / norm' for x in dim_cols)}) AS embedding",
    )

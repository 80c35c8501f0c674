"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Two passes follow, both on the segments of ``citeweave.llm.pigeonhole``:
``jaccard_screen`` prunes the sets that cannot have a match, and ``jaccard_blocks`` indexes, probes and verifies
the rest. These are partitioned into blocks by their minimum hash, which co-locates most similar pairs.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.llm.components import with_component_min
from citeweave.llm.jaccard_blocks import BlockTasks, connect, connect_all
from citeweave.llm.jaccard_screen import (
    find_candidate_texts,
    screening_key,
    find_tight_texts,
)
from citeweave.llm.pigeonhole import PartitionScheme
from citeweave.llm.rows import (
    wrap_row,
    document_key,
    prefiltered_join,
    join_salted_groups,
    first_row_per_key,
    unwrap_row,
    used_salts,
    with_salt,
)
from citeweave.llm.shingles import shingle_sets
from citeweave.llm.words import iter_text_slices
from citeweave.operators.ordering import add_running_total
from citeweave.operators.skew import salted_lookup_join
from citeweave.sources.scratch import WorkingTable, materialize, temporary_tables

# A set's weight is its shingle count plus this overhead, which bounds the number of tiny sets in a block.
_SET_OVERHEAD = 64


class NearDuplicateResult(NamedTuple):
    """The result of the Jaccard self-join.

    ``documents`` has ``(doc_id, n_shingles, component_id, kept, key)`` for every input row. ``links`` has
    ``(doc_id, other_id, jaccard)``: enough verified pairs of distinct sets to connect each component. With
    ``all_links`` it has every such pair once. A set is identified by the smallest id among its documents.
    """

    documents: DataFrame
    links: DataFrame


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_weight: int = 1 << 17,
    all_links: bool = False,
) -> NearDuplicateResult:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Shingles are
    compared by 64-bit hashes. A block holds about ``block_weight`` shingles, or a single set of any size.
    ``docs`` is scanned three times, so it should be a table rather than a plan with shuffles.

    ``all_links`` verifies every candidate and adds ``n_links``: the number of other similar documents, including
    those with an identical set. The components are the same, but the cost is quadratic in a cluster's distinct sets.

    A text with fewer than ``width`` words is one shingle. Null and blank texts have no shingles, match nothing and
    are kept. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text
    are treated as one document and get the same result. Texts of any length are compared in full, other columns
    are ignored, and an empty table produces no rows.
    """
    scheme = PartitionScheme(threshold)
    with session.temporary_settings(docs.sparkSession, session.SHUFFLE_CLEANUP_CONF):
        profiles = docs.select(
            document_key(), _shingle_profile(width).alias("set")
        ).select("key", "set.*")
        profiles = materialize(
            with_salt(profiles, "key").withColumn(
                "weight", F.col("size") + _SET_OVERHEAD
            )
        )
        distinct_sets = profiles.filter("size > 0").groupBy(
            "digest", "weight", "smallest_hash"
        )
        distinct_sets = materialize(
            distinct_sets.agg(F.min("key").alias("first"), used_salts())
        )

        [total_weight] = profiles.selectExpr("nvl(sum(weight), 0)").first()
        nodes = _assign_blocks(
            distinct_sets,
            materialize(find_candidate_texts(docs, scheme, width, total_weight)),
            block_weight,
        )
        # Shuffle the texts rather than their shingle sets, since the texts take half the space.
        sets = prefiltered_join(
            docs.select(document_key().alias("first"), "text"),
            nodes,
            "first",
            once=True,
        )
        sets = _with_tight_flag(
            sets.select("node", "block", "weight", "text"), scheme, width
        )
        links, labels = (connect_all if all_links else connect)(
            sets, BlockTasks(scheme, width), block_weight
        )

    representatives = with_component_min(labels.join(nodes, "node"), "first").select(
        "digest", "smallest"
    )
    representatives = distinct_sets.join(representatives, "digest", "left").selectExpr(
        "digest", "salts", "nvl(smallest, first) AS leader"
    )
    documents = join_salted_groups(
        profiles, representatives, "digest", how="left"
    ).withColumn("leader", F.coalesce("leader", "key"))
    columns = [
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
        "key",
    ]
    if all_links:
        documents = join_salted_groups(
            documents, _count_links(profiles, nodes, links), "digest", how="left"
        )
        columns.insert(2, "nvl(n_links, 0) AS n_links")
    for node_col, id_col in (("a", "doc_id"), ("b", "other_id")):
        links = links.join(
            nodes.select("node", "first.doc_id").toDF(node_col, id_col), node_col
        )
    return NearDuplicateResult(
        documents.selectExpr(*columns), links.select("doc_id", "other_id", "jaccard")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, deduplicated on id and text.

    Line-level deduplication masks near duplicates, because it leaves only the lines in which they differ. Pass the
    documents from before that step as ``originals`` to also keep, for each cluster of originals, only the smallest
    id still in ``docs``. A document derives from an original if it has the same non-null id and contains only lines
    of that original. An id shared by several clustered originals is ambiguous and is ignored.
    """
    masked_duplicates = (
        None
        if originals is None
        else _find_duplicates_by_original(docs, originals, threshold, width)
    )
    kept_keys = (
        near_duplicates(docs, threshold, width)
        .documents.filter("kept")
        .select("key")
        .distinct()
    )
    documents = first_row_per_key(
        wrap_row(docs, document_key()),
        "key",
        order=F.xxhash64(F.col("row").cast("string")),
    )
    return unwrap_row(
        documents.join(
            (
                kept_keys
                if masked_duplicates is None
                else kept_keys.join(masked_duplicates, "key", "left_anti")
            ),
            "key",
        )
    )


def _find_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the ``key`` of each document derived from the same cluster of originals as one with a smaller key."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    with temporary_tables() as temp_tables:
        # Use document keys as ids so that two clusters never share a component id.
        keyed_originals = originals.select(document_key(), "text")
        duplicates = near_duplicates(
            keyed_originals.toDF("doc_id", "text"), threshold, width
        ).documents.filter("NOT kept")
        members = duplicates.selectExpr(
            "explode(array(doc_id, component_id)) AS key", "component_id AS label"
        )
        members_by_id = members.groupBy(F.expr("bigint(key.doc_id) AS id")).agg(
            F.min("key").alias("key"),
            F.max("key").alias("last_key"),
            F.min("label").alias("label"),
        )
        original_docs = prefiltered_join(
            keyed_originals,
            materialize(members_by_id.filter("key = last_key")),
            "key",
            once=True,
        )
        original_docs = materialize(
            original_docs.select("id", "label", line_hashes.alias("lines"))
        )

        matched_docs = prefiltered_join(
            docs.select(F.expr("bigint(doc_id) AS id"), document_key(), "text"),
            original_docs,
            "id",
        )
        derived_docs = materialize(
            matched_docs.filter(
                F.size(F.array_except(line_hashes, "lines")) == 0
            ).selectExpr("key AS node", "label")
        )
        duplicate_keys = WorkingTable(
            with_component_min(derived_docs, "node")
            .filter("node != smallest")
            .select("node")
        )
        temp_tables.remove(duplicate_keys)
    return duplicate_keys.frame.toDF("key")


def _assign_blocks(
    distinct_sets: DataFrame, candidate_keys: DataFrame, block_weight: int
) -> DataFrame:
    """Return ``(node, block, weight, digest, first)`` for the candidate sets. Node ids are a collision-free hash."""
    keyed_sets = distinct_sets.drop("salts").select(
        "*", screening_key(F.col("first.text_hash"))
    )
    candidates = keyed_sets.join(candidate_keys, "screening_key", "left_semi")
    with_offsets = add_running_total(
        candidates, ["smallest_hash", "digest"], F.col("weight"), "before"
    )
    nodes = with_offsets.withColumns(
        {"node": F.xxhash64("before"), "block": F.expr(f"before DIV {block_weight}")}
    )
    return materialize(nodes.select("node", "block", "weight", "digest", "first"))


def _with_tight_flag(sets: DataFrame, scheme: PartitionScheme, width: int) -> DataFrame:
    """Materialize the candidate sets with ``is_tight``. No other set can match, so only these need to be counted."""
    sets_table = WorkingTable(sets)
    [total_weight] = sets_table.frame.selectExpr("nvl(sum(weight), 0)").first()
    tight_keys = materialize(
        find_tight_texts(sets_table.frame, scheme, width, total_weight).withColumn(
            "is_tight", F.lit(True)
        )
    )
    flagged = sets_table.frame.select("*", screening_key(F.xxhash64("text"))).join(
        tight_keys, "screening_key", "left"
    )
    return sets_table.replaced_by(
        flagged.fillna({"is_tight": False}).drop("screening_key")
    ).frame


def _count_links(profiles: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, salts, n_links)``: for each set, how many other documents are similar to a document with it."""
    sets = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(F.count_distinct("key").alias("copies"), used_salts())
    )
    sets = materialize(sets)
    node_digests = nodes.select("node", "digest")
    doc_counts = node_digests.join(sets, "digest").selectExpr("node AS other", "copies")
    directed_links = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    neighbor_counts = (
        salted_lookup_join(directed_links, doc_counts, "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("linked"))
    )
    set_counts = sets.join(neighbor_counts.join(node_digests, "node"), "digest", "left")
    return set_counts.selectExpr(
        "digest", "salts", "copies - 1 + nvl(linked, 0) AS n_links"
    )


def _shingle_profile(width: int) -> Column:
    @F.arrow_udf("size long, smallest_hash long, digest binary")
    def profile_texts(texts: pa.Array) -> pa.Array:
        profiles = []
        for text_slice in iter_text_slices(texts):
            tokens, offsets = shingle_sets(texts[text_slice], width)
            for start, end in pairwise(offsets.tolist()):
                shingles = tokens[start:end].view(np.int64)
                profiles.append(
                    (
                        len(shingles),
                        int(shingles[0]) if len(shingles) else 0,
                        xxhash.xxh3_128_digest(shingles),
                    )
                )
        return pa.array(
            profiles,
            pa.struct(
                {"size": pa.int64(), "smallest_hash": pa.int64(), "digest": pa.binary()}
            ),
        )

    return profile_texts("text")

"""Exact deduplication of a document stream, using only DataFrame functions.

The streaming state is stored in RocksDB and never expires. For each digest it holds the document count and the
``keeper``: the id and locator (file path and row index) of the retained document. It also holds the locator of the
first document seen. When a later document matches a state entry, both texts are fetched by locator and compared
in full, and the document joins the entry's duplicate group only if they are equal. Equality therefore never relies
on the digest, and no text is ever stored in the state.

A state entry cannot distinguish texts whose digests collide, so their groups are counted outside the state store.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.rows import (
    balanced_join,
    prefiltered_join,
    join_salted_groups,
    used_salts,
    with_salt,
)
from citeweave.sources import filesystem
from citeweave.sources.scratch import materialize, temporary_tables
from citeweave.streaming.feeds import read_feed
from citeweave.streaming.job import StreamingJob

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_DOCUMENT_TYPE = (
    "struct<no_id: boolean, doc_id: long, locator: struct<file: string, row: long>>"
)
# A group is keyed by its digest, plus its text if that differs from the first text seen with the digest.
_GROUP_KEYS = ("digest", "colliding_text")
_GROUPS_SCHEMA = (
    f"digest binary, colliding_text string, keeper {_DOCUMENT_TYPE}, size long"
)
_FILES_AT_ONCE = 10_000


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null is treated as an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


class ExactDeduplication(StreamingJob):
    """Deduplicate ``(doc_id, text)`` Parquet files as they arrive in ``source``, where they must remain unchanged.

    Texts are duplicates if they are identical after ``normalize_whitespace``, so null and empty texts are equal.
    The duplicate with the smallest id is kept, regardless of arrival order. Null ids sort last, and ties between
    repeated rows are broken by file and row position. Texts of any length are compared in full, other columns are
    not read, and an empty source produces no rows.

    The state key is the first ``key_bytes`` bytes of the SHA-256. A shorter key shrinks the state but causes more
    collisions, which take space in the job's tables and never change the result.

    Each batch appends its decision for every new document to the ``decisions`` table, for consumers that cannot
    wait for later batches, and upserts the affected rows of ``groups``.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, source: str, key_bytes: int = 32
    ):
        super().__init__(spark, folder)
        self.source = source
        self.key_bytes = key_bytes
        self.groups = self.table(
            "groups", _GROUPS_SCHEMA, _get_latest_groups, key="digest"
        )
        self.decisions = self.table(
            "decisions",
            f"{_GROUPS_SCHEMA}, document {_DOCUMENT_TYPE}, sha256 binary, batch_id long",
        )

    def feed(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the document stream to pass to ``start`` or ``catch_up``."""
        return read_feed(self.spark, self.source, _DOCUMENTS_SCHEMA, files_per_batch)

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Union each batch's documents with the state entries they created or updated."""
        document = F.struct(
            F.isnull("doc_id").alias("no_id"), "doc_id", _row_locator()
        ).alias("document")
        sha256 = F.unhex(F.sha2(normalize_whitespace("text"), 256)).alias("sha256")
        new_docs = feed.select(document, sha256).withColumn(
            "digest", F.substring("sha256", 1, self.key_bytes)
        )
        # current_timestamp() is the micro-batch timestamp, so a later document never replaces the first one.
        state = (
            new_docs.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(F.struct("batch_time", "document.locator")).alias("first"),
                F.min("document").alias("keeper"),
                F.count("*").alias("size"),
            )
        )
        return new_docs.unionByName(state, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            rows = materialize(batch)
            entries = rows.filter("size > 0").selectExpr(
                "digest", "first.locator AS first_locator", "keeper", "size"
            )
            new_docs = rows.filter("size IS NULL").select(
                "digest", "document", "sha256", "document.locator"
            )
            new_docs = materialize(
                balanced_join(
                    new_docs, entries.drop("keeper", "size"), ["digest"], ["locator"]
                )
            )
            collisions = self._collisions(new_docs.filter("locator != first_locator"))
            verified_docs = materialize(
                new_docs.join(collisions, "locator", "left").select(
                    *_GROUP_KEYS, "document", "sha256"
                )
            )

            groups = self._groups(entries, verified_docs, batch_id)
            self.groups.upsert(groups, batch_id)
            decisions = _join_duplicate_groups(verified_docs, groups).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
            self.decisions.upsert(decisions, batch_id)

    def verdicts(self, batch_id: int) -> DataFrame:
        """Return the ``result`` rows for one batch's documents, as of the end of that batch."""
        return _format_dedup_results(
            self.decisions.read().filter(F.col("batch_id") == batch_id)
        )

    def result(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document seen so far."""
        return _format_dedup_results(
            _join_duplicate_groups(
                self.decisions.read().drop("keeper", "size"), self.groups.read()
            )
        )

    def _groups(
        self, entries: DataFrame, verified_docs: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return ``keeper`` and ``size`` for a batch's groups, taken from the state unless the digest ever collided."""
        history = self.groups.unmerged(before=batch_id)
        collision_keys = (
            history.select(*_GROUP_KEYS)
            .union(verified_docs.select(*_GROUP_KEYS))
            .filter("colliding_text IS NOT NULL")
        )
        collided_digests = materialize(
            entries.join(collision_keys.select("digest").distinct(), "digest").select(
                "digest"
            )
        )
        state_groups = entries.selectExpr(
            "digest", "string(NULL) AS colliding_text", "keeper", "size"
        )
        if collided_digests.isEmpty():
            return state_groups
        previous_groups = _get_latest_groups(
            history.join(collided_digests, "digest", "left_semi")
        )
        batch_groups = (
            verified_docs.groupBy(*_GROUP_KEYS)
            .agg(F.min("document"), F.count("*"))
            .join(collided_digests, "digest", "left_semi")
        )
        merged_groups = (
            previous_groups.union(batch_groups)
            .groupBy(*_GROUP_KEYS)
            .agg(F.min("keeper"), F.sum("size"))
        )
        return materialize(
            state_groups.join(collided_digests, "digest", "left_anti").union(
                merged_groups
            )
        )

    def _collisions(self, digest_matches: DataFrame) -> DataFrame:
        """Return ``(locator, colliding_text)`` for documents whose text differs from the first with their digest."""
        later_docs = with_salt(
            digest_matches.select("locator", "first_locator"), "locator"
        )
        first_docs = (
            later_docs.groupBy("first_locator")
            .agg(used_salts())
            .withColumn("locator", F.col("first_locator"))
        )
        texts = self._with_texts(
            materialize(later_docs.unionByName(first_docs, allowMissingColumns=True))
        )
        first_texts = texts.filter("salt IS NULL").selectExpr(
            "first_locator", "salts", "text AS first_text"
        )
        text_pairs = join_salted_groups(
            texts.filter("salt IS NOT NULL").drop("salts"), first_texts, "first_locator"
        )
        return text_pairs.filter("text != first_text").selectExpr(
            "locator", "text AS colliding_text"
        )

    def _with_texts(self, locators: DataFrame) -> DataFrame:
        """Add the normalized ``text`` for each ``locator``, reading the source files in chunks of bounded size."""
        num_rows, num_files = locators.agg(
            F.count("*"), F.count_distinct("locator.file")
        ).first()
        num_chunks = num_files // _FILES_AT_ONCE + 1
        chunks = []
        for chunk_id in range(num_chunks):
            chunk_locators = locators.filter(
                F.pmod(F.xxhash64("locator.file"), F.lit(num_chunks)) == chunk_id
            )
            if paths := [
                filesystem.exact_path(file)
                for [file] in chunk_locators.select("locator.file").distinct().collect()
            ]:
                source_docs = (
                    self.spark.read.schema(_DOCUMENTS_SCHEMA)
                    .parquet(*paths)
                    .select(_row_locator(), "text")
                )
                chunks.append(
                    materialize(
                        prefiltered_join(
                            source_docs, chunk_locators, "locator"
                        ).withColumn("text", normalize_whitespace("text"))
                    )
                )
        texts = reduce(
            DataFrame.unionByName,
            chunks,
            locators.withColumn("text", F.lit("")).limit(0),
        )
        if texts.count() != num_rows:
            raise FileNotFoundError(
                f"Documents that were seen in {self.source} are no longer there."
            )
        return texts


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )


def _get_latest_groups(groups: DataFrame) -> DataFrame:
    """Return the latest version of each group. Across batches, ``size`` only grows and ``keeper`` only decreases."""
    return groups.groupBy(*_GROUP_KEYS).agg(
        F.min("keeper").alias("keeper"), F.max("size").alias("size")
    )


def _join_duplicate_groups(documents: DataFrame, groups: DataFrame) -> DataFrame:
    documents, groups = (
        df.withColumn("group", F.struct(*_GROUP_KEYS)) for df in (documents, groups)
    )
    return balanced_join(
        documents, groups.drop(*_GROUP_KEYS), ["group"], ["document"]
    ).drop("group")


def _format_dedup_results(decisions: DataFrame) -> DataFrame:
    return decisions.selectExpr(
        "document.doc_id",
        "keeper.doc_id AS keep_id",
        "size AS group_size",
        "document = keeper AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )

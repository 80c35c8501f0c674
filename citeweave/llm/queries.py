"""Queries that run each corpus operator on a full table in a data directory, with production parameters.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``. Queries that can be expressed in SQL
have a DuckDB reference implementation in a ``<QUERY>_SQL`` constant, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import (
    embedding_dedup,
    importance,
    jaccard_join,
    knn_join,
    language,
    mixing,
    packing,
    secrets,
    spelling,
    warc,
    whitening,
)
from citeweave.llm.exact_dedup import ExactDeduplication
from citeweave.llm.line_dedup import remove_repeated_lines
from citeweave.llm.rows import prefiltered_join
from citeweave.llm.tokens import Tokenizer
from citeweave.llm.vectors import to_fixed_point
from citeweave.sources.scratch import materialize, new_scratch_path
from citeweave.sources.tables import table_path

SEQUENCE_COSTS = packing.training_costs([512, 1024, 2048, 4096, 8192])
SOURCE_WEIGHTS = (3, 1, 2)
MIX_TOTAL = 1.5
MAX_COPIES = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents towards the high-quality, non-toxic ones, at the rate of high-quality labels."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    target_ids = (
        labels.filter("quality = 1 AND NOT toxic <=> 1")
        .selectExpr("bigint(doc_id)")
        .distinct()
    )
    target_docs = prefiltered_join(
        docs.selectExpr("bigint(doc_id)", "text"), materialize(target_ids), "doc_id"
    )
    [sample_fraction] = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()
    return importance.resample(docs, target_docs, sample_fraction)


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER same AS original,
           row_number() OVER (same ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit
    FROM pages WINDOW same AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || hex[i // 8 * 10 + 1:i // 8 * 10 + 10])::BIGINT
                                                    >> (35 - i % 8 * 5)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to,
       true AS verified
FROM payloads
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the chunks back and build a page index."""
    archive_dir = warc.write_pages(
        read(spark, data_dir, "pages"),
        new_scratch_path(spark, "archives"),
        "2024-01-01T00:00:00Z",
    )
    return warc.build_page_index(warc.read_chunks(spark, archive_dir)).drop("url")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the placement of every document piece in training sequences of 512 to 8192 tokens."""
    return packing.plan_sequences(
        read(spark, data_dir, "documents"), Tokenizer(spark), SEQUENCE_COSTS
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and connected component within its label, at cosine >= 0.98."""
    return embedding_dedup.find_near_duplicates(
        read(spark, data_dir, "embeddings"), 0.98
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, unless both short and rare."""
    return remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_join.near_duplicates(
        read(spark, data_dir, "documents"), 0.8, 5
    ).documents.drop("key")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of rows marked ``held_out``.

    Rows with a null id are in neither the holdout set nor the training set.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs.select("doc_id", "text"), language.train(docs.filter(fold != 2))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


EXACT_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through the deduplication job and map each to the canonical copy that is retained."""
    job = ExactDeduplication(
        spark, new_scratch_path(spark, "dedup"), table_path(data_dir, "documents")
    )
    return job.catch_up(job.feed())


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a mix of 150% of the corpus, with at most two copies each."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(
        docs,
        mixing.cyclic_weights(docs, SOURCE_WEIGHTS),
        total=MIX_TOTAL,
        max_copies=MAX_COPIES,
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of base-rule findings, plus all spans."""
    versions = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secrets.BlobLedger(spark, new_scratch_path(spark, "ledger")).scan(
        versions
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map repeated words of at least seven letters to the more frequent spelling at edit distance 1."""
    words = spelling.extract_words(read(spark, data_dir, "documents"), min_length=7)
    return spelling.group_variants(
        spelling.build_vocabulary(words, min_length=7, min_count=2), ratio=10
    )


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id IS DISTINCT FROM c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, using fixed-point arithmetic."""
    vectors = to_fixed_point(read(spark, data_dir, "embeddings"), 64)
    return knn_join.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top eight principal components, each scaled to unit variance."""
    return whitening.whiten(read(spark, data_dir, "embeddings"), components=8).vectors

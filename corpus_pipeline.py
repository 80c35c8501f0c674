"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every
stage accepts nulls, duplicate rows and empty input, and never truncates texts. The first four stages preserve the
input schema and pass extra columns through unchanged, regardless of their names.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import jaccard_join, language, line_dedup, mixing, packing, queries
from citeweave.llm.rows import wrap_row, unwrap_row
from citeweave.llm.tokens import Tokenizer
from citeweave.sources import filesystem
from citeweave.sources.scratch import WorkingTable, temporary_tables
from citeweave.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to 2 MB unless the session sets a size; Spark's 64 MB default uses 200 MB per core.

    The setting is not restored, because the stage's result is evaluated lazily after the stage returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "2m")
        )
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the input labels, including any with no letters.

    Rows are classified independently, so duplicate rows are all kept or all dropped.
    """
    classified = language.identify_language(
        wrap_row(docs, "text"), language.train(docs)
    )
    return unwrap_row(classified.filter(~F.col("rejected")))


@_with_small_arrow_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated runs of lines, drop documents left blank as a result, and recompute ``n_chars``.

    The document with the smallest id (nulls last) keeps the run. Rows with the same id and text count as one document.
    """
    wrapped = wrap_row(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduplicated = line_dedup.remove_repeated_lines(wrapped)
    filtered = deduplicated.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    recomputed_columns = ["n_chars"] if "n_chars" in docs.columns else []
    return unwrap_row(
        filtered.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        *recomputed_columns
    )


@_with_small_arrow_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster. Texts with no words are always kept.

    The previous stage removes exactly the lines that near duplicates share. Documents are therefore clustered on both
    their current text and their original text in the ``documents`` table under ``sf_dir``, if that table exists.
    """
    has_originals = filesystem.exists(spark, table_path(sf_dir, "documents"))
    originals = queries.read(spark, sf_dir, "documents") if has_originals else None
    return jaccard_join.drop_near_duplicates(
        docs, threshold=0.8, width=5, originals=originals
    )


@_with_small_arrow_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning up to two copies of each and dropping those with no words.

    A null source is treated as its own source, and rows with the same id and text are sampled together.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    wrapped = wrap_row(docs, "doc_id", "source", "text")
    mixed = mixing.mix(
        wrapped, weights, total=queries.MIX_TOTAL, max_copies=queries.MAX_COPIES
    )
    return unwrap_row(
        mixed.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into training sequences; see ``packing.pack_tokens``.

    Null and empty texts produce no tokens, duplicate rows are each packed, and long texts span multiple sequences.
    """
    return packing.pack_tokens(docs, Tokenizer(spark), queries.SEQUENCE_COSTS)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next, so
    executor loss recomputes at most one stage. The stage's temporary tables and its input are then released.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        with temporary_tables() as temp_tables:
            result = WorkingTable(stage(spark, docs, sf_dir))
            temp_tables.remove(result)
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.frame, result
    return docs

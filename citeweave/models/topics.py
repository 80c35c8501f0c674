"""Research topics learned from titles and abstracts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.catalog import decade, extract_words
from citeweave.models.fitting import NotConvergedError, repartition_deterministically
from citeweave.operators.closure import closure_by_paper, closure_rate
from citeweave.operators.graph import CitationGraph
from citeweave.operators.ordering import top_n_per_group
from citeweave.sources.scratch import materialize
from citeweave.studies.closure_breakdowns import paper_closure_aggregates

_HASH_BUCKETS = 1 << 14
_WORDS_PER_TOPIC = 5


def assign_topics(
    papers: DataFrame, topics: int = 12, seed: int = 1, max_steps: int = 1000
) -> DataFrame:
    """Return ``(paper_id, words, topic_id)`` for every paper with text, using spherical k-means on TF-IDF vectors.

    Feature hashing keeps the model size independent of the vocabulary. Training runs until the centroids
    converge, and raises ``NotConvergedError`` if it reaches ``max_steps`` iterations.
    """
    docs = papers.select(
        "paper_id",
        F.array_distinct(extract_words(F.col("title"), F.col("abstract"))).alias(
            "words"
        ),
    )
    docs = repartition_deterministically(docs, "paper_id").filter(F.size("words") > 0)
    single_topic_df = docs.withColumn("topic_id", F.lit(0))
    if docs.isEmpty():
        return materialize(single_topic_df)
    tf_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_HASH_BUCKETS
    ).transform(docs)
    # A word found in only one paper adds no similarity between papers, but would get the highest IDF weight.
    idf_model = IDF(inputCol="counts", outputCol="weights", minDocFreq=2).fit(tf_df)
    if not idf_model.idf.numNonzeros():
        return materialize(single_topic_df)
    # Cosine distance is undefined for the zero vector, so append a small constant feature to every vector.
    tfidf_df = idf_model.transform(tf_df).withColumn("constant", F.lit(0.01))
    vectors = VectorAssembler(
        inputCols=["weights", "constant"], outputCol="features"
    ).transform(tfidf_df)
    model = KMeans(
        k=topics, seed=seed, distanceMeasure="cosine", maxIter=max_steps
    ).fit(vectors)
    if model.summary.numIter >= max_steps:
        raise NotConvergedError(f"The topics have not settled after {max_steps} steps.")
    return materialize(
        model.transform(vectors).selectExpr(
            "paper_id", "words", "prediction AS topic_id"
        )
    )


def describe_topics(assignments: DataFrame) -> DataFrame:
    """Return ``(topic_id, top_words)``: the words that are both frequent in a topic and specific to it."""
    counts = (
        assignments.select("topic_id", F.explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    word_stats = counts.join(
        counts.groupBy("word").agg(F.sum("count").alias("overall")), "word"
    )
    top_words = top_n_per_group(
        word_stats,
        "topic_id",
        [F.expr("count / overall * count").desc(), "word"],
        _WORDS_PER_TOPIC,
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        F.array_join(words_by_rank, " ").alias("top_words")
    )


def closure_by_topic(
    graph: CitationGraph, papers: DataFrame, topics: int = 12
) -> DataFrame:
    """Aggregate closure per learned topic at the ``topic``, ``topic_decade`` and ``topic_year`` grains.

    Returns ``(grain, topic_id, top_words, pub_decade, pub_year, paper_count, closed_edges, total_edges,
    closure_rate)``. Papers without text are grouped under a null ``topic_id``.
    """
    assignments = assign_topics(papers, topics)
    paper_periods = papers.select(
        "paper_id", "pub_year", decade(F.col("pub_year")).alias("pub_decade")
    )
    paper_closure = closure_by_paper(
        graph, paper_periods.join(assignments.drop("words"), "paper_id", "left")
    )
    keys = ["topic_id", "pub_decade", "pub_year"]
    grain = F.when(F.grouping("pub_decade") == 1, "topic").when(
        F.grouping("pub_year") == 1, "topic_decade"
    )
    totals = paper_closure.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        grain.otherwise("topic_year").alias("grain"), *paper_closure_aggregates()
    )
    return totals.join(describe_topics(assignments), "topic_id", "left").select(
        "grain",
        "topic_id",
        "top_words",
        *keys[1:],
        *totals.columns[-3:],
        closure_rate().alias("closure_rate"),
    )

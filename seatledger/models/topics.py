"""Topic modeling of families' free-text remarks, and each topic's association with leaving."""

from itertools import chain

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import is_blank
from seatledger.functions.text import words
from seatledger.operators.selection import filter_not_null, top_n_per_key
from seatledger.plans.cohort.answers import NO
from seatledger.scratch import materialize

LANGUAGES = ("english", "spanish")

# Words are hashed into this many features, which keeps the model size fixed.
NUM_HASHED_FEATURES = 2**16
PRIOR_WORDS = 100
NUM_TOP_TERMS = 8

# Each iteration trains on a resample as large as the full corpus, regardless of corpus size.
MAX_ITERATIONS = 20


def remark_topics(intent: DataFrame, num_topics: int, seed: int) -> DataFrame:
    """Return one row per topic with its top terms, remark count and share of 'No' responses.

    Topics are fitted by latent Dirichlet allocation over whole remarks, and each remark is assigned
    to its dominant topic. `lift` is the topic's `leaving_share` divided by the overall share.
    Remarks with no content words are grouped under a null topic, so `remarks` sums to the total.
    """
    assigned = materialize(
        _with_topic(materialize(_tokenize_remarks(intent)), num_topics, seed)
    )
    topic_stats = materialize(
        assigned.groupBy("topic")
        .agg(F.count("*").alias("remarks"), F.count_if("is_leaving").alias("leaving"))
        .join(_top_terms(assigned), "topic", "left")
        .select("topic", "top_terms", "remarks", "leaving")
    )
    overall_share = topic_stats.agg(
        F.try_divide(F.sum("leaving"), F.sum("remarks"))
    ).scalar()
    return (
        topic_stats.withColumn("leaving_share", F.col("leaving") / F.col("remarks"))
        .withColumn("lift", F.try_divide("leaving_share", overall_share))
        .orderBy(F.desc("leaving_share"), "topic")
    )


def _tokenize_remarks(intent: DataFrame) -> DataFrame:
    """Return `is_leaving` and the distinct `terms`, excluding stop words, for each remark.

    Terms are deduplicated per remark so that one long, repetitive remark cannot dominate a topic.
    """
    stop_words = list(
        chain.from_iterable(map(StopWordsRemover.loadDefaultStopWords, LANGUAGES))
    )
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    # Inference costs far more per byte than reading, so repartition to use all cores.
    num_partitions = intent.sparkSession.sparkContext.defaultParallelism
    remarks = (
        intent.filter(~is_blank(F.col("remarks")))
        .select("response_id", "remarks", "student_returning")
        .distinct()
        .repartition(num_partitions, F.xxhash64("response_id"))
        .sortWithinPartitions("response_id")
        .withColumn("words", F.array_distinct(words(F.col("remarks"))))
    )
    is_leaving = F.col("student_returning").eqNullSafe(NO)
    return remover.transform(remarks).select(is_leaving.alias("is_leaving"), "terms")


def _with_topic(documents: DataFrame, num_topics: int, seed: int) -> DataFrame:
    """Fit an LDA model and add each document's dominant `topic`."""
    if documents.filter(F.size("terms") > 0).isEmpty():
        return documents.withColumn("topic", F.lit(None).cast("bigint"))
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    vectors = hasher.transform(documents)
    # Most hash buckets are empty. With the default prior and learning offset, their prior mass and
    # leftover random initialization would outweigh the real words and collapse nearly all remarks
    # into one topic.
    lda = LDA(
        k=num_topics,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1e-6,
        topicConcentration=PRIOR_WORDS / NUM_HASHED_FEATURES,
    )
    weights = vector_to_array(F.col("topicDistribution"))
    max_weight = F.array_max("weights")
    topic = F.when(max_weight > 0, F.array_position("weights", max_weight) - 1)
    scored = lda.fit(vectors).transform(vectors).withColumn("weights", weights)
    return scored.select(*documents.columns, topic.alias("topic"))


def _top_terms(assigned: DataFrame) -> DataFrame:
    """Return each topic's top terms by document frequency across all of its remarks."""
    terms = filter_not_null(assigned, "topic").select(
        "topic", F.explode("terms").alias("term")
    )
    counts = terms.groupBy("topic", "term").count()
    top_terms = top_n_per_key(
        counts, ["topic"], [F.desc("count"), F.asc("term")], NUM_TOP_TERMS
    )
    sorted_terms = F.array_sort(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("top_terms")
    )

"""Corpus pipeline from raw documents to training sequences: filter, three dedup stages, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns. See each operator for how it handles nulls,
duplicate rows and very long texts. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm import recipes
from seatledger.llm.exact_dedup import drop_exact_duplicates
from seatledger.llm.language_id import filter_by_language_score
from seatledger.llm.simhash import drop_near_duplicates
from seatledger.llm.suffix_dedup import deduplicate_substrings
from seatledger.scratch import materialize, release
from seatledger.sources.inputs import Inputs


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus languages."""
    return filter_by_language_score(docs, recipes.train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case. Keep one row per group, with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipes.SHINGLE_WORDS, recipes.MAX_BIT_DISTANCE)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages, recompute `n_chars`, and drop rows left with no text.

    A passage qualifies if it meets the minimum length in either bytes or words.
    """
    deduped = deduplicate_substrings(
        docs, recipes.MIN_REPEAT_BYTES, min_words=recipes.MIN_REPEAT_WORDS
    )
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(deduped.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and assign each chunk a position in a sequence."""
    return recipes.build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Intermediate results are written to the cluster's checkpoint directory, so losing an executor
    only reruns tasks from the current stage.
    """
    docs = Inputs(spark, sf_dir).table("documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs

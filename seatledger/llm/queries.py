"""Queries that run each operator with its production settings on a full table in a data directory.

Large outputs, such as token ids, are reduced to counts and checksums for comparison across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.byte_bpe import ByteBpe, encode_documents
from seatledger.llm.documents import in_fold
from seatledger.llm.embedding_dedup import find_similar_vectors
from seatledger.llm.exact_dedup import find_exact_duplicates
from seatledger.llm.html_extraction import extract_main_text
from seatledger.llm.language_id import identify_languages
from seatledger.llm.recipes import (
    MAX_BIT_DISTANCE,
    MIN_COSINE,
    MULTILINGUAL_RANKS,
    MIN_REPEAT_BYTES,
    MIN_REPEAT_WORDS,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    is_language_holdout,
    train_language_model,
    build_packing_manifest,
)
from seatledger.llm.simhash import find_near_duplicates
from seatledger.llm.suffix_dedup import remove_duplicate_spans
from seatledger.llm.token_files import read_token_files, write_token_files
from seatledger.llm.tokens import PACKED_ID_DTYPE, TextEncoder
from seatledger.llm.toxicity import fit_toxicity, score_toxicity
from seatledger.llm.vocabularies import read_ranks, resolve_tokenizer_path
from seatledger.scratch import new_scratch_path
from seatledger.sources.inputs import Inputs


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the labels are `held_out` for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(5, 0)
    model = fit_toxicity(
        docs, Inputs(spark, data_dir).table("labels").filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    bpe = ByteBpe(read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS)))
    return encode_documents(
        _read_documents(spark, data_dir), bpe, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span statistics and a checksum of the remaining text.

    Only `MIN_REPEAT_BYTES` determines what is removed. `n_word_repeat_bytes` counts the bytes in
    repeats of at least `MIN_REPEAT_WORDS` words, including those below the byte threshold.
    """
    docs = _read_documents(spark, data_dir)
    return remove_duplicate_spans(
        docs, MIN_REPEAT_BYTES, report_words=MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        _covered_bytes("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _covered_bytes("word_spans").alias("n_word_repeat_bytes"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, plus estimated search recall."""
    result = find_similar_vectors(
        Inputs(spark, data_dir).table("embeddings"), MIN_COSINE
    )
    return result.vectors.withColumn("audited_recall", F.lit(result.recall))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back and summarize each document."""
    encoder = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), wordwise=True)
    output_path = new_scratch_path(spark, "token_files")
    write_token_files(
        _read_documents(spark, data_dir), encoder, output_path, 2, SEQUENCE_LENGTH
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        (F.length("ids") / PACKED_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are `held_out` of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id", is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir), keep_largest=True)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(Inputs(spark, data_dir).table("pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _covered_bytes(spans_col: str) -> Column:
    total_bytes = F.aggregate(
        spans_col, F.lit(0), lambda acc, span: acc + span.end - span.begin
    )
    return total_bytes.cast("long")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("documents")

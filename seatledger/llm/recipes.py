"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.documents import in_fold
from seatledger.llm.language_id import LanguageModel, fit_language_model
from seatledger.llm.packing import chunk_documents, assign_chunks_to_sequences
from seatledger.llm.tokens import TextEncoder
from seatledger.llm.vocabularies import read_ranks, resolve_tokenizer_path

SEQUENCE_LENGTH = 2048
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.98
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def is_language_holdout() -> Column:
    """Return whether a document is in the one-third holdout set for language identification."""
    return in_fold(3, 1)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on `docs`, excluding the holdout set."""
    vocabulary = list(read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS)))
    return fit_language_model(docs.filter(~is_language_holdout()), vocabulary)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign chunks of `docs` to sequences, replacing each chunk's token ids with a checksum."""
    encoder = TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), wordwise=True)
    chunks = chunk_documents(docs, encoder, end_id=0, capacity=SEQUENCE_LENGTH)
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )

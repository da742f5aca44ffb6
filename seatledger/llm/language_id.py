"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own token probabilities, fitted by expectation maximisation (EM). Texts are
scored with the forward algorithm, which sums over all segmentations of each word and so avoids the
language bias of any single tokenizer's segmentation. The vocabulary itself is never modified.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.llm.batches import (
    Batches,
    Columns,
    add_columns,
    flatten_bytes,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.llm.segmentation import MAX_WORD_BYTES, Segmenter
from seatledger.llm.words import (
    WorkerCacheMixin,
    WordCache,
    split_words_at,
    split_words,
)
from seatledger.operators.selection import filter_not_null, top_n_per_key
from seatledger.scratch import materialize_with_count, materialize, release

UNDETERMINED = "und"
# The model uses 8 bytes per language and token. Extra labels raise an error instead of being dropped.
MAX_LANGUAGES = 500
# Assumed fraction of words, such as names and quotations, that belong to no trained language.
FOREIGN_WORD_RATE = 0.01

_SCORING_BATCH_SIZE = 1 << 16


class LanguageModel(WorkerCacheMixin):
    """Unigram model whose `probabilities` matrix has a row per token and a column per language."""

    def __init__(
        self, segmenter: Segmenter, languages: Sequence[str], probabilities: np.ndarray
    ) -> None:
        self.segmenter = segmenter
        self.languages = list(languages)
        self.probabilities = probabilities

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability.

        A uniform token distribution acts as an extra background class, so a text in none of the
        trained languages scores near 0.
        """
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words, offsets = split_words(texts)
        word_scores = (
            self._memo(words).flatten().to_numpy().reshape(-1, len(self.languages) + 1)
        )
        totals = _segment_sum(word_scores, offsets)
        has_letter = totals[:, 0] > 0
        log_odds = totals[:, 1:]
        max_log_odds = log_odds.max(axis=1)
        score = np.exp(max_log_odds - np.logaddexp.reduce(log_odds, axis=1, initial=0))
        lang_idx = np.where(has_letter, log_odds.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            score * has_letter,
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._evidence)

    def _evidence(self, words: pa.Array) -> pa.Array:
        """Return each word's has-letter flag and per-language log odds against the background."""
        normalized, offsets = _split_normalized_words(words)
        token_probs = np.c_[
            np.full(self.segmenter.size, 1 / self.segmenter.size), self.probabilities
        ]
        log_odds = np.zeros((len(normalized), len(self.languages)))
        step = _SCORING_BATCH_SIZE // token_probs.shape[1]
        for start in range(0, len(normalized), step):
            log_probs = self.segmenter.log_likelihoods(
                normalized[start : start + step], token_probs
            )
            log_odds[start : start + step] = log_probs[:, 1:] - log_probs[:, :1]
        log_odds = np.logaddexp(
            log_odds + np.log1p(-FOREIGN_WORD_RATE), np.log(FOREIGN_WORD_RATE)
        )
        has_letter = pc.match_substring_regex(words.cast(pa.string()), r"\pL")
        rows = np.c_[
            has_letter.to_numpy(zero_copy_only=False), _segment_sum(log_odds, offsets)
        ]
        return pa.FixedSizeListArray.from_arrays(
            rows.astype(np.float32).ravel(), rows.shape[1]
        )


def fit_language_model(
    docs: DataFrame,
    vocab: Sequence[bytes],
    documents_per_language: int = 1000,
    passes: int = 3,
) -> LanguageModel:
    """Fit a unigram model over `vocab` for every non-null `lang` in `docs`.

    Each language is trained on the full texts of at most `documents_per_language` document ids,
    sampled by hash. `passes` is the number of distributed EM iterations. If there are no labelled
    rows, the model has no languages.
    """
    spark = docs.sparkSession
    labelled_df = filter_not_null(docs, "lang").select(
        F.col("lang").cast("string"),
        F.xxhash64(document_id()).alias("lot"),
        text_bytes(),
    )
    cutoffs = _get_sampling_cutoffs(labelled_df.drop("text"), documents_per_language)
    segmenter = Segmenter([token for token in vocab if token])
    probabilities = np.full((segmenter.size, len(cutoffs)), 1 / segmenter.size)
    languages = [lang for lang, _ in cutoffs]
    if cutoffs:
        lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        sample_df = labelled_df.filter(
            F.col("lot") <= F.lit([cutoff for _, cutoff in cutoffs])[lang_idx]
        )
        word_counts_df = materialize(
            _count_words(sample_df.select(lang_idx.alias("language"), "text"))
        )
        segmenter_bc = spark.sparkContext.broadcast(segmenter)
        for _ in range(passes):
            probabilities = _smooth_counts(
                _compute_expected_counts(word_counts_df, segmenter_bc, probabilities)
            )
        release(word_counts_df)
    return LanguageModel(segmenter, languages, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, without a shuffle.

    Only the text is scored, and it is never truncated. Null texts and texts without letters get
    'und' with score 0, as do all texts if the model has no languages. Ties go to the language that
    sorts first. Null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    return _predict(docs.select(document_id(), text_bytes()), model)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score` for a trained language, preserving all columns.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = _predict(docs.select(F.struct("*").alias("row"), text_bytes()), model)
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")


def _get_sampling_cutoffs(labelled_df: DataFrame, sample_size: int) -> list[Row]:
    """Return each `lang`, sorted, with the largest of its `sample_size` smallest hashes (`lot`)."""
    # Hashes are uniform, so only a few times `sample_size` rows need ranking for any language.
    approx_bound = (4.0 * sample_size / F.count("*") - 0.5) * 2.0**64
    bounds_df = labelled_df.groupBy("lang").agg(
        F.greatest(approx_bound, F.min("lot")).alias("bound")
    )
    bounds_df, num_languages = materialize_with_count(bounds_df)
    if num_languages > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    candidates_df = labelled_df.join(F.broadcast(bounds_df), "lang").filter(
        F.col("lot") <= F.col("bound")
    )
    sample_df = top_n_per_key(candidates_df, ["lang"], [F.col("lot")], sample_size)
    return sorted(sample_df.groupBy("lang").agg(F.max("lot")).collect())


def _predict(df: DataFrame, model: LanguageModel) -> DataFrame:
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return model_bc.value.predict(batch["text"])

    return add_columns(
        df, ["text"], predict_batch, "lang_pred string, score double"
    ).drop("text")


def _split_normalized_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into lowercase, space-prefixed runs of letters, chunked at `MAX_WORD_BYTES`."""
    prefixed = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), ""
    )
    normalized = pc.utf8_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\pL\pM]+", " "), " "
    )
    data, offsets = flatten_bytes(normalized)
    starts = np.flatnonzero(data == ord(" "))
    num_chunks = -(-np.diff(starts, append=len(data)) // MAX_WORD_BYTES)
    chunk_idx = np.arange(num_chunks.sum()) - np.repeat(
        lengths_to_offsets(num_chunks)[:-1], num_chunks
    )
    return split_words_at(
        data, offsets, np.repeat(starts, num_chunks) + chunk_idx * MAX_WORD_BYTES
    )


def _segment_sum(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, rows.shape[1]))
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(rows, offsets[non_empty], dtype=np.float64)
    return sums


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, offsets = _split_normalized_words(batch["text"])
        languages = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        pairs = pa.table({"language": languages, "word": words})
        groups = pairs.group_by(pairs.column_names, use_threads=False)
        totals = groups.aggregate([([], "count_all")])
        return [
            totals[name].combine_chunks() for name in ("language", "word", "count_all")
        ]

    partial_df = map_batches(
        sample_df, count_batch, "language int, word binary, uses long"
    )
    return partial_df.groupBy("language", "word").agg(F.sum("uses").alias("uses"))


def _compute_expected_counts(
    word_counts_df: DataFrame, segmenter_bc: Broadcast, probabilities: np.ndarray
) -> np.ndarray:
    probabilities_bc = word_counts_df.sparkSession.sparkContext.broadcast(probabilities)

    def run_e_step(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(probabilities_bc.value.shape)
        for batch in batches:
            for lang_idx in batch["language"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["language"], lang_idx))
                counts[:, lang_idx] += segmenter_bc.value.expected_uses(
                    lang_rows["word"],
                    lang_rows["uses"].to_numpy(),
                    probabilities_bc.value[:, lang_idx],
                )
        yield np.flatnonzero(counts), counts[counts != 0]

    partial_df = map_partitions(word_counts_df, run_e_step, "cell long, uses double")
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(probabilities.size)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts.reshape(probabilities.shape)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize each column with additive smoothing; pseudocounts total 1000 + 0.1% of its sum."""
    smoothed = counts + (1000 + counts.sum(axis=0) / 1000) / len(counts)
    return smoothed / smoothed.sum(axis=0)

"""Toxicity scoring of deobfuscated text.

There is no built-in word list. A lexicon of stems (word prefixes) that are far more frequent in
toxic texts than in clean ones is learned from the labels, in whichever languages they cover. Each
word takes the highest weight among its stems, and logistic regression maps a text's total weight
(its evidence) to a score.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.batches import map_batches
from seatledger.llm.deobfuscation import (
    Deobfuscator,
    fit_deobfuscator,
    deobfuscate_texts,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.operators.selection import filter_not_null
from seatledger.scratch import materialize, materialize_with_metrics, release

# Stem lengths include the trailing space, so a stem can also match a whole word exactly.
STEM_LENGTHS = range(3, 17)
# A stem's weight is the amount by which its toxic-to-clean log frequency ratio exceeds this.
MIN_LOG_RATIO = 2.0
MAX_EVIDENCE_PER_WORD = 2.5
# Minimum log-likelihood ratio for a stem's association with toxicity to be significant.
MIN_SIGNIFICANCE = 8.0

_L2_PENALTY = 0.05
_NEWTON_STEPS = 50


class Lexicon:
    """Maps stems to toxicity evidence weights."""

    def __init__(self, stem_weights: Mapping[str, float]) -> None:
        self.stems = pa.array(stem_weights, pa.string())
        self._evidence = np.array([*stem_weights.values(), 0])

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return [1, log evidence, log evidence * log distinct word count] per deobfuscated text.

        Length appears only in the interaction term, so it can discount chance matches in long
        texts but cannot raise a score on its own.
        """
        tokens = pc.ascii_split_whitespace(texts)
        words = tokens.flatten().dictionary_encode()
        padded = pc.binary_join_element_wise(words.dictionary, " ", "")
        weights = np.zeros(len(padded))
        for length in STEM_LENGTHS:
            indices = pc.index_in(
                pc.utf8_slice_codeunits(padded, 0, length), value_set=self.stems
            )
            weights = np.maximum(
                weights, self._evidence[indices.fill_null(-1).to_numpy()]
            )

        pairs = np.sort(
            tokens.value_parent_indices().to_numpy() << 32 | words.indices.to_numpy()
        )
        text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        log_evidence = np.log1p(np.bincount(text_ids, weights[word_ids], len(texts)))
        length = np.log1p(np.bincount(text_ids, minlength=len(texts)))
        return np.c_[np.ones(len(texts)), log_evidence, log_evidence * length]


class ToxicityModel:
    """A logistic regression classifier over lexicon features of deobfuscated text."""

    def __init__(
        self, deobfuscator: Deobfuscator, lexicon: Lexicon, coefficients: np.ndarray
    ) -> None:
        self.restorer = deobfuscator
        self.lexicon = lexicon
        self.coefficients = coefficients

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            self.lexicon.features(self.restorer.restore(texts)) @ self.coefficients
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, documents_per_class: int = 5000
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on `labels` (`doc_id`, `toxic`).

    The classifier is trained on the full text of at most `documents_per_class` documents per
    class, sampled by id hash. Near-duplicates count once. Label rows containing a null are ignored,
    and conflicting labels resolve to toxic. With no toxic examples, every score is below 0.5.
    """
    deobfuscator = fit_deobfuscator(docs)
    sample, word_counts = _build_training_sample(
        docs, labels, deobfuscator, documents_per_class
    )
    lexicon = Lexicon(dict(_select_toxic_stems(sample, **word_counts).collect()))
    examples = map_batches(
        sample,
        lambda batch: (*lexicon.features(batch["restored"]).T, batch["toxic"]),
        "one double, evidence double, words double, toxic boolean",
    )
    *features, is_toxic = (column.to_numpy() for column in examples.toArrow().columns)
    release(sample)
    coefficients = _fit_logistic(np.stack(features, axis=1), is_toxic)
    if coefficients[-1] > 0:
        # Refit without the length term: it may only discount evidence, or short insults are missed.
        coefficients = _fit_logistic(np.stack(features, axis=1) * [1, 1, 0], is_toxic)
    return ToxicityModel(deobfuscator, lexicon, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row of `docs`, without a shuffle.

    Only the text is scored, and it is never truncated. Null and empty texts get the zero-evidence
    score. Null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        docs.select(document_id(), text_bytes()),
        lambda batch: (batch["doc_id"], broadcast_model.value.score(batch["text"])),
        "doc_id long, score double",
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, per_class: int
) -> tuple[DataFrame, dict[str, int | None]]:
    toxic = F.col("toxic")
    id_hash = F.xxhash64("doc_id")
    labeled = filter_not_null(labels, "doc_id", "toxic").select(
        document_id(), toxic.cast("boolean")
    )
    labeled = labeled.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    samples = [
        labeled.filter(cond).orderBy(id_hash).limit(per_class)
        for cond in (toxic, ~toxic)
    ]
    sampled_labels = F.broadcast(materialize(samples[0].union(samples[1])))

    texts = docs.select(document_id(), "text").join(
        sampled_labels, "doc_id", "left_semi"
    )
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    deobfuscated = deobfuscate_texts(texts, deobfuscator).join(sampled_labels, "doc_id")

    # Deduplicate on the MinHash of five-word shingles, which near-duplicates usually share.
    # Otherwise every word of a heavily duplicated toxic text would look toxic.
    words = F.split("restored", " ")
    shingles = F.arrays_zip(
        *[F.slice(words, start, F.size(words)) for start in range(1, 6)]
    )
    min_hash = F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))
    deduped = deobfuscated.groupBy(toxic, min_hash).agg(
        F.max("restored").alias("restored")
    )
    size = F.size(F.array_distinct(words))
    return materialize_with_metrics(
        deduped.select(toxic, "restored"),
        words=F.sum(size),
        in_toxic=F.sum(F.when(toxic, size)),
    )


def _select_toxic_stems(
    sample: DataFrame, words: int | None, in_toxic: int | None
) -> DataFrame:
    """Return the stems significantly associated with toxicity, with their weights.

    A stem must occur in at least two distinct toxic texts.
    """
    word = F.explode(F.array_distinct(F.split("restored", " "))).alias("word")
    toxic_text_hash = F.when(F.col("toxic"), F.xxhash64("restored")).alias("toxic_text")
    padded = F.concat("word", F.lit(" "))
    stem = F.explode(
        F.array_distinct(F.array(*[padded.substr(1, n) for n in STEM_LENGTHS]))
    )
    stems = (
        sample.select(toxic_text_hash, "restored")
        .select("toxic_text", word)
        .filter(F.col("word") != "")
        .select("toxic_text", stem.alias("stem"))
        .groupBy("stem")
        .agg(
            F.count("*").alias("uses"),
            F.count("toxic_text").alias("hits"),
            (F.min("toxic_text") < F.max("toxic_text")).alias("in_several"),
        )
    )
    prior = ((in_toxic or 0) + 0.5) / ((words or 0) + 1)
    n_toxic = F.col("hits")
    n_clean = F.col("uses") - F.col("hits")
    toxic_rate = n_toxic / (F.col("uses") + 0.01)
    llr = n_toxic * F.log(toxic_rate / prior) + n_clean * F.log(
        (1 - toxic_rate) / (1 - prior)
    )
    weight = (
        F.log((n_toxic + prior) / prior)
        - F.log((n_clean + 1 - prior) / (1 - prior))
        - MIN_LOG_RATIO
    )
    significant = stems.filter(
        F.col("in_several") & (llr >= MIN_SIGNIFICANCE) & (weight > 0)
    )
    return significant.select("stem", F.least(weight, F.lit(MAX_EVIDENCE_PER_WORD)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding an empty text as a clean example."""
    features = np.vstack([features, [1, 0, 0]])
    labels = np.append(labels, False)
    coefficients = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + ridge @ coefficients
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + ridge, gradient
        )
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

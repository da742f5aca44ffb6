"""Toxicity scoring tests. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatledger.llm import queries
from seatledger.llm.deobfuscation import (
    ORDER,
    SYMBOLS,
    build_lattice,
    deobfuscate_texts,
)
from seatledger.llm.toxicity import fit_toxicity, score_toxicity
from seatledger.sources.inputs import Inputs
from tests.building import assert_rows
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, make_edge_case_rows, sample

NON_TOXIC_WORDS = "you are a such good tutor and the class will see that book is all in our school".split()
TOXIC_WORDS = ["idiot", "loser", "stupid", "worthless"]


def make_labels(rows):
    return make_documents(rows, schema="doc_id long, mark int").withColumn(
        "toxic", F.col("mark")
    )


@pytest.fixture(scope="module")
def model():
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = rng.choices(NON_TOXIC_WORDS, k=30) + rng.choices(
            TOXIC_WORDS, k=doc_id % 4 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (999, 1), (400, 0)]
    return fit_toxicity(
        make_documents([*rows, (400, None), rows[0]]),
        make_labels(labels + edge_case_labels),
    )


def test_held_out_accuracy(spark):
    # Some low-quality texts are labelled toxic although they no longer contain an insult.
    labels = sample("labels", "doc_id", "toxic", "quality", scale="sf0.1")
    true_labels = {
        doc_id: toxic for doc_id, toxic, quality in labels if quality or not toxic
    }
    rows = queries.toxicity_scores(spark, data_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.99)):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_detects_most_held_out_insults_after_obfuscation(spark):
    docs, labels = (
        Inputs(spark, data_folder("sf0.01")).table(n) for n in ("documents", "labels")
    )
    classifier = fit_toxicity(docs, labels)
    unlabelled = (
        docs.join(labels, "doc_id", "left_anti").toArrow()["text"].combine_chunks()
    )
    flagged = unlabelled.filter(classifier.score(unlabelled) >= 0.5).to_pylist()
    insult_pattern = re.compile(
        rf"\b(?:{'|'.join(map(str.strip, classifier.lexicon.stems.to_pylist()))})\w*"
    )
    assert len(flagged) > 40
    for obfuscate in (
        lambda match: match[0].translate(str.maketrans("oieast", "0134$7")),
        lambda match: " ".join(match[0]),
        lambda match: re.sub("[aeiou]", r"\g<0>" * 4, match[0]),
    ):
        scores = classifier.score(
            pa.array([insult_pattern.sub(obfuscate, text) for text in flagged])
        )
        assert np.mean(scores >= 0.5) > 0.9


@pytest.mark.parametrize(
    "disguised, meant",
    [
        ("you 1d10t!", "you idiot"),
        ("such a l0$3r.", "such a loser"),
        ("you are s t u p i d, see", "you are stupid see"),
        ("such a l o s e r", "such a loser"),
        ("w.o.r.t.h.l.e.s.s", "worthless"),
        ("STUUUUUPIIIID!!!", "stupid"),
        ("w0rth1e$$", "worthless"),
        ("(1 d ! 0 7)", "idiot"),
        ("l00000s-e-rrr", "loser"),
        ("goooood book", "good book"),
        ("All will see\nthe school, in 2026!", "all will see the school in"),
    ],
)
def test_obfuscated_text_is_restored_and_scored_like_plain_text(
    model, disguised, meant
):
    assert model.restorer.restore(pa.array([disguised])).to_pylist() == [meant]
    scores = model.score(pa.array([disguised, meant]))
    assert scores[0] == scores[1]
    assert (scores[0] >= 0.5) == any(insult in meant for insult in TOXIC_WORDS)


def test_deobfuscates_words_without_letters_but_not_plain_numbers():
    # The texts and their obfuscated spellings are synthetic.
    rng = random.Random(0)
    insults = ["ass", "tool"]
    rows = []
    for doc_id in range(400):
        words = rng.choices(NON_TOXIC_WORDS, k=4) + rng.choices(insults, k=doc_id % 2)
        rows.append((doc_id, " ".join(words)))
    classifier = fit_toxicity(
        make_documents(rows), make_labels([(doc_id, doc_id % 2) for doc_id, _ in rows])
    )
    texts = pa.array(
        ["you @$$", "you 455!", "such 7001", "such 7 0 0 1", "in 2026 !!! 1984 class"]
    )
    expected = ["you ass", "you ass", "such tool", "such tool", "in class"]
    assert classifier.restorer.restore(texts).to_pylist() == expected
    assert (classifier.score(texts) >= 0.5).tolist() == [True] * 4 + [False]


@pytest.mark.parametrize("observed", ["1d!0t", "a l-0ss", "b000k", "$ 1.1"])
def test_viterbi_matches_brute_force(model, observed):
    log_probs = model.restorer.log_probabilities.reshape((SYMBOLS,) * ORDER)

    def score_path(path):
        words = "".join(text for text, _, _ in path).split()
        score = sum(step[2] for step in path)
        for word in words:
            symbols = (
                [0] * (ORDER - 1)
                + [ord(letter) - ord("a") + 1 for letter in word]
                + [0]
            )
            score += sum(
                log_probs[tuple(symbols[i : i + ORDER])] for i in range(len(word) + 1)
            )
        return score, " ".join(words)

    best = max(map(score_path, itertools.product(*build_lattice(observed))))
    assert model.restorer.viterbi(observed) == best[1]
    assert np.allclose(np.exp(log_probs).sum(axis=-1), 1)


def test_edge_case_rows(model):
    long_toxic_text = " ".join(NON_TOXIC_WORDS * 20_000) + " 1d10t"
    scored = score_toxicity(
        make_documents(
            [*make_edge_case_rows()[:9], (8, "a" * 30_000), (10, long_toxic_text)]
        ),
        model,
    )
    assert_rows(
        scored.select("doc_id", F.round("score")),
        [(doc_id, 0) for doc_id in (1, 2, 3, None, None, 5, 5, 6, 6, 8)] + [(10, 1)],
    )
    deobfuscated = deobfuscate_texts(
        make_documents([(None, None), (1, "Ünï 語😀\x00")]), model.restorer
    )
    assert_rows(deobfuscated, [(None, ""), (1, "ünï 語")])


def test_empty_input_and_empty_training_set(model):
    assert score_toxicity(make_documents([]), model).count() == 0
    untrained_model = fit_toxicity(make_documents([]), make_labels([]))
    assert (
        score_toxicity(make_documents([(1, "1d10t")]), untrained_model).first().score
        < 0.5
    )

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatledger.llm import queries, recipes
from seatledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from seatledger.llm.segmentation import Segmenter
from tests.building import assert_rows
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text, sample

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"abcab"]
BYTES = [bytes([byte]) for byte in range(256)]
GREEK = "αβγδεζηθικ"


@pytest.fixture(scope="module")
def model():
    rows = [
        (1, generate_text(1, 900), "latin"),
        (2, generate_text(2, 900, GREEK), "greek"),
        (3, "жжж", None),
    ]
    return fit_language_model(
        make_documents([*rows, (None, None, "latin")], schema=LABELLED_SCHEMA), BYTES
    )


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ]


def test_forward_backward_matches_brute_force():
    words = [b"abcabcab", b"a", b"cabbcabc"]
    counts = np.array([2, 5, 1])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        likelihoods.append(
            sum(math.prod(probs[path]) for path in enumerate_segmentations(word))
        )
        for path in enumerate_segmentations(word):
            for piece_id in path:
                expected_counts[piece_id] += (
                    count * math.prod(probs[path]) / likelihoods[-1]
                )
    segmenter = Segmenter(PIECES)
    words = pa.array(words)
    assert np.allclose(
        segmenter.log_likelihoods(words, probs[:, None])[:, 0], np.log(likelihoods)
    )
    assert np.allclose(
        segmenter.expected_uses(words, counts, probs),
        [expected_counts[n] for n in range(8)],
    )


def test_held_out_accuracy(spark):
    true_labels = dict(sample("documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_folder("sf0.01")).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.score >= 0.5 for row in rows]) > 0.99


def test_held_out_rows_are_excluded_from_training():
    rows = [
        (n, "text", "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else "open")
        for n in range(30)
    ]
    assert recipes.train_language_model(
        make_documents(rows, schema=LABELLED_SCHEMA)
    ).languages == ["open"]


def test_edge_case_rows(model):
    rows = [
        *make_edge_case_rows()[:-1],
        (10, "12 + 34 = 46 ́"),
        (11, generate_text(9, 5, GREEK).upper()),
    ]
    result = identify_languages(make_documents(rows), model).withColumn(
        "score", F.round("score")
    )
    assert_rows(
        result,
        [(doc_id, "und", 0) for doc_id in (1, 2, 3, None, 10)]
        + [(doc_id, "latin", 1) for doc_id in (None, 5, 5, 6, 6, 7, 8)]
        + [(11, "greek", 1)],
    )


def test_filter_drops_unknown_languages_and_keeps_mixed_language_text(model):
    mixed_text = f"{generate_text(7, 50)} {generate_text(8, 50, GREEK)}"
    docs = make_documents(
        [
            (1, generate_text(5, 30)),
            (2, generate_text(6, 30, "語言文字")),
            (3, "123"),
            (4, mixed_text),
        ]
    )
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id", "score"), [(1, "extra"), (4, "extra")])


def test_breaks_language_ties_alphabetically():
    docs = make_documents(
        [(1, generate_text(1, 99), "zz"), (2, generate_text(1, 99), "aa")],
        schema=LABELLED_SCHEMA,
    )
    result = identify_languages(docs, fit_language_model(docs, BYTES, passes=1))
    assert_rows(result.select("lang_pred", F.round("score", 3)), [("aa", 0.5)] * 2)


def test_empty_input_and_empty_training_set(model):
    assert identify_languages(make_documents([]), model).count() == 0
    untrained_model = fit_language_model(
        make_documents([], schema=LABELLED_SCHEMA), BYTES
    )
    docs = make_documents([(1, "word"), (2, "...")])
    assert_rows(
        identify_languages(docs, untrained_model), [(1, "und", 0), (2, "und", 0)]
    )
    assert_rows(
        filter_by_language_score(docs, untrained_model).select("doc_id"), [(1,)]
    )

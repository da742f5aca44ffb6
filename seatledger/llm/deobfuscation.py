"""Noisy-channel decoding of obfuscated words, such as 'l0$er', 'l o s e r' and 'looooser'.

Each observed character has a few candidates: itself, a letter it resembles, or a deletion. These
form a lattice, in which the Viterbi algorithm finds the path that maximizes the summed log
probabilities of the channel and of a character language model trained on the corpus.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    map_batches,
    map_partitions,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.llm.words import WorkerCacheMixin, WordCache, split_words_at, join_words

# Letters that each digit or punctuation character can represent in leetspeak.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Log probabilities of the channel's edit operations.
SUBSTITUTED = -1.0
SIGN_KEPT = -3.0
GAP_ADDED = -1.5
DOUBLED = -4.0
STRETCHED = -0.5

# The model's symbols are the word boundary (0), a to z, and one for all other letters.
SYMBOLS, ORDER = 28, 4
_NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)
_CHAR_TO_SYMBOL = {
    letter: symbol for symbol, letter in enumerate(" " + ascii_lowercase)
}
_BYTE_TO_SYMBOL = bytes(
    _CHAR_TO_SYMBOL.get(chr(byte).lower(), 0) if byte < 0x80 else SYMBOLS - 1
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_LETTER_OR_HOMOGLYPH_PATTERN = re.compile(rf"[^\W\d_]|[{_HOMOGLYPH_CHARS}]")
_WORD_CORE_PATTERN = re.compile(rf"[\w{_HOMOGLYPH_CHARS}](?:.*[\w$@+|])?", re.DOTALL)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")
_LONG_RUN_PATTERN = re.compile(r"(.)\1{3,}")


class Deobfuscator(WorkerCacheMixin):
    """Restores obfuscated words using character n-gram counts (n = `ORDER`). Designed to be broadcast."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self.log_probabilities = (
            np.log(_interpolate(ngram_counts)).astype(np.float32).ravel()
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode each text to its most likely words, lowercased and separated by single spaces."""
        words, offsets = split_obfuscated_words(texts)
        return pc.ascii_ltrim(
            join_words(self._memo(words), offsets).cast(pa.string()), " "
        )

    def restore_words(self, words: pa.Array) -> pa.BinaryArray:
        """Decode tokens from `split_obfuscated_words`, prefixing each word with a space."""
        strings = pc.utf8_lower(words.cast(pa.string())).to_numpy(zero_copy_only=False)
        return pa.array(list(map(self._restore_word, strings)), pa.string()).cast(
            pa.binary()
        )

    def viterbi(self, observed: str) -> str:
        """Decode the best path through the lattice of `observed`, using n-gram contexts as states."""
        log_probs = memoryview(self.log_probabilities)
        states = {0: (0.0, None)}
        for candidates in build_lattice(observed):
            next_states = {}
            for context, (score, path) in states.items():
                for output, symbol, cost in candidates:
                    next_state = context
                    next_score = score + cost
                    next_path = path
                    if symbol or (output and context):
                        ngram = context * SYMBOLS + symbol
                        next_state = ngram % _NUM_CONTEXTS if symbol else 0
                        next_path = (path, output)
                        next_score += log_probs[ngram]
                    if (
                        next_state not in next_states
                        or next_states[next_state][0] < next_score
                    ):
                        next_states[next_state] = (next_score, next_path)
            states = next_states
        path, reversed_chars = states[0][1], []
        while path:
            path, output = path
            reversed_chars.append(output)
        return "".join(reversed(reversed_chars)).rstrip()

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self.restore_words)

    def _restore_word(self, word: str) -> str:
        if not _LETTER_OR_HOMOGLYPH_PATTERN.search(word):
            return ""
        core = _WORD_CORE_PATTERN.search(word)[0]
        is_unambiguous = core.isalpha() and not _REPEATED_CHAR_PATTERN.search(core)
        restored = core if is_unambiguous else self.viterbi(core)
        return " " + restored if restored else ""


def build_lattice(observed: str) -> Iterator[tuple[tuple[str, int, float], ...]]:
    """Yield the (text, symbol, cost) candidates for each character, then a final word boundary.

    A run of one character decodes to at most three repeats, so longer runs are truncated to three.
    """
    observed = _LONG_RUN_PATTERN.sub(r"\1\1\1", observed)
    for i, char in enumerate(observed):
        repeated = i > 0 and observed[i - 1] == char
        yield _get_char_candidates(
            char, repeated, repeated and char * 3 in observed[max(i - 2, 0) : i + 2]
        )
    yield ((" ", 0, 0.0),)


def split_obfuscated_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split on whitespace, except between isolated characters, which may spell out one word."""
    padded = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b" ", b"")
    data, offsets = flatten_bytes(padded)
    is_lead_byte = (data & 0xC0) != 0x80
    chars = data[is_lead_byte]
    is_space = chars <= ord(" ")
    is_word_char = (
        ((chars | 0x20) - ord("a") < 26) | (chars - ord("0") < 10) | (chars >= 0x80)
    )
    is_isolated = ~(is_space | np.roll(is_word_char, 1) | np.roll(is_word_char, -1))
    is_delimiter = np.zeros(len(data), bool)
    is_delimiter[is_lead_byte] = is_space & ~(
        np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    return split_words_at(data, offsets, np.flatnonzero(is_delimiter))


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the character n-gram model on all texts in full. Its table has a fixed size of 28 ** 4."""

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            text = b" ".join([b" " * ORDER, *batch["text"].to_pylist(), b""])
            symbols = np.frombuffer(
                text.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
            )
            ngrams = symbols.astype(np.int32)
            for shift in range(1, ORDER):
                ngrams = ngrams[:-1] * SYMBOLS + symbols[shift:]
            counts += np.bincount(ngrams, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        docs.select(text_bytes()), count_ngrams, "gram int, uses long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["uses"].to_numpy()
    return Deobfuscator(counts.reshape((SYMBOLS,) * ORDER))


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return `doc_id` and the `restored` text for each input row. Null text becomes an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    return map_batches(
        docs.select(document_id(), text_bytes()),
        lambda batch: (batch["doc_id"], broadcast_model.value.restore(batch["text"])),
        "doc_id long, restored string",
    )


@lru_cache(1 << 16)
def _get_char_candidates(
    char: str, repeated: bool, stretched: bool
) -> tuple[tuple[str, int, float], ...]:
    if unicodedata.category(char)[0] in "LM":
        candidates = {char: 0.0}
    elif char in HOMOGLYPHS:
        candidates = {" ": SIGN_KEPT} | dict.fromkeys(HOMOGLYPHS[char], SUBSTITUTED)
    else:
        candidates = {" ": 0.0, "": GAP_ADDED}
    if repeated:
        candidates[""] = STRETCHED if stretched or not char.isalpha() else DOUBLED
    text_to_symbol = _CHAR_TO_SYMBOL | {"": 0}
    return tuple(
        (text, text_to_symbol.get(text, SYMBOLS - 1), cost)
        for text, cost in candidates.items()
    )


def _interpolate(counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | preceding symbols in the word) with Witten-Bell smoothing."""
    if counts.ndim == 0:
        return np.array(1 / SYMBOLS)
    lower_order = _interpolate(counts.sum(axis=0))
    num_types = np.count_nonzero(counts, axis=-1, keepdims=True) + 1
    smoothed = (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )
    # Back off at word boundaries so that the previous word is not used as context.
    for axis in range(1, counts.ndim - 1):
        np.moveaxis(smoothed, axis, 0)[0] = np.moveaxis(lower_order, axis - 1, 0)[0]
    return smoothed

"""Marginalization over all segmentations of a word under a fixed subword vocabulary."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from seatledger.llm.batches import flatten_bytes

MAX_WORD_BYTES = 48
# Probabilities are scaled by this factor per byte so that word likelihoods don't underflow a double.
_BYTE_SCALE = 1e4

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Segmenter:
    """A trie of subword `pieces` that runs the forward-backward algorithm on batches of words.

    The pieces must include every single byte, and words must not exceed `MAX_WORD_BYTES`.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self._scale = _BYTE_SCALE ** np.minimum(
            [len(piece) for piece in pieces], MAX_WORD_BYTES
        )
        self.size = len(pieces)

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of piece `probabilities`."""
        data, offsets = flatten_bytes(words)
        weights = probabilities * self._scale[:, None]
        start_states, end_states = _boundary_states(offsets)
        forward = _propagate(
            self._lattice(data, offsets), weights, start_states, len(data) + len(words)
        )
        return np.log(forward[end_states]) - np.diff(offsets)[:, None] * np.log(
            _BYTE_SCALE
        )

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word `counts`."""
        data, offsets = flatten_bytes(words)
        weights = probabilities * self._scale
        n_states = len(data) + len(words)
        start_states, end_states = _boundary_states(offsets)
        lattice = list(self._lattice(data, offsets))
        forward = _propagate(lattice, weights, start_states, n_states)
        reversed_lattice = (
            (target, source, piece) for source, target, piece in reversed(lattice)
        )
        backward = _propagate(reversed_lattice, weights, end_states, n_states)
        norm_factors = np.repeat(
            counts / forward[end_states], end_states - start_states + 1
        )
        source, target, piece = map(np.concatenate, zip(*lattice))
        posterior = (
            forward[source] * weights[piece] * backward[target] * norm_factors[source]
        )
        return np.bincount(piece, posterior, self.size)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Edges]:
        """Yield batches of (source state, target state, piece) edges in topological order.

        Each batch has at most one edge per word.
        """
        lengths = np.diff(offsets)
        for start in range(lengths.max(initial=0)):
            word_ids = np.flatnonzero(lengths > start)
            positions = offsets[word_ids] + start
            node = np.full(len(word_ids), -1)
            width = 0
            while len(word_ids):
                node = self._steps.get_indexer(node * 256 + data[positions + width])
                width += 1
                matched = np.flatnonzero((node >= 0) & (self._piece_at[node] >= 0))
                source = positions[matched] + word_ids[matched]
                yield source, source + width, self._piece_at[node[matched]]
                active = np.flatnonzero(
                    (node >= 0) & (lengths[word_ids] > start + width)
                )
                word_ids = word_ids[active]
                positions = positions[active]
                node = node[active]


def _boundary_states(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end state. A word of n bytes has n + 1 consecutive states."""
    word_ids = np.arange(len(offsets) - 1)
    return offsets[:-1] + word_ids, offsets[1:] + word_ids


def _propagate(
    lattice: Iterable[Edges],
    weights: np.ndarray,
    initial_states: np.ndarray,
    n_states: int,
) -> np.ndarray:
    mass = np.zeros((n_states, *weights.shape[1:]))
    mass[initial_states] = 1
    for source, target, piece in lattice:
        mass[target] = mass.take(target, 0) + mass.take(source, 0) * weights.take(
            piece, 0
        )
    return mass

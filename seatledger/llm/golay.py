"""Fuzzy keys for 64-bit fingerprints from the perfect (23, 12) Golay code.

Every 23-bit segment is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a
segment and its 23 one-bit neighbours gives one or six codeword indices. Segments that differ in at
most two bits share a neighbour, and therefore an index (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The three blocks of a 32-bit half, as [start, end) bit ranges.
_BLOCKS = ((0, 11), (11, 22), (22, 32))


def nearby_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in `segments` and their codeword indices."""
    check_bits, corrections = _build_decoding_tables()
    messages = segments >> _CHECK_BITS
    masks = corrections[check_bits[messages] ^ (segments & ((1 << _CHECK_BITS) - 1))]
    rows, cols = np.nonzero(masks >= 0)
    return rows, messages[rows] ^ masks[rows, cols]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions and keys. Fingerprints within Hamming distance 3 share a key.

    Each key omits one block from each half. It combines the remaining bits of one half with a
    codeword index for the rest of the other: about 33 bits, so unrelated fingerprints rarely collide.

    By the pigeonhole principle, one half has at most one of three bit errors. If it has one,
    omitting that block makes it an exact match, and the other half has at most two. If it has none,
    omitting a block with an error leaves the other half with at most two.
    """
    halves = [fingerprints & 0xFFFFFFFF, (fingerprints >> 32) & 0xFFFFFFFF]
    positions, keys = [], []
    for start, end in _BLOCKS:
        low, high = (
            (half >> end << start) | (half & ((1 << start) - 1)) for half in halves
        )
        for exact, fuzzy in ((low, high), (high, low)):
            rows, indices = nearby_indices(fuzzy)
            positions.append(rows)
            keys.append((len(keys) << _LENGTH | exact[rows]) << _INDEX_BITS | indices)
    return np.concatenate(positions), np.concatenate(keys)


def _compute_syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables of check bits by message and message correction masks by syndrome (padded with -1)."""
    bits = [1 << position for position in range(_LENGTH)]
    patterns = (
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bits, weight)
    )
    syndrome_to_error = {_compute_syndrome(pattern): pattern for pattern in patterns}
    bit_syndromes = [(bit, _compute_syndrome(bit)) for bit in (0, *bits)]
    corrections = np.full((len(syndrome_to_error), 6), -1)
    for syndrome in syndrome_to_error:
        masks = {
            (bit ^ syndrome_to_error[syndrome ^ delta]) >> _CHECK_BITS
            for bit, delta in bit_syndromes
        }
        corrections[syndrome, : len(masks)] = sorted(masks)
    check_bits = [
        _compute_syndrome(message << _CHECK_BITS) for message in range(1 << _INDEX_BITS)
    ]
    return np.array(check_bits), corrections

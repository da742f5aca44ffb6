"""Test the edit-distance joins against a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from seatledger.operators.similarity import fuzzy_join, fuzzy_self_join
from tests.building import assert_rows, make_df

SCHEMA = "id bigint, block int, text string"
STEMS = [
    "",
    "ab",
    "abab",
    "aaaaaaaa",
    "ana vale",
    "ana moss",
    "oak \U0001f642 elementary academy",
]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def generate_misspellings(seed, count):
    """Generate rows of similar strings, from empty to long, by randomly editing shared stems."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        chars = list(rng.choice(STEMS))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        rows.append((row_id, rng.choice([1, 1, 1, 2]), "".join(chars)))
    return rows


def filter_by_edit_distance(pairs, max_edits):
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2])) for a, b in pairs if a[1] == b[1]
    ]
    return [pair for pair in distances if pair[2] <= max_edits]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "max_edits, crowd", [(2, 1000), (2, 1), (1, 2), (3, 4), (0, 1)]
)
def test_fuzzy_self_join_is_exact_regardless_of_bucket_splits(max_edits, crowd):
    rows = generate_misspellings(max_edits, 250)
    result_df = fuzzy_self_join(make_df(SCHEMA, rows), max_edits, crowd)
    assert_rows(result_df, filter_by_edit_distance(combinations(rows, 2), max_edits))


@pytest.mark.side_by_side
@pytest.mark.parametrize("crowd", [1000, 1])
def test_fuzzy_join_matches_shorter_and_longer_strings(crowd):
    left = generate_misspellings(7, 150)
    right = generate_misspellings(8, 150)
    result_df = fuzzy_join(make_df(SCHEMA, left), make_df(SCHEMA, right), 2, crowd)
    assert_rows(result_df, filter_by_edit_distance(product(left, right), 2))


def test_fuzzy_self_join_keeps_min_distance_per_id_pair_and_ignores_nulls():
    rows = [
        (1, 1, "vale"),
        (1, 1, "vales"),
        (2, 1, "valest"),
        (3, None, "vale"),
        (4, 1, None),
    ]
    assert_rows(fuzzy_self_join(make_df(SCHEMA, rows * 2), 2), [(1, 2, 1)])


def test_long_strings_are_compared_without_truncation():
    long_text = "lorem ipsum " * 2000
    rows = [
        (1, 1, long_text + "abc"),
        (2, 1, "x" + long_text + "abd"),
        (3, 1, long_text + "xyz"),
    ]
    assert_rows(fuzzy_self_join(make_df(SCHEMA, rows), 2), [(1, 2, 2)])

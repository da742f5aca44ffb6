"""Validate seat assignment against a sequential deferred acceptance reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from seatledger.operators.matching import stable_matching
from seatledger.plans.admissions.queries import seat_assignment
from seatledger.sources.inputs import Inputs
from tests.building import assert_rows, make_df
from tests.comparing import data_folder

SCHEMA = "applicant int, pool string, choice int, priority int, seats bigint"


def run_reference_deferred_acceptance(applications):
    remaining_choices = defaultdict(list)
    for application in sorted(applications, key=lambda row: row[2], reverse=True):
        remaining_choices[application[0]].append(application)
    tentative_matches = defaultdict(list)
    unmatched = list(remaining_choices)
    while unmatched:
        choices = remaining_choices[unmatched.pop()]
        if choices:
            _, pool, _, _, seats = proposal = choices.pop()
            tentative_matches[pool] = sorted(
                [*tentative_matches[pool], proposal], key=lambda row: row[3]
            )
            if len(tentative_matches[pool]) > seats:
                unmatched.append(tentative_matches[pool].pop()[0])
    return [row[:3] for rows in tentative_matches.values() for row in rows]


@pytest.mark.side_by_side
@pytest.mark.parametrize("seed", range(3))
def test_matches_reference_on_random_applications_with_skewed_pool(seed):
    rng = random.Random(seed)
    seats = {"hot": 15, "a": 9, "b": 6, "c": 1, "closed": 0, "overdrawn": -2}
    priorities = iter(rng.sample(range(1000), 1000))
    applications = [
        (applicant, pool, choice, next(priorities), seats[pool])
        for applicant in range(50)
        for choice, pool in enumerate(
            dict.fromkeys(rng.choices([*seats, "hot", "hot"], k=4))
        )
    ]
    matched_df = stable_matching(make_df(SCHEMA, applications), bucket_size=4)
    assert_rows(matched_df, run_reference_deferred_acceptance(applications))


def test_stable_matching_is_applicant_optimal():
    applications = [
        (1, "a", 1, 2, 1),
        (1, "b", 2, 1, 1),
        (2, "b", 1, 2, 1),
        (2, "a", 2, 1, 1),
    ]
    assert_rows(
        stable_matching(make_df(SCHEMA, applications)), [(1, "a", 1), (2, "b", 1)]
    )


def test_stable_matching_converges_on_long_rejection_chain():
    length = 14
    applications = [(n, f"p{n}", 1, 2, 1) for n in range(length)]
    applications += [(n - 1, f"p{n}", 2, 1, 1) for n in range(length)]
    expected = [(n - 1, f"p{n}", 2) for n in range(length)]
    assert_rows(stable_matching(make_df(SCHEMA, applications)), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_seat_assignment(spark, odd_folder, tables):
    folder = odd_folder if tables == "odd" else data_folder("sf0.01")
    inputs = Inputs(spark, folder)
    seats = Counter()
    for row in inputs.forecast.collect():
        seats[row.program_id, row.grade] += row.new_count or 0

    def sort_key(rank, row):
        return math.inf if rank is None else rank, row.application_id

    best_applications = {}
    for row in sorted(
        inputs.wide_export.collect(), key=lambda row: sort_key(row.choice_rank, row)
    ):
        pool = row.program_id, row.grade_level
        if None not in (row.student_id, *pool) and row.status != "withdrawn":
            ranks = sort_key(row.choice_rank, row), sort_key(row.lottery_number, row)
            best_applications.setdefault(
                (row.student_id, pool), (row.student_id, pool, *ranks, seats[pool])
            )

    expected = {
        student: (student, None, None, None) for student, _ in best_applications
    }
    for student, pool, (_, application_id) in run_reference_deferred_acceptance(
        best_applications.values()
    ):
        expected[student] = (student, application_id, *pool)
    assert_rows(seat_assignment(spark, folder), expected.values())

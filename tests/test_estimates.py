"""Validate sketch-based estimates and samples against exact counts."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from seatledger.plans.cohort.answers import find_frequent_destinations
from seatledger.plans.roster import estimates
from seatledger.schemas import ROSTER, SCHOOL_DIM
from tests.building import YEAR, assert_rows, make_df, collect_tuples

NETWORKS = {"AE": "Woods", "BM": "Woods", "ON": None}


@pytest.fixture(scope="module")
def enrollments():
    """Return roster rows with duplicates, nulls, an unlisted school and one far exceeding the sketch size."""
    id_ranges = {
        ("ON", "24-25"): range(0, 50_000),
        ("ON", "25-26"): range(20_000, 70_000),
        ("ON", YEAR): range(69_990, 70_020),
        ("AE", YEAR): range(0, 3_000),
        ("AE", ""): range(5_000, 5_003),
        ("BM", YEAR): range(2_000, 4_000),
        ("unlisted", YEAR): range(9),
        (None, YEAR): range(9),
        ("AE", None): range(9),
    }
    rows = [
        (n, school, 1, year)
        for (school, year), student_ids in id_ranges.items()
        for n in student_ids
    ]
    return rows + rows[::7] + [(None, "BM", 1, "25-26")]


def test_distinct_student_estimates_are_within_tolerance_at_every_level(enrollments):
    exact = defaultdict(list)
    for student, school, _, year in enrollments:
        if school in NETWORKS and None not in (student, year):
            exact[year, "school", NETWORKS[school], school].append(student)
            exact[year, "network", NETWORKS[school], None].append(student)
            exact[year, "all", None, None].append(student)
    school_rows = [
        {"program_id": program_id, "school": school, "network": network}
        for program_id, (school, network) in enumerate(
            [*NETWORKS.items(), ("AE", "second charter")]
        )
    ]
    roster_df = make_df(ROSTER, enrollments)
    school_dim_df = make_df(SCHOOL_DIM, school_rows)
    actual = collect_tuples(
        estimates.estimate_distinct_students(roster_df, school_dim_df)
    )
    assert Counter(row[:4] for row in actual) == Counter(list(exact))
    for *key, row_count, distinct_estimate in actual:
        assert row_count == len(exact[tuple(key)])
        assert distinct_estimate == pytest.approx(len(set(exact[tuple(key)])), rel=0.03)


def test_year_overlap_estimates_are_within_tolerance(enrollments):
    exact = defaultdict(set)
    for student, school, _, year in enrollments:
        if None not in (student, school, year):
            exact[school, year].add(student)
    actual = collect_tuples(
        estimates.estimate_year_overlap(make_df(ROSTER, enrollments))
    )
    expected_pairs = [
        (*a, b[1]) for a, b in combinations(sorted(exact), 2) if a[0] == b[0]
    ]
    assert sorted(row[:3] for row in actual) == expected_pairs
    for school, year_a, year_b, union_size, intersection_size in actual:
        a, b = exact[school, year_a], exact[school, year_b]
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=0.03 * len(a | b)
        )


def test_finds_frequent_destinations_in_long_tailed_data(schools):
    counts = {"homeschool": 20_000, "moving away": 600, "private": 290}
    tail_values = [f"place {i}" for i in range(60_000 - sum(counts.values()))]
    head_values = [
        text
        for name, n in counts.items()
        for text in [name, f" {name.title()} "] * (n // 2)
    ]
    destinations = (
        head_values
        + tail_values
        + [None, "", " ", "TBD", " tbd", "birch MIDDLE "] * 2_000
    )
    random.Random(8).shuffle(destinations)
    intent_df = make_df("school_attending string", [(text,) for text in destinations])
    actual = dict(
        collect_tuples(find_frequent_destinations(intent_df, schools, min_share=0.01))
    )
    assert actual == pytest.approx({"homeschool": 20_000, "moving away": 600}, abs=60)


def test_audit_sample_has_exact_size_and_is_deterministic_and_unbiased():
    strata = {
        (f"S{n}", n % 3): range(n * 100, n * 100 + 1 + n % 40) for n in range(400)
    }
    rows = [
        (student, *stratum, YEAR)
        for stratum, students in strata.items()
        for student in [*students, *list(students[: len(students) // 2]) * 3, None]
    ]
    ineligible = [(1, None, 1, YEAR), (1, "S0", None, YEAR), (1, "S0", 0, "25-26")]
    roster_df = make_df(ROSTER, rows + ineligible)
    sample = collect_tuples(
        estimates.draw_audit_sample(roster_df, YEAR, size=5, seed=1)
    )

    assert len(set(sample)) == len(sample)
    expected_sizes = {
        stratum: min(5, len(students)) for stratum, students in strata.items()
    }
    assert Counter(row[:2] for row in sample) == expected_sizes
    bias = 0
    for school, grade, student, stratum_size, weight in sample:
        students = strata[school, grade]
        assert student in students
        assert (stratum_size, weight) == (
            len(students),
            len(students) / min(5, len(students)),
        )
        median_id = statistics.median(students)
        bias += (student > median_id) - (student < median_id)
    assert abs(bias) < 0.1 * len(sample)

    assert_rows(
        estimates.draw_audit_sample(roster_df.repartition(5), YEAR, size=5, seed=1),
        sample,
    )
    assert set(
        collect_tuples(estimates.draw_audit_sample(roster_df, YEAR, size=5, seed=2))
    ) != set(sample)

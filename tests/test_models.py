"""Test the models against baselines on held-out rows and check for target leakage."""

import itertools
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatledger.models import enrollment, offers, peers, queries, returning, topics
from seatledger.models.cross_fit import cross_fitted_probability, held_out_error
from seatledger.schemas import CAPACITY, INTENT, ROSTER
from seatledger.sources.inputs import Inputs
from tests.building import EXPORT_SCHEMA, YEAR, assert_rows, make_df, collect_tuples
from tests.comparing import assert_matches_sql, data_folder


@pytest.fixture
def sample(spark):
    return Inputs(spark, data_folder("sf0.01"))


@pytest.fixture
def odd(spark, odd_folder):
    return Inputs(spark, odd_folder)


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def test_return_probability_outperforms_per_grade_baseline(spark, sample, caplog):
    caplog.set_level("INFO", "seatledger")
    pdf = queries.return_probability(spark, sample.location).toPandas()
    grade_return_rates = pdf.groupby("grade_level", dropna=False).came_back.transform(
        "mean"
    )
    assert pdf.probability.between(0, 1).all()
    error = mean_squared_error(pdf.probability, pdf.came_back)
    assert error < 0.85 * mean_squared_error(grade_return_rates, pdf.came_back)
    assert pdf.probability.mean() == pytest.approx(pdf.came_back.mean(), abs=0.01)
    assert "baseline_error" in caplog.text


def test_return_probability_scores_every_student_without_target_leakage(odd):
    scored_df = returning.return_probability(odd.roster, odd.intent, YEAR)
    sql = """
        SELECT student_number, max(grade_level) FILTER (year = '25-26') AS grade_level,
               bool_or(year = '26-27') AS came_back
        FROM roster WHERE student_number IS NOT NULL GROUP BY ALL HAVING bool_or(year = '25-26')
    """
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_matches_sql(valid_df, sql, odd.location)

    modified_df = odd.roster.where("NOT (student_number <=> 1 AND year <=> '26-27')")
    rescored_df = returning.return_probability(modified_df, odd.intent, YEAR)
    before, after = (
        df.where("student_number = 1").first() for df in (scored_df, rescored_df)
    )
    assert before.came_back and not after.came_back
    assert after.probability == pytest.approx(before.probability, abs=1e-9)


def test_offer_yield_outperforms_overall_rate_baseline(spark, sample):
    pdf = queries.offer_yield_model(spark, sample.location).toPandas()
    completion_rate = pdf.completed.mean()
    error = mean_squared_error(pdf.probability, pdf.completed)
    assert error < 0.8 * mean_squared_error(completion_rate, pdf.completed)
    assert pdf.probability.mean() == pytest.approx(completion_rate, abs=0.01)


def test_offer_yield_scores_every_offer_without_student_level_leakage(odd):
    scored_df = offers.offer_yield(odd.wide_export)
    sql = """
        SELECT application_id, program_id, r_completed_at IS NOT NULL AS completed
        FROM wide_export WHERE offered_at IS NOT NULL
    """
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_matches_sql(valid_df, sql, odd.location)

    is_test_student = (
        F.col("student_id") == odd.wide_export.agg(F.mode("student_id")).first()[0]
    )
    opposite = F.when(
        F.col("r_completed_at").isNull(), F.lit("2026-05-01").cast("timestamp_ntz")
    )
    flipped = F.when(is_test_student, opposite).otherwise(F.col("r_completed_at"))
    modified_df = odd.wide_export.withColumn("r_completed_at", flipped).drop(
        "status", "r_grade"
    )
    application_ids_df = odd.wide_export.where(is_test_student).select("application_id")
    before, after = (
        dict(
            collect_tuples(
                df.join(application_ids_df, "application_id"),
                "application_id",
                "probability",
            )
        )
        for df in (scored_df, offers.offer_yield(modified_df))
    )
    assert len(before) > 1 and after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "rows, outcome, expected", [(1, True, 0.5), (30, True, 1), (30, False, 0)]
)
def test_cross_fitting_handles_single_row_or_single_class(rows, outcome, expected):
    examples_df = make_df(
        "id int, won boolean, kind string", [(n, outcome) for n in range(rows)]
    )
    scored_df = cross_fitted_probability(examples_df, ["kind"], "won", "id")
    probabilities = [row.probability for row in scored_df.collect()]
    assert probabilities == pytest.approx([expected] * rows, abs=0.1)


def test_held_out_error_reports_model_and_baseline_error():
    scored_df = make_df(
        "won boolean, probability double", [(True, 0.75), (False, 0.25)]
    )
    assert_rows(held_out_error(scored_df, "won"), [(2, 0.0625, 0.25)])


def test_grade_enrollment_outperforms_prior_year_baseline_without_target_leakage(
    sample,
):
    predictions_df = enrollment.grade_enrollment(sample.roster, sample.school_dim, YEAR)
    error = enrollment.prediction_error(predictions_df).first()
    assert error.model_error < 0.75 * error.baseline_error

    history_only_df = enrollment.grade_enrollment(
        sample.roster.where("year < '26'"), sample.school_dim, YEAR
    )
    expected, actual = (
        {row[:2]: row[4] for row in collect_tuples(df)}
        for df in (predictions_df, history_only_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_grade_enrollment_predicts_every_eligible_grade(odd):
    predictions_df = enrollment.grade_enrollment(odd.roster, odd.school_dim, YEAR)
    sql = """
        SELECT school_name, grade_level,
               count(DISTINCT student_number) FILTER (year = '25-26') AS previous_students,
               count(DISTINCT student_number) FILTER (year = '26-27') AS actual_students
        FROM roster SEMI JOIN school_dim ON school = school_name
        WHERE grade_level BETWEEN -1 AND 12 GROUP BY ALL HAVING previous_students > 0
    """
    valid_df = predictions_df.where("predicted_students BETWEEN 0 AND 1000").drop(
        "predicted_students"
    )
    assert_matches_sql(valid_df, sql, odd.location)


def test_peer_groups_have_low_within_cluster_variance(spark, sample):
    pdf = queries.school_peer_groups(spark, sample.location).toPandas()
    features = pdf.assign(students=np.log(pdf.students))[
        ["students", "mean_grade", "new_share"]
    ]
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.peer_group).transform("mean")
    assert list(
        pdf.groupby("peer_group").mean_grade.mean().sort_values().index
    ) == list(range(5))
    assert (residuals**2).to_numpy().sum() < 0.4 * (features**2).to_numpy().sum()


def test_school_profiles_match_sql(odd):
    sql = """
        SELECT school_name, count(*) AS students, avg(grade) AS mean_grade,
               avg((NOT EXISTS (SELECT 1 FROM roster r WHERE r.year = '25-26'
                                AND r.school_name = s.school_name
                                AND r.student_number = s.student_number))::INT) AS new_share
        FROM (SELECT school_name, student_number, max(grade_level) AS grade
              FROM roster SEMI JOIN school_dim ON school = school_name
              WHERE year = '26-27' AND grade_level BETWEEN -1 AND 12 AND student_number IS NOT NULL
              GROUP BY ALL) s
        GROUP BY ALL
    """
    clustered_df = peers.peer_groups(odd.roster, odd.school_dim, YEAR, 5)
    assert_matches_sql(clustered_df.drop("peer_group"), sql, odd.location)


def test_identical_schools_share_a_peer_group(schools):
    roster_df = make_df(ROSTER, [(1, "AE", 3, YEAR), (2, "BM", 3, YEAR)])
    assert_rows(
        peers.peer_groups(roster_df, schools, YEAR, 5).select("peer_group"),
        [(0,), (0,)],
    )


def test_remark_topics_recovers_synthetic_topics_and_attrition_lift():
    # Synthetic remarks.
    rng = random.Random(9)
    terms_by_answer = {
        "No": ["moving", "lease", "rent", "county"],
        "Yes": ["music", "kind", "friends", "año"],
    }
    remarks = [
        (answer, "We and the " + ", ".join(rng.sample(terms, 3)).upper())
        for answer, terms in list(terms_by_answer.items()) * 100
    ]
    remarks += [
        ("No", "the " * 5_000 + "lease rent"),
        ("No", "42"),
        ("No", " "),
        ("No", None),
    ]
    submitted_at = datetime(2026, 1, 1)
    responses = [
        {
            "response_id": n,
            "student_returning": answer,
            "remarks": text,
            "submitted_at": submitted_at,
        }
        for n, (answer, text) in enumerate(remarks)
    ]
    no_topic, leaving_topic, returning_topic = topics.remark_topics(
        make_df(INTENT, responses * 2), 2, 0
    ).collect()
    assert (no_topic.topic, no_topic.remarks) == (None, 1)
    assert (leaving_topic.remarks, leaving_topic.leaving) == (101, 101)
    assert (returning_topic.remarks, returning_topic.leaving) == (100, 0)
    assert leaving_topic.lift == pytest.approx(202 / 102)
    assert set(leaving_topic.top_terms.split()[:4]) == set(terms_by_answer["No"])
    assert set(returning_topic.top_terms.split()[:4]) == set(terms_by_answer["Yes"])


def test_topics_are_balanced_and_independent_of_row_order(sample):
    topics_df = topics.remark_topics(sample.intent, 8, 0)
    assert_rows(
        topics.remark_topics(sample.intent.repartition(3), 8, 0), topics_df.collect()
    )
    sizes = [row.remarks for row in topics_df.collect()]
    assert max(sizes) < sum(sizes) / 3


def test_rarest_term_in_large_vocabulary_is_assigned_a_topic():
    long_text = " ".join(map("".join, itertools.product("bcdfghjklmnpqr", repeat=4)))
    responses = [
        {"response_id": n, "remarks": text}
        for n, text in enumerate([long_text, long_text, "zzz"])
    ]
    topic_rows = topics.remark_topics(make_df(INTENT, responses), 2, 0).collect()
    assert sum(row.remarks for row in topic_rows) == 3 and all(
        row.top_terms for row in topic_rows
    )


def test_grade_enrollment_handles_limited_history(schools):
    sizes = {"23-24": 10, "24-25": 20, "25-26": 30}
    roster_df = make_df(
        ROSTER, [(n, "AE", 0, year) for year in sizes for n in range(sizes[year])]
    )
    assert enrollment.grade_enrollment(roster_df, schools, YEAR).first()[
        -1
    ] == pytest.approx(40)
    single_year_df = roster_df.where("year = '25-26'")
    assert enrollment.grade_enrollment(single_year_df, schools, YEAR).first()[-1] == 30


def test_further_offers_are_the_minimum_needed_to_fill_open_seats():
    yield_by_program = {1: 0.1, 2: 0.5, 3: 0.0, 4: 0.4}
    scored_df = make_df(
        "program_id long, probability double", yield_by_program.items()
    ).selectExpr("*", "1 AS grade_level")
    pending_offers = [
        {"program_id": n, "grade_level": 1, "status": "offered"} for n in range(1, 6)
    ]
    open_seats = {1: 3, 2: 0, 3: 1, 4: 1, 5: 2}
    capacity_df = make_df(
        CAPACITY,
        [("A", 1, 0, seats, 0, 0.0, YEAR, n) for n, seats in open_seats.items()],
    )
    result_df = offers.offers_to_make(
        make_df(EXPORT_SCHEMA, pending_offers), scored_df, capacity_df
    )
    expected = [(1, 29), (2, 0), (3, None), (4, 2), (5, 7)]
    assert_rows(result_df.select("program_id", "further_offers"), expected)

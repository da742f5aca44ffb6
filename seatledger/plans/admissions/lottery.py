"""Lottery-based seat assignment. A pool is the set of seats for one program and grade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.operators.lookups import lookup
from seatledger.operators.matching import stable_matching
from seatledger.operators.ordering import with_row_number
from seatledger.operators.selection import first_per_key, filter_not_null
from seatledger.plans.admissions.families import assign_households
from seatledger.plans.schools import build_school_lookup
from seatledger.scratch import materialize

POOL_KEYS = ("program_id", "grade_level")


def with_open_seats(df: DataFrame, capacity_report: DataFrame) -> DataFrame:
    """Add each pool's `open_seats` from the capacity report, or 0 if it is full or unbudgeted."""
    available_seats = F.sum("budgeted_enrollment") - F.max("student_count")
    pools = (
        capacity_report.groupBy(*POOL_KEYS, "school_name")
        .agg(available_seats.alias("free"))
        .groupBy(*POOL_KEYS)
        .agg(F.sum("free").alias("open_seats"))
    )
    return lookup(df, pools, POOL_KEYS).withColumn(
        "open_seats", F.greatest("open_seats", F.lit(0))
    )


def compute_waitlist_offers(export: DataFrame, capacity_report: DataFrame) -> DataFrame:
    """Rank waitlisted applications per pool and flag offers up to the number of open seats."""
    waitlisted = filter_not_null(
        export.filter(F.col("status") == "waitlisted"), *POOL_KEYS
    ).select(
        "application_id",
        "student_id",
        *POOL_KEYS,
        _ascending_sort_key("lottery_number").alias("priority")
    )
    return (
        with_open_seats(
            with_row_number(waitlisted, POOL_KEYS, ["priority"]), capacity_report
        )
        .withColumn("gets_offer", F.col("place") <= F.col("open_seats"))
        .drop("priority")
    )


def seat_assignment(export: DataFrame, forecast: DataFrame) -> DataFrame:
    """Assign applicants to the forecast's new seats. Unmatched applicants get nulls.

    The result is the student-optimal stable matching: no student loses a preferred seat to one
    with a worse lottery number, and ranking choices truthfully is always optimal.
    """
    return _match_applicants(
        _filter_active_applications(export), forecast, F.lit(False)
    ).drop("sibling_priority")


def assign_seats_with_sibling_priority(
    export: DataFrame,
    forecast: DataFrame,
    profiles: DataFrame,
    enrolled: DataFrame,
    school_dim: DataFrame,
) -> DataFrame:
    """Like `seat_assignment`, but prioritize applicants with a sibling enrolled at the pool's school.

    A sibling is any other household member. Households are built from the contacts in both the
    applications and the office's `profiles`. `enrolled` has the roster rows active on lottery day.
    """
    contact_cols = ["guardian_email", "guardian_phone"]
    profile_contacts = profiles.select("student_number", *contact_cols)
    all_contacts = export.select("student_id", *contact_cols).union(profile_contacts)
    households = materialize(assign_households(all_contacts))
    student_schools = enrolled.select("student_number", "school_name").toDF(
        "student_id", "school"
    )
    # A sibling attends the school if the household's min or max id there is not the applicant's.
    members = (
        lookup(student_schools, households, ["student_id"], "inner")
        .groupBy("household_id", "school")
        .agg(F.min("student_id").alias("first"), F.max("student_id").alias("last"))
    )
    active = lookup(
        _filter_active_applications(export),
        build_school_lookup(school_dim, "program_id", "school"),
        ["program_id"],
    )
    active = lookup(
        lookup(active, households, ["student_id"]), members, ["household_id", "school"]
    )
    has_sibling = (F.col("first") != F.col("student_id")) | (
        F.col("last") != F.col("student_id")
    )
    return _match_applicants(active, forecast, has_sibling.eqNullSafe(True))


def _filter_active_applications(export: DataFrame) -> DataFrame:
    return filter_not_null(
        export.filter(~F.col("status").eqNullSafe("withdrawn")),
        "student_id",
        *POOL_KEYS
    )


def _match_applicants(
    active: DataFrame, forecast: DataFrame, has_priority: Column
) -> DataFrame:
    applications = active.select(
        F.col("student_id").alias("applicant"),
        F.struct(*POOL_KEYS).alias("pool"),
        _ascending_sort_key("choice_rank")
        .withField("sibling_priority", has_priority)
        .alias("choice"),
        F.struct(
            (~has_priority).alias("later"), _ascending_sort_key("lottery_number")
        ).alias("priority"),
    )
    best_per_pool = first_per_key(applications, ["applicant", "pool"], ["choice"])
    pool_key = F.struct("program_id", F.col("grade").alias("grade_level"))
    seats = forecast.groupBy(pool_key.alias("pool")).agg(
        F.sum("new_count").alias("seats")
    )
    matches = stable_matching(lookup(best_per_pool, seats, ["pool"], "inner")).select(
        F.col("applicant").alias("student_id"),
        "choice.application_id",
        "pool.*",
        "choice.sibling_priority",
    )
    return active.select("student_id").distinct().join(matches, "student_id", "left")


def _ascending_sort_key(sort_col: str) -> Column:
    """Build a unique sort key: `sort_col` with nulls last, then `application_id` to break ties."""
    return F.struct(F.isnull(sort_col).alias("missing"), sort_col, "application_id")

"""Point-in-time capacity, for explaining decisions made on a past date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero, seats_remaining
from seatledger.operators.lookups import lookup
from seatledger.plans.capacity.report import (
    SCHOOL_GRADE_KEYS,
    filter_by_year,
    sum_seats_by_school_grade,
)


def compute_capacity_as_of(
    roster: DataFrame, budget: DataFrame, year: str, as_of: date
) -> DataFrame:
    """Compute `student_count` per budgeted school grade from rows recorded on or before `as_of`.

    `missing_rows` counts late-arriving rows: enrollments that had started by then but were recorded
    later. A grade is `falsely_open` if they fill all the seats that appeared to remain. Rows with a
    null `recorded_at` count only toward `undated_rows`. As in the capacity report, duplicates are
    counted and exits are ignored. The budget has no history, so `seats` is the current value.
    """
    recorded_date = F.to_date("recorded_at")
    count_conditions = {
        "student_count": recorded_date <= as_of,
        "missing_rows": (recorded_date > as_of) & (F.col("entry_date") <= as_of),
        "undated_rows": recorded_date.isNull(),
    }
    counts = (
        filter_by_year(roster, year)
        .groupBy(*SCHOOL_GRADE_KEYS)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    capacity = lookup(
        sum_seats_by_school_grade(budget, year),
        counts,
        SCHOOL_GRADE_KEYS,
        null_matches=["school_name"],
    )
    remaining = seats_remaining(F.col("seats"), F.col("student_count"))
    return capacity.withColumns(
        {name: coalesce_zero(name) for name in count_conditions}
    ).withColumns(
        {
            "seats_remaining": remaining,
            "falsely_open": remaining.between(1, F.col("missing_rows")),
        }
    )

"""Enrollment over time. A roster row covers the half-open interval [`entry_date`, `exit_date`)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.functions.measures import coalesce_zero, seats_remaining, sum_or_zero
from seatledger.operators import intervals
from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null
from seatledger.operators.sizing import combine_by_key, estimate_num_partitions
from seatledger.plans.capacity.report import (
    SCHOOL_GRADE_KEYS,
    filter_by_year,
    get_seat_targets,
    fill_missing_year,
)

ENROLLMENT_KEYS = ("student_number", "school_name", "year")


def build_enrollment_stays(roster: DataFrame) -> DataFrame:
    """Return one row per continuous stay by student, school and year, with row and teacher counts.

    A teacher is counted if they have no previous class with the student or it began before the
    stay. This avoids both collecting a set of teachers per stay and rescanning the roster.
    """
    num_partitions = estimate_num_partitions(roster)
    aggregations = {"end": F.max, "roster_rows": F.sum}
    assignment_keys = [*ENROLLMENT_KEYS, "teacher_id"]
    assignment_window = Window.partitionBy(assignment_keys).orderBy("start")
    enrollments = _to_enrollment_intervals(roster).withColumn("roster_rows", F.lit(1))
    assignments = (
        combine_by_key(
            enrollments, assignment_keys, ["start"], num_partitions, **aggregations
        )
        .withColumn("previous_start", F.lag("start").over(assignment_window))
        .withColumn("teachers", F.col("teacher_id").isNotNull().cast("int"))
    )
    start_columns = ["start", "previous_start"]
    class_intervals = combine_by_key(
        assignments,
        ENROLLMENT_KEYS,
        start_columns,
        num_partitions,
        **aggregations,
        teachers=F.sum,
    )
    previous_start = F.col("previous_start")
    is_new_teacher = previous_start.isNull() | (previous_start < F.col("run_start"))
    return (
        intervals.with_run_start(class_intervals, ENROLLMENT_KEYS)
        .groupBy(
            *ENROLLMENT_KEYS, intervals.as_date(F.col("run_start")).alias("entry_date")
        )
        .agg(
            intervals.as_date(F.max("end")).alias("exit_date"),
            F.sum("roster_rows").alias("roster_rows"),
            sum_or_zero(F.when(is_new_teacher, F.col("teachers"))).alias("teachers"),
        )
    )


def find_concurrent_enrollments(roster: DataFrame) -> DataFrame:
    """Find students enrolled at two schools at once, with the first and last day of overlap."""
    student_year_keys = ["student_number", "year"]
    enrollments = _to_enrollment_intervals(roster)
    multi_school_students = (
        enrollments.groupBy(student_year_keys)
        .agg((F.min("school_name") != F.max("school_name")).alias("several"))
        .filter("several")
    )
    candidates = lookup(
        enrollments, multi_school_students, student_year_keys, "left_semi"
    )
    return (
        intervals.find_overlaps(
            candidates,
            student_year_keys,
            "school_name",
            estimate_num_partitions(roster),
        )
        .withColumnsRenamed({"owner_a": "school_a", "owner_b": "school_b"})
        .groupBy(*student_year_keys, "school_a", "school_b")
        .agg(
            intervals.as_date(F.min("start")).alias("first_day"),
            intervals.as_date(F.max("end"), shift=-1).alias("last_day"),
        )
    )


def compute_daily_enrollment(
    roster: DataFrame, budget: DataFrame, year: str, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct students and remaining seats per school for each day in a date range.

    Each stay emits +1 at its start and -1 at its end, and a running sum per school gives the daily
    count. This avoids exploding stays into one row per student per day.
    """
    if last_day < first_day:
        raise InputError(
            f"the period ends on {last_day}, before it starts on {first_day}"
        )
    range_start = F.unix_date(F.lit(first_day))
    range_end = F.unix_date(F.lit(last_day))
    valid_rows = filter_not_null(
        filter_by_year(roster, year), "student_number", "school_name", "entry_date"
    )
    stays = intervals.merge_intervals(
        _to_enrollment_intervals(valid_rows), ["student_number", "school_name"]
    )
    events = stays.select(
        "school_name",
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("day", "change"),
    )
    schools = valid_rows.select("school_name").distinct()
    num_partitions = estimate_num_partitions(
        schools, copies=(last_day - first_day).days + 1
    )
    date_spine = schools.repartition(num_partitions, "school_name").select(
        "*",
        F.explode(F.sequence(range_start, range_end)).alias("day"),
        F.lit(0).alias("change"),
    )
    daily_changes = (
        events.filter(F.col("day") <= range_end)
        .groupBy("school_name", F.greatest("day", range_start).alias("day"))
        .agg(F.sum("change").alias("change"))
        .union(date_spine)
        .repartition(num_partitions, "school_name")
        .groupBy("school_name", "day")
        .agg(F.sum("change").alias("change"))
    )
    daily_counts = daily_changes.select(
        "school_name",
        intervals.as_date(F.col("day")).alias("on_date"),
        F.sum("change")
        .over(Window.partitionBy("school_name").orderBy("day"))
        .alias("students"),
    )
    seats = (
        get_seat_targets(filter_by_year(budget, year))
        .groupBy("school_name")
        .agg(F.sum("budgeted_enrollment").alias("seats"))
    )
    remaining = seats_remaining(F.col("seats"), coalesce_zero("students"))
    return daily_counts.join(seats, "school_name", "left").withColumn(
        "seats_remaining", remaining
    )


def find_over_capacity_periods(
    roster: DataFrame, budget: DataFrame, default_year: str
) -> DataFrame:
    """Find continuous periods when distinct students exceeded seats, per school and grade.

    The count changes only when a stay starts or ends, so only those days are evaluated.
    `last_day` is null for an open-ended period.
    """
    group_keys = ["year", *SCHOOL_GRADE_KEYS]
    seats = (
        get_seat_targets(fill_missing_year(budget, default_year))
        .groupBy(group_keys)
        .agg(F.greatest(F.sum("budgeted_enrollment"), F.lit(0)).alias("seats"))
    )
    day_window = Window.partitionBy(group_keys).orderBy("start")
    num_partitions = estimate_num_partitions(roster)
    headcounts = (
        intervals.merge_intervals(
            _to_enrollment_intervals(roster),
            ["student_number", *group_keys],
            num_partitions,
        )
        .select(*group_keys, F.expr("stack(2, start, 1, end, -1) AS (start, change)"))
        .groupBy(*group_keys, "start")
        .agg(F.sum("change").alias("change"))
        .repartition(num_partitions, *group_keys)
        .withColumn("students", F.sum("change").over(day_window))
        .withColumn("end", F.lead("start", default=intervals.OPEN_END).over(day_window))
    )
    over_capacity = headcounts.join(seats, group_keys).filter(
        F.col("students") > F.col("seats")
    )
    peak_day = F.max_by("start", F.struct("students", -F.col("start")))
    return (
        intervals.with_run_start(over_capacity, group_keys)
        .groupBy(*group_keys, intervals.as_date(F.col("run_start")).alias("first_day"))
        .agg(
            intervals.as_date(F.max("end"), shift=-1).alias("last_day"),
            F.max("seats").alias("seats"),
            F.max("students").alias("peak_students"),
            intervals.as_date(peak_day).alias("peak_date"),
        )
    )


def _to_enrollment_intervals(roster: DataFrame) -> DataFrame:
    valid_rows = filter_not_null(roster, *ENROLLMENT_KEYS, "entry_date")
    return intervals.as_intervals(valid_rows, "entry_date", "exit_date")

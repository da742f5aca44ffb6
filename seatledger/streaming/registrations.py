"""Streaming queries over the feed of completed registrations, which may contain duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatledger.operators.lookups import lookup
from seatledger.operators.ordering import find_next_event
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.plans.capacity.report import filter_by_year
from seatledger.plans.cohort.students import (
    PLACEMENT_COLUMNS,
    REGISTRATION_COLUMNS,
    new_students,
    with_registered_school,
)
from seatledger.scratch import cached
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import Batch
from seatledger.streaming.feeds import append_once, deduplicate_stream, start_stream

DAYS_PER_WEEK = 7

# A roster row matches a registration only if recorded within this interval before or after it.
MATCH_WINDOW = timedelta(days=180)

REGISTRATION = ("registration_id", "student_id", "completed_at")


def append_new_students(
    registrations: DataFrame,
    school_dim: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each registration to the new-student table once, however late duplicates arrive."""
    passthrough_columns = ["registration_id", "completed_at"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        students = new_students(batch_df, school_dim, passthrough_columns)
        output_df = students.select(
            "registration_id", *PLACEMENT_COLUMNS, "completed_at"
        )
        append_once(outputs.new_students, output_df, batch)

    deduplicated = deduplicate_stream(
        registrations.select(*REGISTRATION_COLUMNS, *passthrough_columns),
        "registration_id",
    )
    return [
        start_stream(deduplicated, "new_students", outputs, process_batch, interval)
    ]


def track_registration_pace(
    registrations: DataFrame,
    school_dim: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain daily and trailing seven-day registration counts for each program.

    A registration counts toward its own date and the next six, so a late arrival updates exactly
    those seven rows. Unknown schools are grouped under a null program. Each batch writes only its
    increments, without reading the stored counts.
    """
    pace_table = outputs.registration_pace

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sums = [F.sum(name).alias(name) for name in ("day_count", "week_count")]
        pace_table.upsert(
            _expand_to_trailing_week(batch_df, school_dim)
            .groupBy(pace_table.keys)
            .agg(*sums),
            batch,
        )

    projected = registrations.select("registration_id", "school_name", "completed_at")
    deduplicated = deduplicate_stream(
        filter_not_null(projected, "completed_at"), "registration_id"
    )
    return [
        start_stream(
            deduplicated, "registration_pace", outputs, process_batch, interval
        )
    ]


def _expand_to_trailing_week(
    registrations: DataFrame, school_dim: DataFrame
) -> DataFrame:
    day = F.col("completed_at").cast("date").alias("day")
    daily_counts = with_registered_school(
        registrations.groupBy("school_name", day).count(), school_dim
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    return daily_counts.withColumn("age", day_offset).select(
        "program_id",
        F.date_add("day", "age").alias("on_date"),
        F.when(F.col("age") == 0, F.col("count")).otherwise(0).alias("day_count"),
        F.col("count").alias("week_count"),
    )


def match_to_roster(
    registrations: DataFrame,
    roster: DataFrame,
    year: str,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain one status per registration: whether and when its student was added to a roster.

    A stream-stream outer join requires watermarks, which would drop late rows. Instead, the feeds
    are unioned into one stream, and each batch rematches the registrations it can affect. A batch
    reads only the part of the history that contains its students.
    """
    history = outputs.history(f"registrations_and_entries_{year}", ["student_id"])
    status_table = outputs.registration_status(year)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_once(history, filter_not_null(batch_df, "student_id").distinct(), batch)
        with cached(history.read_for(batch_df)) as student_history:
            affected = filter_not_null(
                union_by_name(batch_df, student_history), "registration_id"
            ).select(*REGISTRATION)
            status_table.upsert(
                compute_roster_status(affected.distinct(), student_history), batch
            )

    roster_entries = filter_not_null(
        filter_by_year(roster, year), "student_number", "recorded_at"
    ).select(F.col("student_number").alias("student_id"), "recorded_at")
    events = union_by_name(registrations.select(*REGISTRATION), roster_entries)
    return [
        start_stream(
            events, f"registration_status_{year}", outputs, process_batch, interval
        )
    ]


def compute_roster_status(
    registrations: DataFrame, roster_entries: DataFrame
) -> DataFrame:
    """Match each registration to its student's earliest `recorded_at` within `MATCH_WINDOW`."""
    completed_at = F.col("completed_at")
    next_entry_at = F.col("next_event")
    window_starts = registrations.withColumn(
        "recorded_at", completed_at - F.lit(MATCH_WINDOW)
    )
    first_entries = find_next_event(
        window_starts, roster_entries, "student_id", "recorded_at"
    )
    is_match = next_entry_at <= completed_at + F.lit(MATCH_WINDOW)
    return lookup(window_starts, first_entries, ["student_id", "recorded_at"]).select(
        *REGISTRATION,
        F.when(is_match, next_entry_at).alias("rostered_at"),
        F.when(is_match, "rostered").otherwise("unmatched").alias("status"),
    )

"""Streaming queries over the roster feed. Each uses the budget snapshot from when it started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatledger.functions.times import minute_number
from seatledger.operators.lookups import lookup
from seatledger.operators.ordering import running_sum
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.plans.capacity import checks, report
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS, filter_by_year
from seatledger.schemas import FULL_GRADES, ROSTER, no_rows
from seatledger.scratch import cached
from seatledger.sources.outputs import Outputs
from seatledger.sources.stream_state import HistoryTable
from seatledger.sources.tables import Batch
from seatledger.streaming.feeds import append_once, start_stream


def maintain_capacity(
    roster: DataFrame,
    budget: DataFrame,
    year: str,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the live capacity table, and quarantine the year's rows that have no grade.

    A running count is stored per school and grade, so a batch never rereads older rows. The table
    is also published from those counts on startup, so it reflects this year and budget immediately.
    """
    report.require_capacity_columns(roster, budget)
    targets = report.get_seat_targets(filter_by_year(budget, year))
    counts_table = outputs.state(f"streamed_counts_{year}")
    quarantine = outputs.quarantine("capacity_stream")

    def read_counts() -> DataFrame:
        if counts_table.exists():
            return counts_table.read()
        return report.count_roster_rows(no_rows(outputs.spark, ROSTER), year)

    def publish_capacity() -> None:
        outputs.capacity.replace(report.build_capacity_rows(targets, read_counts()))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_once(quarantine, checks.ungraded_roster_rows(batch_df, year), batch)
        counts = union_by_name(
            read_counts(),
            batch_df.select(*SCHOOL_GRADE_KEYS, F.lit(1).alias("student_count")),
        )
        totals = counts.groupBy(*SCHOOL_GRADE_KEYS).agg(
            F.sum("student_count").alias("student_count")
        )
        counts_table.replace(totals, batch)
        publish_capacity()

    publish_capacity()
    return [
        start_stream(
            filter_by_year(roster, year),
            f"capacity_{year}",
            outputs,
            process_batch,
            interval,
        )
    ]


def alert_full_grades(
    roster: DataFrame,
    budget: DataFrame,
    year: str,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain one alert for each school grade whose roster count has reached its budgeted seats.

    Row counts are stored per `recorded_at`, because a late row can change when a grade filled. That
    history is read only for grades that have just filled or get a row earlier than their fill time.
    """
    seats = report.sum_seats_by_school_grade(budget, year).filter(F.col("seats") > 0)
    history_table = outputs.history(f"alert_arrivals_{year}", SCHOOL_GRADE_KEYS)
    state_table = outputs.state(f"alert_progress_{year}")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_once(
            history_table,
            batch_df.groupBy(*SCHOOL_GRADE_KEYS, "recorded_at").count(),
            batch,
        )
        previous_state = (
            state_table.read()
            if state_table.exists()
            else no_rows(outputs.spark, FULL_GRADES)
        )
        with cached(_update_fill_state(previous_state, batch_df, seats)) as fill_state:
            state_table.replace(_with_fill_times(fill_state, history_table), batch)
        outputs.full_grade_alerts(year).replace(
            filter_not_null(state_table.read(), "filled_at")
        )

    roster_entries = filter_not_null(
        filter_by_year(roster, year).select(*SCHOOL_GRADE_KEYS, "recorded_at"),
        *SCHOOL_GRADE_KEYS,
        "recorded_at",
    )
    return [
        start_stream(
            roster_entries,
            f"full_grade_alerts_{year}",
            outputs,
            process_batch,
            interval,
        )
    ]


def _update_fill_state(
    previous_state: DataFrame, batch_df: DataFrame, seats: DataFrame
) -> DataFrame:
    """Update the counts, and reset any `filled_at` invalidated by late rows or a budget change."""
    fill_state = (
        union_by_name(previous_state, batch_df.withColumn("student_count", F.lit(1)))
        .groupBy(*SCHOOL_GRADE_KEYS)
        .agg(
            F.sum("student_count").alias("student_count"),
            F.min("recorded_at").alias("earliest_new"),
            F.max("seats").alias("seats_before"),
            F.max("filled_at").alias("filled_at"),
        )
    )
    filled_at = F.col("filled_at")
    is_stale = (F.col("earliest_new") < filled_at) | ~F.equal_null(
        "seats", "seats_before"
    )
    return (
        fill_state.join(seats, list(SCHOOL_GRADE_KEYS), "left")
        .withColumn("filled_at", F.when(is_stale, None).otherwise(filled_at))
        .select(FULL_GRADES.names)
    )


def _with_fill_times(fill_state: DataFrame, history_table: HistoryTable) -> DataFrame:
    """Compute `filled_at` where it is missing for school grades at capacity."""
    recorded_at = F.col("recorded_at")
    needs_fill_time = F.col("filled_at").isNull() & (
        F.col("student_count") >= F.col("seats")
    )
    pending = fill_state.filter(needs_fill_time)
    if pending.isEmpty():
        return fill_state
    history = lookup(
        history_table.read_for(pending), pending, SCHOOL_GRADE_KEYS, "inner"
    )
    fill_times = (
        running_sum(
            history,
            SCHOOL_GRADE_KEYS,
            [recorded_at],
            minute_number(recorded_at),
            so_far=F.col("count"),
        )
        .filter(F.col("so_far") >= F.col("seats"))
        .groupBy(*SCHOOL_GRADE_KEYS, "seats", "student_count")
        .agg(F.min(recorded_at).alias("filled_at"))
    )
    return fill_state.filter(~needs_fill_time).unionByName(fill_times)

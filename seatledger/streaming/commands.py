"""CLI commands for the streaming jobs. Each blocks until its queries finish or are stopped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatledger.schemas import INTENT, REGISTRATIONS, ROSTER, SHEET_FILES
from seatledger.sources.inputs import Inputs
from seatledger.sources.outputs import Outputs
from seatledger.streaming import budget, intent, registrations, roster
from seatledger.streaming.feeds import await_all, read_feed


@dataclass(frozen=True)
class Feeds:
    """A landing folder with one subfolder of Parquet files per table, plus trigger settings."""

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the feed for `table` as a streaming DataFrame."""
        return read_feed(
            self.spark, f"{self.folder}/{table}", schema, self.files_per_batch
        )


def capacity(feeds: Feeds, outputs: Outputs, year: str) -> None:
    """Update the live capacity table as roster rows arrive."""
    stream = feeds.read("roster", ROSTER)
    budget_df = outputs.budget.read_year(year)
    await_all(
        roster.maintain_capacity(stream, budget_df, year, outputs, feeds.interval)
    )


def full_grade_alerts(feeds: Feeds, outputs: Outputs, year: str) -> None:
    """Maintain an alert for each school grade at capacity, with the time it filled."""
    stream = feeds.read("roster", ROSTER)
    budget_df = outputs.budget.read_year(year)
    await_all(
        roster.alert_full_grades(stream, budget_df, year, outputs, feeds.interval)
    )


def latest_intent(feeds: Feeds, outputs: Outputs) -> None:
    """Upsert each student's latest intent-to-return response."""
    await_all(
        intent.maintain_latest_intent(
            feeds.read("intent", INTENT), outputs, feeds.interval
        )
    )


def new_students(feeds: Feeds, data: Inputs, outputs: Outputs) -> None:
    """Append each completed registration to the new-student table exactly once."""
    stream = feeds.read("registrations", REGISTRATIONS)
    await_all(
        registrations.append_new_students(
            stream, data.school_dim, outputs, feeds.interval
        )
    )


def registration_pace(feeds: Feeds, data: Inputs, outputs: Outputs) -> None:
    """Maintain daily and trailing seven-day registration counts for each school."""
    stream = feeds.read("registrations", REGISTRATIONS)
    await_all(
        registrations.track_registration_pace(
            stream, data.school_dim, outputs, feeds.interval
        )
    )


def registration_to_roster(feeds: Feeds, outputs: Outputs, year: str) -> None:
    """Track which registered students have been added to a roster, and when."""
    streams = feeds.read("registrations", REGISTRATIONS), feeds.read("roster", ROSTER)
    await_all(registrations.match_to_roster(*streams, year, outputs, feeds.interval))


def budget_upsert(feeds: Feeds, data: Inputs, outputs: Outputs, year: str) -> None:
    """Replace a school's budget for the year whenever a newer export of its tab arrives."""
    files = feeds.read("sheet_files", SHEET_FILES)
    await_all(
        budget.maintain_budget(files, data.school_dim, year, outputs, feeds.interval)
    )

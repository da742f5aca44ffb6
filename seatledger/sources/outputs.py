"""Output tables maintained by batch and streaming jobs."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from seatledger.schemas import BUDGET, CAPACITY, FULL_GRADES
from seatledger.sources.csv_files import CsvExport
from seatledger.sources.stream_state import HistoryTable, KeyedTable
from seatledger.sources.tables import (
    RETAINED_VERSIONS,
    StoredTable,
    YearPartitionedTable,
)

Table = TypeVar("Table", bound=StoredTable | KeyedTable)


class Outputs:
    """The output tables of one deployment, each in a subfolder of `folder`.

    Stream checkpoints are stored there too, because they track what has been written to the
    tables. Copy, restore or retire the folder as a unit. Of the table versions written by a single
    run, the latest `kept_versions` are retained on disk.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kept_versions: int = RETAINED_VERSIONS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.kept_versions = kept_versions

    @property
    def budget(self) -> YearPartitionedTable:
        """Seat targets for all years."""
        return self._table(YearPartitionedTable, "budget", BUDGET)

    @property
    def capacity(self) -> StoredTable:
        """The live capacity report, for the active year only."""
        return self._table(StoredTable, "capacity", CAPACITY)

    @property
    def capacity_csv(self) -> CsvExport:
        """The audit copy of the live capacity report."""
        return CsvExport(self.spark, f"{self.folder}/capacity_csv", CAPACITY)

    @property
    def demographics(self) -> StoredTable:
        """The live capacity report with student demographics for each grade."""
        return self._table(StoredTable, "demographics")

    @property
    def frozen_capacity(self) -> YearPartitionedTable:
        """Snapshots of the live capacity report, taken when each past year was closed."""
        return self._table(YearPartitionedTable, "frozen_capacity", CAPACITY)

    @property
    def capacity_history(self) -> YearPartitionedTable:
        """Capacity for every budget year, recomputed from the current roster."""
        return self._table(YearPartitionedTable, "capacity_history", CAPACITY)

    @property
    def clean_roster(self) -> StoredTable:
        """Valid, deduplicated roster rows with normalized spellings."""
        return self._table(StoredTable, "clean_roster")

    @property
    def children(self) -> StoredTable:
        """One master record per applicant, merged across all of their student ids."""
        return self._table(StoredTable, "children")

    @property
    def master_ids(self) -> StoredTable:
        """The mapping from applicant student ids to master ids."""
        return self._table(StoredTable, "master_ids")

    @property
    def latest_intent(self) -> KeyedTable:
        """Each student's latest intent-to-return response."""
        return self._table(KeyedTable, "latest_intent", ["student_id"])

    @property
    def new_students(self) -> StoredTable:
        """One cohort row per completed registration."""
        return self._table(StoredTable, "new_students")

    @property
    def registration_pace(self) -> KeyedTable:
        """Daily and trailing-week registration counts per program."""
        return self._table(
            KeyedTable, "registration_pace", ["program_id", "on_date"], summed=True
        )

    def full_grade_alerts(self, year: str) -> StoredTable:
        """Return the table of school grades whose enrollment for `year` has reached capacity."""
        return self._table(StoredTable, f"full_grade_alerts_{year}", FULL_GRADES)

    def registration_status(self, year: str) -> KeyedTable:
        """Return the table tracking if and when each registration reached the roster for `year`."""
        return self._table(
            KeyedTable, f"registration_status_{year}", ["registration_id"]
        )

    def quarantine(self, job_name: str) -> StoredTable:
        """Return the table of input rows rejected by `job_name`."""
        return self._table(StoredTable, f"quarantine/{job_name}")

    def report(self, name: str) -> StoredTable:
        """Return the table with the latest run's full report. The log shows only a preview."""
        return self._table(StoredTable, f"reports/{name}")

    def state(self, name: str) -> StoredTable:
        """Return the table that persists an incremental job's state between batches."""
        return self._table(StoredTable, f"state/{name}")

    def history(self, name: str, keys: Sequence[str]) -> HistoryTable:
        """Return a feed's history table, which a stream looks up by `keys`."""
        return self._table(HistoryTable, f"history/{name}", keys)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for `stream_name`."""
        return f"{self.folder}/checkpoints/{stream_name}"

    def _table(
        self, table_class: type[Table], name: str, *args: object, **options: bool
    ) -> Table:
        path = f"{self.folder}/{name}"
        return table_class(
            self.spark, path, *args, **options, kept_versions=self.kept_versions
        )

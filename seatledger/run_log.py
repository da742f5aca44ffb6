"""Job logging. Reports are stored in full, and the log shows their path and a preview."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.scratch import get_shared_folder
from seatledger.sources.tables import StoredTable

log = logging.getLogger("seatledger")

MAX_PREVIEW_ROWS = 20


def log_totals(totals: DataFrame | Row, title: str) -> Row:
    """Log the single row of an aggregate, and return it."""
    row = totals if isinstance(totals, Row) else totals.first()
    log.info("%s: %s", title, _format_row(row))
    return row


def log_rows(df: DataFrame, title: str, table: StoredTable | None = None) -> None:
    """Write `df` to `table` (default: a new one in the shared folder); log a preview and path."""
    table = table or _new_report_table(df)
    table.replace(df)
    log.info("%s:%s", title, _format_preview(table))


def report_problems(
    problems: DataFrame,
    description: str,
    strict: bool = False,
    table: StoredTable | None = None,
    show: Sequence[str] = (),
) -> int:
    """Store `problems` as `log_rows` does, log a warning if there are any, and return the count.

    With `strict`, any problem raises `InputError` instead and `table` is left unchanged. `show`
    limits the columns in the message, to keep student PII out of logs.
    """
    should_raise = strict and not problems.isEmpty()
    if should_raise or table is None:
        table = _new_report_table(problems)
    observation = Observation()
    table.replace(problems.observe(observation, F.count("*").alias("rows")))
    if count := observation.get["rows"]:
        message = f"{count} {description}:{_format_preview(table, show)}"
        if should_raise:
            raise InputError(message)
        log.warning("%s", message)
    return count


def _new_report_table(df: DataFrame) -> StoredTable:
    spark = df.sparkSession
    return StoredTable(
        spark, f"{get_shared_folder(spark)}/seatledger-reports/{uuid.uuid4().hex}"
    )


def _format_row(row: Row) -> str:
    return ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())


def _format_preview(table: StoredTable, show: Sequence[str] = ()) -> str:
    rows = table.read().select(*show or "*").take(MAX_PREVIEW_ROWS)
    lines = [
        *dict.fromkeys(map(_format_row, rows)),
        f"whole report: {table.current_folders()[0]}",
    ]
    return "".join(f"\n  {line}" for line in lines)

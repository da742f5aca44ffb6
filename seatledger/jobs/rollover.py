"""Rollover job that closes one school year and opens the next."""

from pyspark.sql import DataFrame, Row

from seatledger.errors import InputError
from seatledger.jobs.budget import load_exports
from seatledger.jobs.capacity import publish_capacity
from seatledger.plans.capacity.report import filter_by_year
from seatledger.school_calendar import previous_year
from seatledger.sources.outputs import Outputs


def roll_over_year(
    roster: DataFrame,
    files: DataFrame,
    school_dim: DataFrame,
    old_year: str,
    new_year: str,
    outputs: Outputs,
    strict: bool = False,
) -> Row:
    """Load the new year's budget from `files`, then snapshot and republish the live capacity table.

    In `strict` mode, a listed tab with no usable export fails the job before anything is written.
    The live table is snapshotted only while it still contains `old_year` and is overwritten last,
    so a rerun after an interruption at any point produces the same tables. Returns the new control
    totals.
    """
    if old_year == new_year:
        raise InputError(f"cannot roll over from {old_year} to itself")
    old_capacity = filter_by_year(outputs.capacity.read(), old_year)
    load_exports(files, school_dim, new_year, previous_year(old_year), outputs, strict)
    if not old_capacity.isEmpty() or not outputs.frozen_capacity.exists():
        outputs.frozen_capacity.replace_year(old_year, old_capacity)
    return publish_capacity(
        roster, outputs.budget.read_year(new_year), new_year, outputs
    )

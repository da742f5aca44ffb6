"""Streaming ingestion of CSV exports of next year's budget workbook."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatledger.operators.lookups import lookup
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.plans.budget import exports
from seatledger.schemas import STRING
from seatledger.scratch import cached
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import Batch, YearPartitionedTable
from seatledger.streaming.feeds import append_once, start_stream


def maintain_budget(
    files: DataFrame,
    school_dim: DataFrame,
    year: str,
    outputs: Outputs,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Replace a school's rows for `year` whenever a newer valid export of its tab arrives.

    Invalid exports are quarantined and replace nothing. Each school's active export is recorded
    only after the budget is written, so a batch interrupted between the two is reapplied in full.
    """
    active_exports = outputs.state(f"exports_in_force_{year}")
    quarantine = outputs.quarantine("budget_stream")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(exports.parse_exports(batch_df, school_dim)) as parsed:
            append_once(quarantine, exports.unusable_exports(parsed), batch)
            candidates = (
                union_by_name(parsed, active_exports.read())
                if active_exports.exists()
                else parsed
            )
            with cached(exports.get_latest_exports(candidates)) as latest_exports:
                # Active exports are stored without `rows`, so only new exports pass this filter.
                new_exports = filter_not_null(latest_exports, "rows")
                if not new_exports.isEmpty():
                    replace_programs(
                        outputs.budget, year, exports.budget_rows(new_exports, year)
                    )
                    active_exports.replace(latest_exports.drop("rows"))

    return [start_stream(files, f"budget_{year}", outputs, process_batch, interval)]


def replace_programs(table: YearPartitionedTable, year: str, df: DataFrame) -> None:
    """Within `year`, overwrite only the rows of the programs present in `df`."""
    if table.exists():
        table.add_column_if_missing("year", STRING)
        programs = df.select("program_id").distinct()
        df = union_by_name(
            df, lookup(table.read_year(year), programs, ["program_id"], "left_anti")
        )
    table.replace_year(year, df.hint("rebalance"))

"""Views with stable names in the Spark catalog, for SQL-only consumers."""

from seatledger.schemas import STRING, no_rows
from seatledger.sources.outputs import Outputs


def register_serving_views(
    outputs: Outputs, budget_view: str, live_view: str, frozen_view: str
) -> None:
    """Register views for the budget, live capacity and frozen capacity tables.

    The view name is persisted with each table, so later jobs and streams refresh the view from any
    process. A capacity table that does not exist yet is created empty.
    """
    outputs.budget.add_column_if_missing("year", STRING)
    tables = {
        budget_view: outputs.budget,
        live_view: outputs.capacity,
        frozen_view: outputs.frozen_capacity,
    }
    for view_name, table in tables.items():
        if not table.exists():
            table.replace(no_rows(outputs.spark, table.schema))
        table.serve_as(view_name)

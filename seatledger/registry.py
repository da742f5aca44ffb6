"""Registry of the report and step functions that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from seatledger.models import queries as models
from seatledger.plans.admissions import queries as admissions
from seatledger.plans.budget import queries as budget
from seatledger.plans.budget import steps as budget_steps
from seatledger.plans.capacity import queries as capacity
from seatledger.plans.capacity import steps as capacity_steps
from seatledger.plans.cohort import queries as cohort
from seatledger.plans.cohort import steps as cohort_steps
from seatledger.plans.quality import queries as quality
from seatledger.plans.roster import queries as roster


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules` by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS: dict[str, Callable[..., DataFrame]] = collect_public_functions(
    capacity, budget, cohort, roster, admissions, quality, models
)
STEPS: dict[str, Callable[..., DataFrame]] = collect_public_functions(
    capacity_steps, budget_steps, cohort_steps
)

"""Spark pipelines for school network seat budgets, rosters and admissions."""

__version__ = "0.1.0"

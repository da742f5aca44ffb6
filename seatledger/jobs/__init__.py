"""Batch jobs that update the output tables. All are safe to rerun after an interruption."""

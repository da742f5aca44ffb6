"""Predictive models for planning, trained with Spark ML."""

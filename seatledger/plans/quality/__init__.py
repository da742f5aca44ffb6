"""Data quality checks for the labels used as join keys to the school dimension."""

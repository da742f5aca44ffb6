"""Extract seat budgets from the manually maintained workbook and validate the stored data."""

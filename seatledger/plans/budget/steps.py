"""Intermediate budget extraction results, for debugging how a workbook row was parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.cells import clean_cell, to_number
from seatledger.functions.grades import sheet_grade
from seatledger.operators.lookups import lookup_strict
from seatledger.plans.budget import workbook
from seatledger.plans.schools import build_school_lookup
from seatledger.schemas import SHEET_CELLS
from seatledger.sources.inputs import Inputs

POSITION_COLUMNS = ("tab", "row_idx")


def cleaned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook row with its cells trimmed."""
    cells = [clean_cell(F.col(name)).alias(name) for name in SHEET_CELLS.names]
    return Inputs(spark, data_dir).sheet_rows.select(*POSITION_COLUMNS, *cells)


def header_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the workbook rows that look like a header."""
    sheet_rows = Inputs(spark, data_dir).sheet_rows
    return sheet_rows.select(*POSITION_COLUMNS, workbook.is_header().alias("is_header"))


def first_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index of each tab's first header."""
    return workbook.find_header_rows(Inputs(spark, data_dir).sheet_rows)


def tab_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade and seat cells of the rows below each header."""
    sheet_rows = Inputs(spark, data_dir).sheet_rows
    data_rows = workbook.get_rows_below_header(
        sheet_rows, workbook.find_header_rows(sheet_rows)
    )
    return data_rows.select(
        *POSITION_COLUMNS,
        F.col("c0").alias("grade_cell"),
        F.col("c1").alias("seats_cell")
    )


def parsed_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first cell and the grade parsed from it."""
    sheet_rows = Inputs(spark, data_dir).sheet_rows
    return sheet_rows.select(
        *POSITION_COLUMNS, "c0", sheet_grade(F.col("c0")).alias("grade")
    )


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's second cell and the number parsed from it."""
    sheet_rows = Inputs(spark, data_dir).sheet_rows
    return sheet_rows.select(
        *POSITION_COLUMNS, "c1", to_number(F.col("c1")).alias("number")
    )


def classified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row below a header as a grade, a school total, blank or invalid."""
    sheet_rows = Inputs(spark, data_dir).sheet_rows
    classified = workbook.classify_rows(
        workbook.get_rows_below_header(
            sheet_rows, workbook.find_header_rows(sheet_rows)
        )
    )
    return classified.select(*POSITION_COLUMNS, "kind", "grade", "budgeted_enrollment")


def attributed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted row's workbook position and its school's full name."""
    inputs = Inputs(spark, data_dir)
    headers = workbook.find_listed_headers(inputs.sheet_rows, inputs.school_dim)
    usable_rows = workbook.extract_usable_rows(inputs.sheet_rows, headers).select(
        *POSITION_COLUMNS, "program_id"
    )
    school_names = build_school_lookup(
        inputs.school_dim, "program_id", "school", "full_name"
    )
    return lookup_strict(usable_rows, school_names, "program_id")


def budget_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored budget sorted by program and grade, with totals before grade rows."""
    return workbook.sort_by_program_and_grade(Inputs(spark, data_dir).budget)

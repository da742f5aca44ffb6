"""The input tables of one deployment."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from seatledger.errors import InputError

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder, or the table or view named by 'catalog:NAME'."""
    try:
        if location.startswith(CATALOG_PREFIX):
            return spark.table(location.removeprefix(CATALOG_PREFIX))
        return spark.read.parquet(location)
    except AnalysisException as error:
        raise InputError(f"cannot read {location} ({error.getCondition()})") from error


def _lazy_table_property(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs.table(name))


class Inputs:
    """The tables in a folder of `NAME.parquet` datasets, or in the database 'catalog:NAME'.

    Tables are loaded lazily, so only the ones that a job reads need to exist.
    """

    budget = _lazy_table_property("budget")
    budget_legacy = _lazy_table_property("budget_legacy")
    forecast = _lazy_table_property("forecast")
    intent = _lazy_table_property("intent")
    registrations = _lazy_table_property("registrations")
    roster = _lazy_table_property("roster")
    school_dim = _lazy_table_property("school_dim")
    sheet_files = _lazy_table_property("sheet_files")
    sheet_rows = _lazy_table_property("sheet_rows")
    student_profiles = _lazy_table_property("student_profiles")
    wide_export = _lazy_table_property("wide_export")

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read the input table `name`."""
        if self.location.startswith(CATALOG_PREFIX):
            return read_table(self.spark, f"{self.location}.{name}")
        return read_table(self.spark, f"{self.location}/{name}.parquet")

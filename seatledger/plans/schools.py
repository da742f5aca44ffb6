"""Lookups against the school dimension table."""

from pyspark.sql import DataFrame

from seatledger.operators.lookups import lookup
from seatledger.operators.selection import first_per_key, filter_not_null
from seatledger.schemas import require_columns


def build_school_lookup(
    school_dim: DataFrame, key_column: str, *columns: str, named: str = ""
) -> DataFrame:
    """Return one row per non-null `key_column` value, with `columns`. `named` aliases the join key.

    Two charters may share a key. Deduplicating to the smallest `program_id` ensures that a lookup
    never fans out.
    """
    required_columns = list(dict.fromkeys([key_column, "program_id", *columns]))
    require_columns(school_dim, "school_dim", required_columns)
    schools = filter_not_null(school_dim.select(required_columns), key_column)
    if key_column != "program_id":
        schools = first_per_key(schools, [key_column], ["program_id"])
    return schools.select(key_column, *columns).withColumnRenamed(
        key_column, named or key_column
    )


def filter_listed_schools(df: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Keep rows whose `school_name` exactly matches a school acronym in `school_dim`."""
    acronyms = build_school_lookup(school_dim, "school", named="school_name")
    return lookup(df, acronyms, ["school_name"], "left_semi")

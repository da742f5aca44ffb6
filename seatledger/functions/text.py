"""String expressions for formatting and normalizing names and contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(first: Column, last: Column) -> Column:
    """Format a name as 'last, first', returning null if either part is null."""
    return F.concat(last, F.lit(", "), first)


def normalize_text(text: Column) -> Column:
    """Lowercase text and trim spaces for comparison. Accents are preserved."""
    return F.lower(F.trim(text))


def digits(text: Column) -> Column:
    """Keep only ASCII digits so that phone numbers match regardless of formatting."""
    return F.regexp_replace(text, "[^0-9]+", "")


def words(text: Column) -> Column:
    """Tokenize text in any alphabet into an array of lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{2,}"), 0)

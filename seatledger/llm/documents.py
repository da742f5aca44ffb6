"""Shared helpers for reading document columns and selecting rows by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["id_hash", "text_hash"]


def document_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as valid UTF-8 bytes. Null becomes empty and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which distinguish documents even with null or duplicate ids."""
    return [
        F.xxhash64(document_id()).alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `ROW_KEY` in `keys`."""
    keyed = docs.select(*row_key(), F.struct("*").alias("row")).dropDuplicates(ROW_KEY)
    return keyed.join(keys.select(*ROW_KEY), ROW_KEY, "left_semi").select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `num_folds` is `fold`. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

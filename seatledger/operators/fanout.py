"""Fan-out transformations, whose output may be far larger than their input.

Adaptive query execution sizes tasks by input bytes, so it cannot anticipate a few rows exploding
into millions. These operators split such work into bounded chunks and repartition explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.lookups import lookup

COPIES_PER_CHUNK = 10_000
ROWS_PER_SALT = 100


def repeat_rows(
    df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by the positive count in `count_col`, then drop that column.

    Only rows with more than `piece` copies are chunked and shuffled. The rest are exploded within
    their existing partitions.
    """
    is_large = F.col(count_col) > piece
    remaining = F.explode(F.sequence(count_col, F.lit(1), F.lit(-piece)))
    chunks = (
        df.filter(is_large)
        .withColumn(count_col, remaining)
        .repartition(_get_shuffle_partitions(df))
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(piece))))
    return (
        df.filter(~is_large)
        .union(chunks)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], piece: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join two DataFrames, salting join keys that may be skewed on both sides.

    For each skewed key, right rows are hashed into salt buckets and left rows are replicated to
    every bucket.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(
            F.least(
                F.ceil(F.count("*") / piece), F.lit(_get_shuffle_partitions(left))
            ).alias("_pieces")
        )
        .filter(F.col("_pieces") > 1)
    )
    num_salts = F.coalesce("_pieces", F.lit(1))
    left_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    right_salt = F.pmod(F.xxhash64(*right.columns), num_salts)
    salted_left, salted_right = (
        lookup(side, skewed_keys, keys)
        .select(*side.columns, salt.alias("_salt"))
        .repartition(_get_shuffle_partitions(left), *keys, "_salt")
        for side, salt in ((left, left_salt), (right, right_salt))
    )
    return salted_left.join(salted_right, [*keys, "_salt"]).drop("_salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

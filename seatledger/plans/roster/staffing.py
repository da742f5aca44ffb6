"""Student load metrics per teacher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null
from seatledger.operators.sizing import combine_by_key, estimate_num_partitions


def compute_teacher_load(roster: DataFrame) -> DataFrame:
    """Count each teacher's students per year and school.

    `weighted_students` splits a shared student evenly between their teachers, so that a school's
    teacher loads sum to its headcount.
    """
    student_keys = ["student_number", "school_name", "year"]
    valid_rows = filter_not_null(roster, *student_keys, "teacher_id")
    assignments = combine_by_key(
        valid_rows, student_keys, ["teacher_id"], estimate_num_partitions(roster)
    )
    shared_students = (
        assignments.groupBy(student_keys)
        .agg(F.count("*").alias("teachers"))
        .filter("teachers > 1")
    )
    return (
        lookup(assignments, shared_students, student_keys)
        .groupBy("year", "school_name", "teacher_id")
        .agg(
            F.count("*").alias("students"),
            F.count("teachers").alias("shared_students"),
            F.sum(1 / F.coalesce("teachers", F.lit(1))).alias("weighted_students"),
        )
    )

"""Sketch-based estimates and samples of the roster, for when exact counts are not required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null, top_n_per_key
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS, filter_by_year
from seatledger.plans.schools import build_school_lookup

# Sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_distinct_students(roster: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Estimate distinct students per year for each known school, each network and overall.

    The roster is aggregated to one HyperLogLog sketch per school and year, and the rollup levels
    merge those sketches, which avoids shuffling student numbers.
    """
    sketch = F.hll_sketch_agg("student_number", SKETCH_BITS)
    school_sketches = (
        filter_not_null(roster, "student_number", "year", "school_name")
        .groupBy("year", "school_name")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    )
    network_lookup = build_school_lookup(
        school_dim, "school", "network", named="school_name"
    )
    group_keys = ["year", "network", "school_name"]
    scope = (
        F.when(F.grouping("network") == 1, "all")
        .when(F.grouping("school_name") == 1, "network")
        .otherwise("school")
    )
    return (
        lookup(school_sketches, network_lookup, ["school_name"], "inner")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            scope.alias("scope"),
            F.sum("rows").alias("roster_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
        )
        .select("year", "scope", "network", "school_name", "roster_rows", "students")
    )


def estimate_year_overlap(roster: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of a school's students for each pair of years.

    The self-join runs after aggregating to one theta sketch per school and year, so each output
    row needs only one pair of sketches.
    """
    sketches = (
        filter_not_null(roster, "student_number", "school_name", "year")
        .groupBy("school_name", "year")
        .agg(F.theta_sketch_agg("student_number", SKETCH_BITS))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        sketches.toDF("school_name", "year_a", "sketch_a")
        .join(sketches.toDF("school_name", "year_b", "sketch_b"), "school_name")
        .filter(F.col("year_a") < F.col("year_b"))
        .select(
            "school_name",
            "year_a",
            "year_b",
            union_size.alias("either_students"),
            F.least(intersection_size, union_size).alias("both_students"),
        )
    )


def draw_audit_sample(roster: DataFrame, year: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct students per school and grade, with sampling weights.

    Students are ranked by a seeded hash, so the sample is unaffected by row order or task retries.
    """
    student_keys = [*SCHOOL_GRADE_KEYS, "student_number"]
    students = (
        filter_not_null(filter_by_year(roster, year), *student_keys)
        .select(student_keys)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *student_keys)
    sample = top_n_per_key(
        students, SCHOOL_GRADE_KEYS, [sample_hash, F.col("student_number")], size
    )
    group_sizes = students.groupBy(*SCHOOL_GRADE_KEYS).agg(
        F.count("*").alias("group_size")
    )
    weight = F.col("group_size") / F.least("group_size", F.lit(size))
    return sample.join(group_sizes, list(SCHOOL_GRADE_KEYS)).select(
        *student_keys, "group_size", weight.alias("weight")
    )

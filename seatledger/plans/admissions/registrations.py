"""Track conversion from application to registration to enrollment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.times import days_between
from seatledger.operators.lookups import flag_matches, lookup
from seatledger.operators.ordering import exact_median
from seatledger.operators.reshape import split_by_prefix
from seatledger.operators.selection import first_per_key, filter_not_null
from seatledger.plans.capacity.report import filter_by_year
from seatledger.plans.cohort.students import with_registered_school

# Prefix of the registration columns in the admissions export.
REGISTRATION_PREFIX = "r_"

COMPARED_FIELDS = ("student_id", "school_name", "grade", "completed_at")


def split_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a wide export into registrations and applications, joinable on `application_id`."""
    return split_by_prefix(export, REGISTRATION_PREFIX, link=["application_id"])


def flag_transitioning(registrations: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Add `transitioning`: 'Yes' if the registration's school has feeder schools, else 'No'."""
    join_key = "school_code_registering"
    receiving_schools = filter_not_null(school_dim, "destination").select(
        F.col("school_code").alias(join_key)
    )
    flagged = flag_matches(
        registrations, receiving_schools, [join_key], "transitioning"
    )
    label = F.when(F.col("transitioning"), "Yes").otherwise("No")
    return flagged.withColumn("transitioning", label)


def reconcile_registrations(export: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return completed registrations that are missing or mismatched between the export and feed."""
    fields = F.struct(*COMPARED_FIELDS)
    completed = filter_not_null(
        split_export(export)[0], "registration_id", "completed_at"
    )
    export_records = first_per_key(
        completed.select("registration_id", "application_id", fields.alias("exported")),
        ["registration_id"],
        ["application_id"],
    )
    feed_records = registrations.select(
        "registration_id", fields.alias("fed")
    ).distinct()

    export_values = F.col("exported")
    feed_values = F.col("fed")
    mismatches = [
        F.when(~export_values[name].eqNullSafe(feed_values[name]), name)
        for name in COMPARED_FIELDS
    ]
    discrepancy_type = (
        F.when(feed_values.isNull(), "missing_in_feed")
        .when(export_values.isNull(), "missing_in_export")
        .otherwise("differs")
    )
    return (
        export_records.join(feed_records, "registration_id", "full")
        .filter(~export_values.eqNullSafe(feed_values))
        .select(
            "registration_id",
            discrepancy_type.alias("problem"),
            F.when(discrepancy_type == "differs", F.concat_ws(",", *mismatches)).alias(
                "differing"
            ),
            "application_id",
        )
    )


def compute_show_rate(
    registrations: DataFrame, roster: DataFrame, school_dim: DataFrame, year: str
) -> DataFrame:
    """Compute each program's show rate, with attended, enrolled-elsewhere and no-show counts."""
    with_school = with_registered_school(
        registrations.select("student_id", "school_name"), school_dim
    )
    students = (
        filter_not_null(with_school, "student_id", "program_id")
        .drop("school_name")
        .distinct()
    )
    enrolled = filter_by_year(roster, year).select("student_number", "school_name")
    enrolled = enrolled.toDF("student_id", "school")
    students = flag_matches(students, enrolled, ["student_id", "school"], "came_here")
    students = flag_matches(students, enrolled, ["student_id"], "came")
    return (
        students.groupBy("program_id", "school")
        .agg(
            F.count("*").alias("registered"),
            F.count_if("came_here").alias("attended"),
            F.count_if(F.col("came") & ~F.col("came_here")).alias("elsewhere"),
            F.count_if(~F.col("came")).alias("no_shows"),
        )
        .withColumn("show_rate", F.col("attended") / F.col("registered"))
    )


def build_application_funnel(export: DataFrame) -> DataFrame:
    """Count funnel stages per program and grade, with median days from offer to registration."""
    pool_keys = ["program_id", "grade_level"]
    has_offer = F.col("offered_at").isNotNull()
    is_started = has_offer & F.col("r_registration_id").isNotNull()
    is_completed = is_started & F.col("r_completed_at").isNotNull()
    funnel = export.groupBy(pool_keys).agg(
        F.count("*").alias("applications"),
        F.count_distinct("student_id").alias("applicants"),
        F.count_if(has_offer).alias("offers"),
        F.count_if(is_started).alias("started"),
        F.count_if(is_completed).alias("completed"),
    )
    funnel = funnel.withColumn("offer_yield", F.try_divide("completed", "offers"))

    days = days_between(F.col("offered_at"), F.col("r_completed_at"))
    durations = (
        export.filter(is_completed).withColumn("days", days).filter(F.col("days") >= 0)
    )
    medians = exact_median(durations, pool_keys, "days", "application_id").toDF(
        *pool_keys, "median_days"
    )
    return lookup(funnel, medians, pool_keys, null_matches=pool_keys)

"""Entity resolution for applicants: deduplicate students and group them into households."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.text import digits, normalize_text
from seatledger.operators.components import connected_components
from seatledger.operators.lookups import flag_matches, lookup
from seatledger.operators.selection import filter_not_null
from seatledger.operators.similarity import fuzzy_self_join

# Applicant attributes stored in each master record.
APPLICANT_DETAIL_COLUMNS = (
    "fname",
    "lname",
    "birth_date",
    "guardian_email",
    "guardian_phone",
)


def find_duplicate_applicants(export: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of student ids with the same birth date and names within `max_edits` edits."""
    full_name = F.concat(
        normalize_text(F.col("fname")), F.lit(" "), normalize_text(F.col("lname"))
    )
    applicants = filter_not_null(export, "student_id", "fname", "lname", "birth_date")
    names = applicants.select("student_id", "birth_date", full_name).toDF(
        "id", "block", "text"
    )
    return fuzzy_self_join(names, max_edits).toDF("student_a", "student_b", "distance")


def master_ids(export: DataFrame, roster: DataFrame, max_edits: int) -> DataFrame:
    """Map each `student_id` to the `master_id` of its connected component of duplicate ids.

    The master id is the component's smallest id on any roster, falling back to its smallest id.
    """
    pairs = find_duplicate_applicants(export, max_edits).toDF("a", "b", "distance")
    components = connected_components(pairs).toDF("student_id", "child")
    enrolled = roster.select(F.col("student_number").alias("student_id"))
    masters = (
        flag_matches(components, enrolled, ["student_id"], "rostered")
        .groupBy("child")
        .agg(
            F.min_by("student_id", F.struct(~F.col("rostered"), "student_id")).alias(
                "master_id"
            )
        )
    )
    return (
        filter_not_null(export.select("student_id"), "student_id")
        .distinct()
        .join(lookup(components, masters, ["child"]), "student_id", "left")
        .select("student_id", F.coalesce("master_id", "student_id").alias("master_id"))
    )


def build_master_records(export: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Build one record per child with the latest non-blank `APPLICANT_DETAIL_COLUMNS` values."""

    def get_latest_value(name: str) -> Column:
        is_populated = F.trim(F.col(name).cast("string")) != ""
        return F.max_by(
            name, F.when(is_populated, F.struct("submitted_at", "application_id"))
        )

    details = (
        lookup(export, id_mapping, ["student_id"], "inner")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("applications"),
            *[get_latest_value(name).alias(name) for name in APPLICANT_DETAIL_COLUMNS]
        )
    )
    return (
        id_mapping.groupBy("master_id")
        .agg(F.count("*").alias("ids"))
        .join(details, "master_id")
    )


def assign_households(export: DataFrame) -> DataFrame:
    """Group students into households, linked transitively by shared guardian emails and phones.

    Each student is linked only to the smallest student id with the same contact. This keeps the
    edge count linear rather than quadratic when thousands of families list one agency's phone.
    """
    applicants = filter_not_null(export, "student_id")
    contacts = (
        applicants.select(
            "student_id",
            normalize_text(F.col("guardian_email")).alias("email"),
            digits(F.col("guardian_phone")).alias("phone"),
        )
        .unpivot("student_id", ["email", "phone"], "kind", "contact")
        .filter(F.col("contact") != "")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("student_id").alias("first"), F.max("student_id").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = (
        lookup(contacts, shared_contacts, ["kind", "contact"], "inner")
        .filter(F.col("student_id") != F.col("first"))
        .select(F.col("first").alias("a"), F.col("student_id").alias("b"))
        .distinct()
    )
    members = connected_components(edges).toDF("student_id", "component")
    households = members.groupBy("component").agg(
        F.min("student_id").alias("household_id"), F.count("*").alias("household_size")
    )
    return (
        applicants.select("student_id")
        .distinct()
        .join(lookup(members, households, ["component"]), "student_id", "left")
        .select(
            "student_id",
            F.coalesce("household_id", "student_id").alias("household_id"),
            F.coalesce("household_size", F.lit(1)).alias("household_size"),
        )
    )

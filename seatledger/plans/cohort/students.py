"""Build the incoming cohort by assigning returning and new students to a school and grade."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import (
    SURVEY_GRADES,
    is_in_school,
    promote,
    registration_grade,
    survey_grade,
)
from seatledger.functions.text import display_name
from seatledger.operators.fanout import repeat_rows
from seatledger.operators.lookups import lookup, lookup_override
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null, last_per_key
from seatledger.plans.cohort.answers import (
    get_destination_schools,
    get_latest_responses,
    plans_to_return,
    count_roster_rows_by_student,
)
from seatledger.plans.schools import build_school_lookup
from seatledger.schemas import quoted, require_columns

PLACEMENT_COLUMNS = (
    "student_id",
    "student_name",
    "school",
    "grade",
    "new_or_returning",
    "program_id",
)

RESPONSE_COLUMNS = (
    "student_id",
    "student_name",
    "grade",
    "student_returning",
    "school_attending",
    "program_id",
)
REGISTRATION_COLUMNS = ("student_id", "fname", "lname", "school_name", "grade")


def repeat_per_roster_row(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Repeat each response once per roster row for that student, across all years.

    Equivalent to an inner join, but the roster is pre-aggregated to one count per student, and the
    fan-out for a skewed student number is distributed across tasks.
    """
    with_counts = lookup(
        responses, count_roster_rows_by_student(roster), ["student_id"], "inner"
    )
    return repeat_rows(with_counts, "roster_rows")


def promote_to_next_grade(
    responses: DataFrame, grade_labels: Mapping[str, int] = SURVEY_GRADES
) -> DataFrame:
    """Replace the grade label with next year's grade, dropping graduates and unknown labels."""
    promoted = responses.withColumn(
        "grade", promote(survey_grade(F.col("grade"), grade_labels))
    )
    return promoted.filter(is_in_school(F.col("grade")))


def with_current_school(responses: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Add `school`, the acronym of the row's `program_id`; null if the program is unknown."""
    return lookup(
        responses,
        build_school_lookup(school_dim, "program_id", "school"),
        ["program_id"],
    )


def with_next_school(responses: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Override `program_id` and `school` if the destination is in `school_dim`, for any grade."""
    with_school = with_current_school(responses.drop("school"), school_dim)
    destinations = get_destination_schools(school_dim, "program_id", "school")
    return lookup_override(with_school, destinations, "school_attending")


def drop_form_fields(responses: DataFrame) -> DataFrame:
    """Drop the survey form columns that are not needed after placement."""
    return responses.drop("student_returning", "school_attending", "source")


def resolve_destination(responses: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Assign next year's school to each response and drop the survey form columns."""
    return drop_form_fields(with_next_school(responses, school_dim))


def place_returning(
    responses: DataFrame,
    school_dim: DataFrame,
    grade_labels: Mapping[str, int] = SURVEY_GRADES,
) -> DataFrame:
    """Build a cohort row for each intent-to-return response, with any extra columns last."""
    require_columns(responses, "intent", RESPONSE_COLUMNS)
    returning = promote_to_next_grade(responses.filter(plans_to_return()), grade_labels)
    placements = resolve_destination(returning, school_dim)
    extra_columns = [
        quoted(name) for name in placements.columns if name not in PLACEMENT_COLUMNS
    ]
    return placements.withColumn("new_or_returning", F.lit("returning")).select(
        *PLACEMENT_COLUMNS, *extra_columns
    )


def build_returning_cohort(
    intent: DataFrame,
    roster: DataFrame,
    school_dim: DataFrame,
    grade_labels: Mapping[str, int] = SURVEY_GRADES,
    once_per_response: bool = False,
) -> DataFrame:
    """Assign next year's grade and school to rostered students who plan to return.

    Each response appears once per matching roster row unless `once_per_response` is set. Extra
    columns in `intent` pass through. Filters and lookups run before the fan-out.
    """
    placements = place_returning(intent, school_dim, grade_labels)
    if once_per_response:
        return lookup(
            placements,
            count_roster_rows_by_student(roster),
            ["student_id"],
            "left_semi",
        )
    return repeat_per_roster_row(placements, roster)


def with_registered_school(
    registrations: DataFrame, school_dim: DataFrame
) -> DataFrame:
    """Add `program_id` and `school` by matching `school_name` exactly to a school's full name."""
    school_lookup = build_school_lookup(
        school_dim, "full_name", "program_id", "school", named="school_name"
    )
    return lookup(registrations, school_lookup, ["school_name"])


def new_students(
    registrations: DataFrame, school_dim: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one cohort row per registration, with `extra_columns` last. Supports streaming."""
    required_columns = [*REGISTRATION_COLUMNS, *extra_columns]
    require_columns(registrations, "registrations", required_columns)
    derived_columns = {
        "student_name": display_name(F.col("fname"), F.col("lname")),
        "grade": registration_grade(F.col("grade")),
        "new_or_returning": F.lit("new"),
    }
    placements = with_registered_school(
        registrations.select(required_columns), school_dim
    )
    return placements.withColumns(derived_columns).select(
        *PLACEMENT_COLUMNS, *extra_columns
    )


def build_incoming_cohort(
    registrations: DataFrame,
    intent: DataFrame,
    roster: DataFrame,
    school_dim: DataFrame,
    grade_labels: Mapping[str, int] = SURVEY_GRADES,
) -> DataFrame:
    """Union the new and returning cohorts without deduplicating."""
    return union_by_name(
        new_students(registrations, school_dim),
        build_returning_cohort(intent, roster, school_dim, grade_labels),
    )


def build_unique_placements(
    registrations: DataFrame,
    intent: DataFrame,
    roster: DataFrame,
    school_dim: DataFrame,
    grade_labels: Mapping[str, int] = SURVEY_GRADES,
) -> DataFrame:
    """Return one placement per student, from their latest response or else latest registration.

    Responses are deduplicated before filtering, so a later 'No' overrides an earlier 'Yes'.
    """
    response_columns = [*RESPONSE_COLUMNS, "submitted_at", "response_id"]
    order_columns = ["completed_at", "registration_id"]
    require_columns(intent, "intent", response_columns)
    require_columns(
        registrations, "registrations", [*REGISTRATION_COLUMNS, *order_columns]
    )

    latest_responses = get_latest_responses(intent.select(response_columns))
    rostered_responses = latest_responses.join(
        count_roster_rows_by_student(roster), "student_id", "left_semi"
    )
    returning_cohort = place_returning(rostered_responses, school_dim, grade_labels)
    valid_registrations = filter_not_null(
        registrations.select(*REGISTRATION_COLUMNS, *order_columns), "student_id"
    )
    new_cohort = new_students(
        last_per_key(valid_registrations, ["student_id"], order_columns), school_dim
    )

    placement_struct = F.struct(*PLACEMENT_COLUMNS[1:])
    returning_placement = F.col("as_returning")
    new_placement = F.col("as_new")
    return (
        returning_cohort.select("student_id", placement_struct.alias("as_returning"))
        .join(
            new_cohort.select("student_id", placement_struct.alias("as_new")),
            "student_id",
            "full",
        )
        .select(
            "student_id",
            F.coalesce(returning_placement, new_placement).alias("placement"),
            (returning_placement.isNotNull() & new_placement.isNotNull()).alias(
                "in_both"
            ),
        )
        .select("student_id", "placement.*", "in_both")
    )

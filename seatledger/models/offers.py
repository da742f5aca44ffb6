"""Offer yield: the probability that an offer results in a completed registration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.text import normalize_text
from seatledger.functions.times import days_between
from seatledger.models.cross_fit import cross_fitted_probability
from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null
from seatledger.plans.admissions.lottery import POOL_KEYS, with_open_seats


def offer_yield(export: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each offer's `completed` label, predicted `probability` and `passthrough_cols`.

    All features are known at offer time. A student's offers share a fold to prevent label leakage,
    because accepting one offer reveals the outcome of the others.
    """
    offers = filter_not_null(export, "offered_at")
    first_offers = offers.groupBy("student_id").agg(
        F.min("offered_at").alias("first_offered_at")
    )
    days_waited = days_between(F.col("submitted_at"), F.col("offered_at"))
    features = {
        "choice": F.col("choice_rank"),
        "heard_from": normalize_text(F.col("referral")),
        "grade": F.col("grade_level"),
        "offer_month": F.month("offered_at"),
        "wait": F.floor(F.log2(days_waited + 1)),
        "is_first_offer": F.col("offered_at") == F.col("first_offered_at"),
    }
    examples = lookup(offers, first_offers, ["student_id"]).select(
        "application_id",
        "program_id",
        *passthrough_cols,
        F.col("r_completed_at").isNotNull().alias("completed"),
        "student_id",
        *[column.alias(name) for name, column in features.items()],
    )
    scored = cross_fitted_probability(
        examples, list(features), "completed", "student_id"
    )
    return scored.drop("student_id")


def offers_to_make(
    export: DataFrame, scored: DataFrame, report: DataFrame
) -> DataFrame:
    """Estimate the `further_offers`, beyond pending ones, needed to fill each pool's open seats.

    `expected_yield` is the mean `probability` of the pool's `scored` offers, falling back to the
    overall mean and then to 1. `further_offers` is null if no number of offers can fill the pool.
    """
    status = F.col("status")
    yield_rate = F.col("expected_yield")
    pools = (
        filter_not_null(export, *POOL_KEYS)
        .groupBy(*POOL_KEYS)
        .agg(
            F.count("offered_at").alias("offers"),
            F.count_if(status == "offered").alias("pending"),
            F.count_if(status == "waitlisted").alias("waitlisted"),
        )
    )
    pool_yields = scored.groupBy(*POOL_KEYS).agg(
        F.avg("probability").alias("expected_yield")
    )
    overall_yield = scored.agg(F.avg("probability")).scalar()
    stats = with_open_seats(
        pools.join(pool_yields, list(POOL_KEYS), "left"), report
    ).withColumn("expected_yield", F.coalesce(yield_rate, overall_yield, F.lit(1.0)))
    # The quotient is subject to floating-point error, so check nearby integers by multiplication.
    quotient = F.try_divide("open_seats", yield_rate).try_cast("bigint")
    candidates = [
        F.lit(0),
        *(F.try_add(quotient, F.lit(offset)) for offset in (-1, 0, 1, 2)),
    ]
    required = F.coalesce(
        *[F.when(n * yield_rate >= F.col("open_seats"), n) for n in candidates]
    )
    additional = F.when(
        required.isNotNull(), F.greatest(required - F.col("pending"), F.lit(0))
    )
    count_cols = ["open_seats", "offers", "pending", "waitlisted"]
    return stats.select(
        *POOL_KEYS, *count_cols, yield_rate, additional.alias("further_offers")
    )

"""Stable matching of applicants to seat pools using deferred acceptance (Gale-Shapley)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero
from seatledger.operators.lookups import lookup
from seatledger.operators.ordering import running_sum, with_row_number
from seatledger.operators.reshape import union_by_name
from seatledger.scratch import materialize, materialize_with_metrics, release

# Maximum number of a pool's applications that are sorted in one window partition.
BUCKET_SIZE = 100_000

CARRIED_COLUMNS = ("applicant", "pool", "choice", "seats")


def stable_matching(
    applications: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the applicant-optimal stable matching as `applicant`, `pool` and `choice` columns.

    `applications` has one row per `applicant` and `pool`, with the pool's `seats`. Applicants
    prefer a lower `choice` and pools a lower `priority`; neither ordering may have ties.

    In each iteration, all applicants propose to their best remaining pool at once. Those who can
    no longer be displaced are removed along with their seats, so later iterations only process
    unresolved applications.
    """
    ranked = with_row_number(
        applications.filter(F.col("seats") > 0), ["pool"], ["priority"]
    )
    unresolved, metrics = materialize_with_metrics(
        ranked.select(*CARRIED_COLUMNS, "place"), queue=F.max("place")
    )
    intermediates = [unresolved]
    while True:
        needs_bucketing = (metrics["queue"] or 0) > bucket_size
        evaluated, metrics = materialize_with_metrics(
            _evaluate_proposals(
                unresolved,
                F.floor(F.col("place") / bucket_size) if needs_bucketing else None,
            ),
            displaced=F.count_if(F.col("proposed") & F.col("refused")),
            queue=F.max("place"),
        )
        if not metrics["displaced"]:
            break
        intermediates.append(evaluated)
        unresolved = _get_unresolved_applications(evaluated)
    matches = union_by_name(
        *[df.filter("settled") for df in intermediates[1:]],
        evaluated.filter("proposed"),
    )
    matches = materialize(matches.select("applicant", "pool", "choice"))
    release(*intermediates, evaluated)
    return matches


def _evaluate_proposals(applications: DataFrame, bucket: Column | None) -> DataFrame:
    best_choices = applications.groupBy("applicant").agg(F.min("choice").alias("best"))
    flagged = lookup(applications, best_choices, ["applicant"]).withColumn(
        "proposed", F.col("choice") == F.col("best")
    )
    proposal = F.col("proposed").cast("int")
    ranked = running_sum(
        flagged, ["pool"], ["place"], bucket, rivals=F.lit(1), proposals=proposal
    )
    return ranked.select(
        *CARRIED_COLUMNS,
        F.col("rivals").alias("place"),
        "proposed",
        # Rejection is final: better proposals fill the pool, and its cutoff only gets stricter.
        (F.col("proposals") - proposal >= F.col("seats")).alias("refused"),
        # The match is final even if every applicant with a better priority proposes later.
        (F.col("proposed") & (F.col("rivals") <= F.col("seats"))).alias("settled"),
    )


def _get_unresolved_applications(evaluated: DataFrame) -> DataFrame:
    settled = evaluated.filter("settled")
    unresolved = lookup(
        evaluated.filter(~F.col("refused")),
        settled.select("applicant"),
        ["applicant"],
        "left_anti",
    )
    filled_seats = settled.groupBy("pool").agg(F.count("*").alias("taken"))
    return (
        lookup(unresolved, filled_seats, ["pool"])
        .withColumn("seats", F.col("seats") - coalesce_zero("taken"))
        .select(*CARRIED_COLUMNS, "place")
    )

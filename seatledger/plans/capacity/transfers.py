"""Plan student transfers from over-capacity grades to open seats in the same network and grade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.ordering import running_min, with_cumulative_sum
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.plans.capacity.analysis import cells_with_network
from seatledger.scratch import materialize

TRANSFER_GROUP_KEYS = ("network", "grade_level")

# Maximum number of cumulative positions sorted together within one network and grade.
POSITIONS_PER_BUCKET = 1_000_000


def plan_overflow_transfers(report: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Compute how many `students` to transfer per school pair; a null `to_school` means unplaced.

    Allocation is greedy: senders and receivers are sorted largest first, and each sender fills the
    receivers in order. To avoid a loop, cumulative sums map excess students and open seats to
    intervals. The overlap between a sender's and a receiver's intervals is the transfer size.
    """
    excess = F.col("student_count") - F.greatest("seats", F.lit(0))
    imbalances = materialize(
        cells_with_network(report, school_dim)
        .filter(excess != 0)
        .select(
            *TRANSFER_GROUP_KEYS,
            (excess > 0).alias("sends"),
            "school_name",
            F.abs(excess).alias("amount"),
        )
    )
    senders = imbalances.filter("sends")
    receivers = filter_not_null(imbalances.filter("NOT sends"), "network")
    fallback_receivers = senders.groupBy(*TRANSFER_GROUP_KEYS).agg(
        F.lit(False).alias("sends"),
        F.sum("amount").alias("amount"),
        F.lit(1).alias("last_resort"),
    )
    order_by = [
        F.asc_nulls_first("last_resort"),
        F.desc("amount"),
        F.asc("school_name"),
    ]
    cumulative = with_cumulative_sum(
        union_by_name(senders, receivers, fallback_receivers),
        [*TRANSFER_GROUP_KEYS, "sends"],
        order_by,
        end=F.col("amount"),
    )

    interval = F.struct(
        "end", (F.col("end") - F.col("amount")).alias("start"), "school_name"
    )
    endpoints = cumulative.groupBy(*TRANSFER_GROUP_KEYS, "end").agg(
        F.min(F.when(F.col("sends"), interval)).alias("sender"),
        F.min(F.when(~F.col("sends"), interval)).alias("receiver"),
    )
    # In descending order, the running minimum on each side is the interval covering this endpoint.
    bucket = -F.floor(F.col("end") / POSITIONS_PER_BUCKET)
    intervals = {"giving": F.col("sender"), "taking": F.col("receiver")}
    return filter_not_null(
        running_min(
            endpoints, TRANSFER_GROUP_KEYS, [F.desc("end")], bucket, **intervals
        ),
        "giving",
    ).select(
        *TRANSFER_GROUP_KEYS,
        F.col("giving.school_name").alias("from_school"),
        F.col("taking.school_name").alias("to_school"),
        (F.col("end") - F.greatest("giving.start", "taking.start")).alias("students"),
    )

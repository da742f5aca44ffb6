"""Data entry lag metrics. Late-arriving roster rows limit the reliability of current counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero, sum_or_zero

SCHOOL_YEAR_KEYS = ("year", "school_name")
PERCENTILES = {"median_days": 50, "p90_days": 90, "max_days": 100}


def compute_entry_lag(roster: DataFrame) -> DataFrame:
    """Compute the late-row share, exact lag percentiles and peak backlog per year and school.

    A single scan builds three histograms per school: rows by whether both dates are present, late
    rows by lag, and the net change in unrecorded rows by day. The size of each histogram is bounded
    by the date range, regardless of the school's row count.
    """
    entry_day = F.unix_date("entry_date")
    recorded_day = F.unix_date(F.to_date("recorded_at"))
    lag_days = recorded_day - entry_day
    dated_increment = _tally_struct("dated", lag_days.isNotNull().cast("int"), 1)
    late_increments = [
        _tally_struct("lag", lag_days, 1),
        _tally_struct("day", entry_day, 1),
        _tally_struct("day", recorded_day, -1),
    ]
    increments = F.when(
        lag_days > 0, F.array(dated_increment, *late_increments)
    ).otherwise(F.array(dated_increment))

    histogram_window = Window.partitionBy(*SCHOOL_YEAR_KEYS, "tally")
    metric = F.col("tally")
    bucket = F.col("at")
    row_count = F.col("rows")
    running_total = F.col("so_far")
    histograms = (
        roster.select(*SCHOOL_YEAR_KEYS, F.inline(increments))
        .groupBy(*SCHOOL_YEAR_KEYS, metric, bucket)
        .agg(F.sum(row_count).alias("rows"))
        .repartition(*SCHOOL_YEAR_KEYS)
        .withColumn("so_far", F.sum(row_count).over(histogram_window.orderBy(bucket)))
        .withColumn("in_all", F.sum(row_count).over(histogram_window))
    )

    def compute_lag_percentile(percentile: int) -> Column:
        reaches_percentile = (metric == "lag") & (
            running_total * 100 >= F.col("in_all") * percentile
        )
        return F.min(F.when(reaches_percentile, bucket)).cast("bigint")

    dated_rows = sum_or_zero(F.when((metric == "dated") & (bucket == 1), row_count))
    late_rows = sum_or_zero(F.when(metric == "lag", row_count))
    peak_backlog = F.max(
        F.when(metric == "day", F.struct(running_total, (-bucket).alias("earliness")))
    )
    return histograms.groupBy(*SCHOOL_YEAR_KEYS).agg(
        sum_or_zero(F.when(metric == "dated", row_count)).alias("roster_rows"),
        dated_rows.alias("dated_rows"),
        late_rows.alias("late_rows"),
        F.try_divide(late_rows, dated_rows).alias("late_share"),
        *[
            compute_lag_percentile(percentile).alias(name)
            for name, percentile in PERCENTILES.items()
        ],
        coalesce_zero(peak_backlog["so_far"]).alias("peak_missing"),
        F.date_from_unix_date(-peak_backlog["earliness"]).alias("peak_date"),
    )


def _tally_struct(metric: str, bucket: Column, increment: int) -> Column:
    return F.struct(
        F.lit(metric).alias("tally"), bucket.alias("at"), F.lit(increment).alias("rows")
    )

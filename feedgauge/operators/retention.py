"""Cohort retention: how many users who started in the same period are active in later periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAY, DateRange, period_start, utc_day
from feedgauge.functions.measures import round_half_even
from feedgauge.operators.reshape import fill_gaps, explode_variants
from feedgauge.operators.selection import (
    both_logs,
    filter_known_users,
    filter_by_date_range,
)

ORGANIC = "organic"
ADS = "ads"
LOOKBACK_DAYS = 20


def compute_cohort_activity(
    feed: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    sources: Sequence[str] = (ORGANIC, ADS),
) -> DataFrame:
    """Count active users per source, cohort and day, for cohorts from `as_of` and the previous `lookback_days` days.

    A user's cohort is their first active day in the entire log, across all sources. A user is active
    in a source on each day they have an event from it.
    """
    # Days before the first cohort are only needed to identify existing users, so collapse them into one.
    cutoff_date = as_of - (lookback_days + 1) * DAY
    day = F.greatest(utc_day(), F.lit(cutoff_date))
    source = F.when(
        (day > cutoff_date) & F.col("source").isin(*sources), F.col("source")
    )
    user_days = (
        filter_known_users(filter_by_date_range(feed, DateRange(last=as_of)))
        .select("user_id", day.alias("activity_date"), source.alias("source"))
        .distinct()
    )
    return (
        user_days.withColumn(
            "start_date", F.min("activity_date").over(Window.partitionBy("user_id"))
        )
        .filter((F.col("start_date") > cutoff_date) & F.col("source").isNotNull())
        .groupBy("source", "start_date", "activity_date")
        .agg(F.count("*").alias("active_users"))
    )


def compute_retention_rates(cohorts: DataFrame) -> DataFrame:
    """Add a 1-based ``day_of_using`` and the ``rate`` relative to day 1 to `compute_cohort_activity` output.

    The rate is null if the cohort had no users in the source on day 1, and can exceed 1 because
    users switch sources.
    """
    day_of_using = F.datediff("activity_date", "start_date") + 1
    cohort_size = F.max(F.when(day_of_using == 1, F.col("active_users"))).over(
        Window.partitionBy("source", "start_date")
    )
    return cohorts.select(
        "source",
        "start_date",
        "activity_date",
        day_of_using.alias("day_of_using"),
        "active_users",
        F.try_divide("active_users", cohort_size).alias("rate"),
    )


def build_retention_matrix(
    rates: DataFrame, num_days: int = LOOKBACK_DAYS + 1
) -> DataFrame:
    """Pivot `compute_retention_rates` output by day of use into ``users`` and ``rate`` (two decimals) heatmaps."""
    measures = [
        {"measure": "users", "value": F.col("active_users").cast("double")},
        {"measure": "rate", "value": round_half_even(F.col("rate"), 2)},
    ]
    return (
        rates.select("source", "start_date", "day_of_using", explode_variants(measures))
        .groupBy("source", "start_date", "measure")
        .pivot("day_of_using", list(range(1, num_days + 1)))
        .max("value")
        .withColumnsRenamed({str(day): f"day_{day}" for day in range(1, num_days + 1)})
    )


def compute_retention_gap_by_cohort(
    rates: DataFrame, source: str = ORGANIC, baseline_source: str = ADS
) -> DataFrame:
    """Compute each cohort's mean retention gap, `source` minus `baseline_source`, in percentage points.

    Only days with a rate for both sources are included.
    """

    def get_rate(source_name: str) -> Column:
        return F.max(F.when(F.col("source") == source_name, F.col("rate")))

    return (
        rates.groupBy("start_date", "day_of_using")
        .agg(((get_rate(source) - get_rate(baseline_source)) * 100).alias("gap"))
        .groupBy("start_date")
        .agg(F.count("gap").alias("days_compared"), F.avg("gap").alias("gap_points"))
    )


def compute_mean_retention_gap(gaps: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the gaps from `compute_retention_gap_by_cohort`."""
    return gaps.agg(
        F.count("gap_points").alias("cohorts"), F.avg("gap_points").alias("gap_points")
    )


def compute_weekly_service_retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per service, with a row for every week through the service's latest week."""
    user_weeks = (
        filter_known_users(both_logs(feed, messages))
        .select("service", "user_id", period_start(utc_day(), "week").alias("week"))
        .distinct()
    )

    def get_week_number(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7 + 1).cast("int")

    cohort_keys = ["service", "cohort_week"]
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("service", "user_id"))
        )
        .groupBy(*cohort_keys, "week")
        .agg(F.count("*").alias("active_users"))
        .withColumns(
            {
                "week_of_using": get_week_number(F.col("week")),
                "last_week": get_week_number(
                    F.max("week").over(Window.partitionBy("service"))
                ),
                "cohort_users": F.max("active_users").over(
                    Window.partitionBy(cohort_keys)
                ),
            }
        )
    )
    return fill_gaps(
        cohort_counts,
        cohort_keys,
        "week_of_using",
        last=F.col("last_week"),
        zero=["active_users"],
    ).select(
        *cohort_keys,
        "week_of_using",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("rate"),
    )

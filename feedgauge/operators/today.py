"""Operational dashboard metrics: today so far, compared with the same hours yesterday and a week ago."""

from datetime import datetime, timedelta
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    DAY,
    QUARTER_HOUR,
    as_utc,
    format_time_of_day,
    floor_time,
    interval_start_from_number,
    to_seconds,
    utc_day,
)
from feedgauge.functions.measures import (
    VOLUMES,
    ctr,
    events,
    likes,
    posts,
    sums,
    users,
    views,
)
from feedgauge.operators.reshape import explode_variants
from feedgauge.operators.selection import in_time_range

# Offset of each comparison period, in days before today.
PERIODS = {"today": 0, "yesterday": 1, "week_ago": 7}

TOTAL_KEYS = ("is_total", "source")


def select_comparison_periods(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Select each comparison day's events up to the time of day of `as_of`, adding ``period`` and ``day``."""
    now = as_utc(as_of)
    predicates = {
        period: in_time_range(
            feed, floor_time(now, DAY) - days_ago * DAY, now - days_ago * DAY
        )
        for period, days_ago in PERIODS.items()
    }
    period = F.coalesce(
        *[F.when(predicate, name) for name, predicate in predicates.items()]
    )
    return feed.filter(reduce(or_, predicates.values())).withColumns(
        {"period": period, "day": utc_day()}
    )


def add_source_total_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own source, and once as an ``is_total`` row with a null source."""
    exploded = df.withColumn("is_total", F.explode(F.lit([True, False])))
    return exploded.withColumn("source", F.when(~F.col("is_total"), F.col("source")))


def compute_period_totals(periods: DataFrame) -> DataFrame:
    """Compute volumes, distinct users and posts, and CTR from `select_comparison_periods`, overall and by source."""
    keys = ["period", "day", "source"]
    is_user_row = F.grouping("user_id") == 0
    per_id = periods.groupingSets(
        [[*keys, "user_id"], [*keys, "post_id"]], *keys, "user_id", "post_id"
    ).agg(
        *(
            F.when(is_user_row, count).alias(name)
            for name, count in zip(VOLUMES, (events(), views(), likes()))
        )
    )
    totals = (
        add_source_total_rows(per_id)
        .groupBy("period", "day", *TOTAL_KEYS)
        .agg(*sums(*VOLUMES), users(), posts())
    )
    return totals.select("*", ctr())


def build_intraday_comparison(
    periods: DataFrame, as_of: datetime, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count the events from `select_comparison_periods` by time of day, with running totals since midnight.

    Every interval that starts before `as_of` gets a row, even if it has no events.
    """
    step_count = ceil((as_utc(as_of) - floor_time(as_of, DAY)) / interval)
    time_spine = periods.sparkSession.range(step_count, numPartitions=1).select(
        F.col("id").alias("step"),
        explode_variants({"period": period} for period in PERIODS),
    )
    second_of_day = F.pmod(F.unix_seconds("time"), F.lit(to_seconds(DAY)))
    running_total = F.sum("events").over(Window.partitionBy("period").orderBy("step"))
    counts = (
        periods.select(
            "period",
            F.floor(second_of_day / to_seconds(interval)).alias("step"),
            F.lit(1).alias("events"),
        )
        .unionByName(time_spine, allowMissingColumns=True)
        .groupBy("period", "step")
        .agg(*sums("events"))
        .withColumn("running", running_total)
    )
    pivot_cols = [
        F.max(F.when(F.col("period") == period, F.col(metric))).alias(
            f"{period}_{metric}"
        )
        for metric in ("events", "running")
        for period in PERIODS
    ]
    return counts.groupBy(
        format_time_of_day(interval_start_from_number(F.col("step"), interval)).alias(
            "hm"
        )
    ).agg(*pivot_cols)

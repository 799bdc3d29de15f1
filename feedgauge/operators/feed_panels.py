"""Aggregations for the panels of the main feed dashboard.

Most panels are built on `aggregate_daily_activity`, so a refresh aggregates the log once and reuses the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.bits import day_bit
from feedgauge.functions.dates import (
    CALENDAR_GRAINS,
    HOUR,
    interval_start,
    utc_midnight,
    period_start,
    utc_day,
)
from feedgauge.functions.measures import (
    VIEW,
    VOLUMES,
    ctr,
    events,
    likes,
    sums,
    users,
    views,
)
from feedgauge.operators.profiles import latest_profiles
from feedgauge.operators.ranking import get_top_n_per_group
from feedgauge.operators.reshape import (
    explode_by_grain,
    explode_by_segment,
    explode_variants,
)

FILTER_DIMENSIONS = ("country", "gender", "os")
DEMOGRAPHIC_DIMENSIONS = ("gender", "age", "country", "os")
ENGAGEMENT_GRAINS = ("hour", *CALENDAR_GRAINS)


def aggregate_daily_activity(
    feed: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events, views, likes and the latest ``time`` by day, user (including null) and `attributes`."""
    return feed.groupBy(utc_day().alias("day"), "user_id", *attributes).agg(
        events(), views(), likes(), F.max("time").alias("time")
    )


def aggregate_hourly_activity(feed: DataFrame) -> DataFrame:
    """Count views and likes per hour."""
    return feed.groupBy(interval_start("time", HOUR).alias("hour")).agg(
        views(), likes()
    )


def headline(
    activity: DataFrame, dimensions: Sequence[str] = FILTER_DIMENSIONS
) -> DataFrame:
    """Compute the headline metrics for every combination of dashboard filters.

    ``by_<dimension>`` indicates whether a row is filtered to a single value of that dimension, which may
    be null. ``mean_dau`` is the row's distinct user-days divided by the number of days in the whole log.
    """
    # Pack each user's active days into a monthly bitmask so the cube expands far fewer rows.
    user_months = activity.groupBy(
        "user_id", F.trunc("day", "month").alias("month"), *dimensions
    ).agg(F.bit_or(day_bit("day")).alias("days"), *sums(*VOLUMES))
    flags = [f"by_{name}" for name in dimensions]
    for name, flag in zip(dimensions, flags, strict=True):
        user_months = user_months.withColumn(flag, F.explode(F.lit([True, False])))
        user_months = user_months.withColumn(name, F.when(F.col(flag), F.col(name)))
    user_days = F.sum(
        F.when(F.col("user_id").isNotNull(), F.bit_count("days")).otherwise(0)
    )
    day_count = activity.agg(F.count_distinct("day")).scalar()
    return (
        user_months.groupBy(*flags, *dimensions, "user_id", "month")
        .agg(F.bit_or("days").alias("days"), *sums(*VOLUMES))
        .groupBy(*flags, *dimensions)
        .agg(*sums(*VOLUMES), users(), user_days.alias("user_days"))
        .select(
            *flags,
            *dimensions,
            *VOLUMES,
            ctr(),
            "users",
            (F.col("user_days") / day_count).alias("mean_dau"),
        )
    )


def engagement(
    hourly_activity: DataFrame, grains: Sequence[str] = ENGAGEMENT_GRAINS
) -> DataFrame:
    """Roll up `aggregate_hourly_activity` output to views, likes and CTR per grain and period."""
    periods = [
        {
            "grain": grain,
            "period_start": (
                F.col("hour")
                if grain == "hour"
                else utc_midnight(period_start(utc_day("hour"), grain))
            ),
        }
        for grain in grains
    ]
    return (
        hourly_activity.select("views", "likes", explode_variants(periods))
        .groupBy("grain", "period_start")
        .agg(*sums("views", "likes"))
        .select("*", ctr())
    )


def weekdays(activity: DataFrame) -> DataFrame:
    """Compute the day count, events, distinct users and mean DAU per day of the week (Monday is 1)."""
    day_count = F.count_distinct("day")
    return (
        activity.groupBy("day", "user_id")
        .agg(*sums("events"))
        .groupBy((F.weekday("day") + 1).alias("weekday"))
        .agg(
            day_count.alias("day_count"),
            *sums("events"),
            users(),
            (F.count("user_id") / day_count).alias("mean_dau"),
        )
    )


def traffic_sources(
    activity: DataFrame, grains: Sequence[str] = CALENDAR_GRAINS
) -> DataFrame:
    """Compute users, user share, volumes and CTR per period and source. Users count in every source they used."""
    period_keys = ("grain", "period_start")
    user_share = F.try_divide(
        "users", F.sum("users").over(Window.partitionBy(*period_keys))
    )
    user_days = activity.groupBy("day", "user_id", "source").agg(*sums(*VOLUMES))
    return (
        # Repartition before exploding so that all grains are counted after a single shuffle.
        explode_by_grain(user_days.repartition("user_id", "source"), grains)
        .groupBy(*period_keys, "source")
        .agg(users(), *sums(*VOLUMES))
        .select(
            *period_keys,
            "source",
            "users",
            user_share.alias("user_share"),
            *VOLUMES,
            ctr(),
        )
    )


def demographics(activity: DataFrame) -> DataFrame:
    """Compute users, user share and mean age per dimension value, with totals under the ``all`` dimension.

    Each user is counted once, using their latest profile. Accepts raw events or `aggregate_daily_activity` output.
    """
    profiles = latest_profiles([activity], DEMOGRAPHIC_DIMENSIONS).withColumns(
        {"all": F.lit(None), "years": F.col("age")}
    )
    segments = (
        explode_by_segment(profiles, (*DEMOGRAPHIC_DIMENSIONS, "all"), keep=["years"])
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("users"), F.avg("years").alias("mean_age"))
    )
    user_share = F.col("users") / segments.agg(F.max("users")).scalar()
    return segments.select(
        "dimension",
        "dimension_value",
        "users",
        user_share.alias("user_share"),
        "mean_age",
    )


def get_top_posts(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most viewed posts per day, breaking ties by most likes, then lowest post ID.

    Posts are ranked on plain counts first, so distinct viewers are shuffled only for the top posts.
    """
    post_events = feed.filter(F.col("post_id").isNotNull()).withColumn("day", utc_day())
    totals = (
        post_events.groupBy("day", "post_id")
        .agg(views(), likes())
        .filter(F.col("views") > 0)
    )
    top_posts = get_top_n_per_group(
        totals,
        ["day"],
        [F.desc("views"), F.desc("likes"), F.asc("post_id")],
        n,
        "post_rank",
    )
    return (
        post_events.filter(F.col("action") == VIEW)
        # Safe to broadcast: at most `n` rows per calendar day.
        .join(F.broadcast(top_posts), ["day", "post_id"])
        .groupBy("day", "post_rank", "post_id", "views", "likes")
        .agg(users().alias("viewers"))
        .select("*", ctr())
    )

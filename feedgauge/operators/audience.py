"""Audience metrics: active users, growth accounting, and overlap between the two services.

A user is active in a service on any day they generate an event in it. Receiving a message does not count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import CALENDAR_GRAINS, utc_day
from feedgauge.functions.measures import (
    id_sketch_agg,
    likes,
    messages_sent,
    sketch_union_agg,
    sums,
    users,
    views,
)
from feedgauge.operators.ranking import quantile, rank_values
from feedgauge.operators.reshape import (
    explode_by_grain,
    fill_gaps,
    add_placeholder_rows,
)
from feedgauge.operators.selection import both_logs, filter_known_users
from feedgauge.operators.series import COUNT_METRICS
from feedgauge.sources.schemas import FEED, MESSENGER

ANY_SERVICE = "any"
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

_DAYS_PER_PERIOD = {"day": 1, "week": 7}


def user_days(events: DataFrame) -> DataFrame:
    """Select the ``user_id`` and ``day`` of each event from a known user."""
    return filter_known_users(events).select("user_id", utc_day().alias("day"))


def active_users(
    activity: DataFrame, grains: Sequence[str] = CALENDAR_GRAINS
) -> DataFrame:
    """Count distinct users and user-days per period, from any DataFrame with ``user_id`` and ``day``."""
    return (
        explode_by_grain(
            _repartition_by_user(
                filter_known_users(activity).select("user_id", "day").distinct()
            ),
            grains,
        )
        .groupBy("grain", "period_start")
        .agg(users(), F.count("*").alias("user_days"))
    )


def compute_growth_accounting(
    activity: DataFrame, grains: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Compute daily or weekly growth accounting metrics from rows with ``user_id`` and ``day``.

    Active users are new (never active before), retained (active in the previous period) or
    returned (reactivated after a gap). Churned users were active in the previous period but not in the
    current one. Every period from the first to the last has a row, even if it has no active users.
    """
    if not set(grains) <= set(_DAYS_PER_PERIOD):
        raise ValueError(f"The audience flow is by day or by week, got {list(grains)}.")
    period_days = F.coalesce(
        *[F.when(F.col("grain") == grain, _DAYS_PER_PERIOD[grain]) for grain in grains]
    )
    user_periods = (
        explode_by_grain(
            _repartition_by_user(
                filter_known_users(activity).select("user_id", "day").distinct()
            ),
            grains,
        )
        .select("user_id", "grain", F.unix_date("period_start").alias("period"))
        .distinct()
    )
    gap_days = F.col("period") - F.lag("period").over(
        Window.partitionBy("user_id", "grain").orderBy("period")
    )
    counts = {
        "active_users": F.count("*"),
        "new_users": F.count_if(F.isnull("absence")),
        "retained_users": F.count_if(F.col("absence") == period_days),
        "returned_users": F.count_if(F.col("absence") > period_days),
    }
    period_totals = (
        user_periods.withColumn("absence", gap_days)
        .groupBy("grain", "period")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    previous_active = F.lag("active_users", default=0).over(
        Window.partitionBy("grain").orderBy("period")
    )
    churned = previous_active - F.col("retained_users")
    return fill_gaps(
        period_totals, ["grain"], "period", step=period_days, zero=list(counts)
    ).select(
        "grain",
        F.date_from_unix_date("period").alias("period_start"),
        *counts,
        churned.alias("churned_users"),
        F.try_divide(churned, previous_active).alias("churn_rate"),
    )


def aggregate_service_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate service usage flags, views, likes and messages per day and user.

    Events with a null user ID are grouped into one row per day, so totals reconcile with the source logs.
    """
    return (
        both_logs(feed, messages)
        .groupBy(utc_day().alias("day"), "user_id")
        .agg(
            F.bool_or(F.col("service") == FEED).alias("in_feed"),
            F.bool_or(F.col("service") == MESSENGER).alias("in_messenger"),
            views(),
            likes(),
            messages_sent(),
        )
    )


def overlap_counts() -> list[Column]:
    """Build aggregates that count each audience from ``user_id``, ``in_feed`` and ``in_messenger``."""
    is_known_user = F.col("user_id").isNotNull()
    in_feed = is_known_user & F.col("in_feed")
    in_messenger = is_known_user & F.col("in_messenger")
    audiences = {
        "feed_users": in_feed,
        "messenger_users": in_messenger,
        "both_users": in_feed & in_messenger,
        "feed_only": in_feed & ~in_messenger,
        "messenger_only": in_messenger & ~in_feed,
        "any_users": is_known_user,
    }
    return [F.count_if(condition).alias(name) for name, condition in audiences.items()]


def compute_service_overlap(
    activity: DataFrame, grains: Sequence[str] = CALENDAR_GRAINS
) -> DataFrame:
    """Count users of each service, both, only one and either per period, from `aggregate_service_user_days`."""
    return (
        explode_by_grain(_repartition_by_user(filter_known_users(activity)), grains)
        .groupBy("grain", "period_start", "user_id")
        .agg(
            F.bool_or("in_feed").alias("in_feed"),
            F.bool_or("in_messenger").alias("in_messenger"),
        )
        .groupBy("grain", "period_start")
        .agg(*overlap_counts())
    )


def compute_daily_service_totals(activity: DataFrame) -> DataFrame:
    """Compute daily audience sizes, views, likes and messages from `aggregate_service_user_days`."""
    return (
        activity.groupBy("day")
        .agg(*overlap_counts(), *sums(*COUNT_METRICS))
        .drop("feed_only", "messenger_only")
    )


def compute_daily_volumes(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily views, likes and messages. Omitting user counts limits the shuffle to daily partial aggregates."""
    return (
        both_logs(feed, messages)
        .groupBy(utc_day().alias("day"))
        .agg(views(), likes(), messages_sent())
    )


def typical_user_day(activity: DataFrame) -> DataFrame:
    """Compute the mean and exact median of each count metric for known users in `aggregate_service_user_days`."""
    frequencies = (
        filter_known_users(activity)
        .unpivot([], list(COUNT_METRICS), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("user_days"))
    )
    ranked_df = rank_values(frequencies, ["measure"], "value", "user_days")
    return (
        add_placeholder_rows(
            ranked_df, [{"measure": measure} for measure in COUNT_METRICS]
        )
        .groupBy("measure")
        .agg(
            *sums("user_days"),
            F.try_divide(
                F.sum(F.col("value") * F.col("user_days")), F.sum("user_days")
            ).alias("mean_value"),
            quantile("value", 0.5).alias("median_value"),
        )
    )


def build_daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a sketch of user IDs per service and day with `id_sketch_agg`."""
    events = filter_known_users(both_logs(feed, messages))
    return events.groupBy("service", utc_day().alias("day")).agg(
        id_sketch_agg("user_id").alias("sketch")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from `build_daily_sketches` into one per service and day."""
    return sketches.groupBy("service", "day").agg(
        sketch_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_active_users(
    sketches: DataFrame, trailing_days: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct users over each window in `trailing_days`, using only `build_daily_sketches` output.

    Returns one row per service and day with active users, plus ``any`` rows that combine all services.
    """
    sketch_union = sketch_union_agg("sketch")
    service_window = Window.partitionBy("service").orderBy(F.unix_date("day"))
    estimates = [
        F.theta_sketch_estimate(
            sketch_union.over(service_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in trailing_days.items()
    ]
    exploded_df = sketches.withColumn(
        "service", F.explode(F.array("service", F.lit(ANY_SERVICE)))
    )
    return merge_sketches(exploded_df).select("service", "day", *estimates)


def _repartition_by_user(df: DataFrame) -> DataFrame:
    """Repartition by ``user_id`` so that all grains are counted after a single shuffle."""
    return df.repartition("user_id")

"""Monitored time series: active users and event counts per service and interval.

Intervals default to 15 minutes, and ``t15`` is the interval start.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    DAY,
    QUARTER_HOUR,
    as_utc,
    format_time_of_day,
    floor_time,
    interval_start_from_number,
    interval_number,
    interval_start,
    utc_day,
)
from feedgauge.functions.measures import ctr, likes, messages_sent, users, views
from feedgauge.operators.reshape import fill_gaps
from feedgauge.operators.selection import both_logs, filter_between_exclusive
from feedgauge.sources.schemas import FEED, MESSENGER

MONITORED_METRICS = {
    FEED: ("users", "views", "likes"),
    MESSENGER: ("users", "messages_sent"),
}
COUNT_METRICS = ("views", "likes", "messages_sent")
METRICS = ("users", *COUNT_METRICS)

SERIES_KEYS = ("service", "metric")
POINT_COLUMNS = (*SERIES_KEYS, "t15", "value")


def filter_monitoring_window(
    log: DataFrame, as_of: datetime, every: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the events for a check at `as_of`: those in completed intervals, strictly after the start of yesterday."""
    return filter_between_exclusive(
        log, floor_time(as_of, DAY) - DAY, floor_time(as_of, every)
    )


def aggregate_feed_intervals(
    feed: DataFrame, every: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute users, views, likes and CTR for each non-empty interval."""
    intervals = feed.groupBy(interval_start("time", every).alias("t15")).agg(
        users(), views(), likes()
    )
    return _with_time_labels(intervals.select("*", ctr()))


def aggregate_message_intervals(
    messages: DataFrame, every: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count senders and messages for each non-empty interval."""
    intervals = messages.groupBy(interval_start("time", every).alias("t15")).agg(
        users(), messages_sent()
    )
    return _with_time_labels(intervals)


def build_monitored_series(
    feed: DataFrame, messages: DataFrame, every: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Build the five monitored series, with one point per interval in which the service has events."""
    return unpivot_metrics(_aggregate_service_intervals(feed, messages, every))


def build_gap_filled_series(
    feed: DataFrame,
    messages: DataFrame,
    every: timedelta = QUARTER_HOUR,
    until: datetime | None = None,
    longest_gap: int | None = None,
) -> DataFrame:
    """Build the monitored series with gaps zero-filled and flagged ``is_empty``, so outages can be detected.

    Each series ends at its last event or at the last interval completed by `until`, whichever is later.
    If set, `longest_gap` limits the number of intervals filled per gap.
    """
    intervals = _aggregate_service_intervals(feed, messages, every).withColumn(
        "step", interval_number("t15", every)
    )
    end = (
        F.greatest("step", interval_number(F.lit(as_utc(until)), every) - 1)
        if until
        else None
    )
    filled = fill_gaps(
        intervals, ["service"], "step", last=end, zero=METRICS, longest_gap=longest_gap
    ).withColumns(
        {
            "t15": interval_start_from_number(F.col("step"), every),
            "is_empty": F.col("is_gap"),
        }
    )
    return unpivot_metrics(filled, "is_empty")


def unpivot_metrics(intervals: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the `METRICS` columns into one row per ``service``, ``t15`` and metric monitored for that service."""
    is_monitored = F.lit(False)
    for service, metrics in MONITORED_METRICS.items():
        is_monitored |= (F.col("service") == service) & F.col("metric").isin(*metrics)
    points = intervals.unpivot(
        ["service", "t15", *extra_cols], list(METRICS), "metric", "value"
    )
    return points.filter(is_monitored).select(*POINT_COLUMNS, *extra_cols)


def _aggregate_service_intervals(
    feed: DataFrame, messages: DataFrame, every: timedelta
) -> DataFrame:
    return both_logs(
        aggregate_feed_intervals(feed, every),
        aggregate_message_intervals(messages, every),
    )


def _with_time_labels(intervals: DataFrame) -> DataFrame:
    measures = intervals.drop("t15").columns
    return intervals.select(
        "t15",
        utc_day("t15").alias("day"),
        format_time_of_day("t15").alias("hm"),
        *measures
    )

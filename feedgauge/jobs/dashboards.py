"""Refresh the tables that back the three dashboards.

Each refresh writes its panel tables to the `output` directory, overwriting the previous results.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import ALL_DAYS, DateRange
from feedgauge.functions.measures import VOLUMES, sums
from feedgauge.jobs.arrivals import Mark, read_new_events
from feedgauge.operators import audience, feed_panels, today
from feedgauge.operators.selection import NO_FILTER, EventFilter, filter_by_date_range
from feedgauge.runtime import cached
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout, store_all
from feedgauge.sources.logs import Source, read_feed, read_messages

AUDIENCE_SKETCHES = TableLayout("service string, day date, sketch binary")

_ATTRIBUTES = (*feed_panels.DEMOGRAPHIC_DIMENSIONS, "source")
_USER_DAYS_LAYOUT = TableLayout(
    "day date, user_id bigint, gender int, age int, country string, os string, source string, "
    "events bigint, views bigint, likes bigint, time timestamp"
)
_HOURLY_LAYOUT = TableLayout("hour timestamp, views bigint, likes bigint")


def refresh_feed_dashboard(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    only: EventFilter = NO_FILTER,
    state: str | None = None,
) -> DataFrame:
    """Refresh the main feed dashboard, and return its headline metrics.

    Writes ``headline``, ``engagement``, ``active_users``, ``weekdays``, ``traffic_sources`` and
    ``demographics``. The date range and other filters in `only` apply to all panels. If a `state` directory is given,
    user-day and hourly aggregates are persisted there, and each refresh reads only newly ingested events.
    """
    log = read_feed(spark, feed)
    daily_df, hourly_df = (
        _update_activity_state(log, only, state)
        if state
        else _aggregate_activity(only.apply(log))
    )
    with cached(daily_df) as activity_df:
        panels = {
            "headline": feed_panels.headline(activity_df),
            "engagement": feed_panels.engagement(hourly_df),
            "active_users": audience.active_users(activity_df),
            "weekdays": feed_panels.weekdays(activity_df),
            "traffic_sources": feed_panels.traffic_sources(activity_df),
            "demographics": feed_panels.demographics(activity_df),
        }
        return store_all(spark, panels, output)["headline"]


def refresh_today_dashboard(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    as_of: datetime,
    only: EventFilter = NO_FILTER,
) -> DataFrame:
    """Refresh the operational dashboard, and return today's totals alongside yesterday's and last week's.

    Writes ``totals`` and ``intraday``.
    """
    periods = today.select_comparison_periods(only.apply(read_feed(spark, feed)), as_of)
    panels = {
        "totals": today.compute_period_totals(periods),
        "intraday": today.build_intraday_comparison(periods, as_of),
    }
    return store_all(spark, panels, output)["totals"]


def refresh_service_dashboard(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    output: str,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Refresh the feed and messenger dashboard, and return daily active users and activity totals.

    Writes ``daily`` and ``typical_user_day``.
    """
    logs = filter_by_date_range(read_feed(spark, feed), days), filter_by_date_range(
        read_messages(spark, messages), days
    )
    with cached(audience.aggregate_service_user_days(*logs)) as activity_df:
        panels = {
            "daily": audience.compute_daily_service_totals(activity_df),
            "typical_user_day": audience.typical_user_day(activity_df),
        }
        return store_all(spark, panels, output)["daily"]


def update_trailing_audiences(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    target: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate DAU and rolling 7-day and 30-day active users for each day from persisted daily sketches.

    Sketches are stored in the `target` directory. Each run merges in the events ingested since the previous run,
    regardless of event date. Merging is idempotent, so rows with an ingestion time after `as_of`
    (default: now) are counted but do not advance the watermark.
    """
    table = SnapshotTable(spark, target, AUDIENCE_SKETCHES)
    metadata = table.note()
    pending_logs = {}
    watermarks = {}
    for name, log in {
        "feed": read_feed(spark, feed),
        "messages": read_messages(spark, messages),
    }.items():
        watermark = Mark.noted(metadata, name)
        _, watermarks[name], is_complete, _ = read_new_events(
            log, watermark, before=as_of or datetime.now(UTC)
        )
        pending_logs[name] = (
            watermark.beyond(log, inclusive=True) if is_complete else log
        )
    table.commit(
        audience.merge_sketches(
            table.read().unionByName(audience.build_daily_sketches(**pending_logs))
        ),
        watermarks,
    )
    return audience.estimate_rolling_active_users(table.read())


def _aggregate_activity(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return feed_panels.aggregate_daily_activity(
        events_df, _ATTRIBUTES
    ), feed_panels.aggregate_hourly_activity(events_df)


def _update_activity_state(
    log: DataFrame, only: EventFilter, state: str
) -> tuple[DataFrame, DataFrame]:
    """Merge new events into the aggregates in `state`, and return the `_aggregate_activity` result for the full log."""
    daily_table = SnapshotTable(
        log.sparkSession, f"{state}/user_days", _USER_DAYS_LAYOUT
    )
    hourly_table = SnapshotTable(log.sparkSession, f"{state}/hours", _HOURLY_LAYOUT)
    version = daily_table.version()
    metadata = daily_table.note()
    batch = read_new_events(log, Mark.noted(metadata, "feed"))
    base_version = (
        version if batch.complete and metadata.get("only") == repr(only) else 0
    )
    new_daily_df, new_hourly_df = _aggregate_activity(
        only.apply(batch.events if base_version else log)
    )
    hourly_df = (
        hourly_table.read(base_version)
        .unionByName(new_hourly_df)
        .groupBy("hour")
        .agg(*sums("views", "likes"))
    )
    daily_groups = (
        daily_table.read(base_version)
        .unionByName(new_daily_df)
        .groupBy("day", "user_id", *_ATTRIBUTES)
    )
    hourly_table.commit(hourly_df, version=version + 1)
    daily_table.commit(
        daily_groups.agg(*sums(*VOLUMES), F.max("time").alias("time")),
        {"only": repr(only), "feed": batch.mark},
    )
    return daily_table.read(), hourly_table.read(version + 1)

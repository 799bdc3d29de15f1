"""Plans for the three dashboards and their individual panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange, as_utc
from feedgauge.jobs import dashboards as jobs
from feedgauge.operators import audience, feed_panels, today
from feedgauge.operators.saved_filters import compute_saved_filter_totals
from feedgauge.operators.selection import NO_FILTER, EventFilter, filter_by_date_range
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import DASHBOARD_TIME
from feedgauge.runtime import new_run_dir
from feedgauge.sources.logs import read_saved_filters


def feed_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    only: EventFilter = NO_FILTER,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the main dashboard's tables and return its headline metrics for every filter combination.

    Distinct user counts are not additive, so each combination of country, gender and OS is precomputed.
    """
    paths = {
        "output": output or new_run_dir(spark, "feed-dashboard"),
        "state": output and f"{output}/_state",
    }
    return jobs.refresh_feed_dashboard(
        spark, feed=Dataset(spark, data_dir).feed(), **paths, only=only
    )


def today_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DASHBOARD_TIME,
    only: EventFilter = NO_FILTER,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the operational dashboard's tables and return totals for today, yesterday and a week ago.

    All three days use the same time-of-day cutoff so that their totals are comparable.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "today-dashboard")
    return jobs.refresh_today_dashboard(
        spark, feed=feed, output=output, as_of=as_of, only=only
    )


def service_dashboard_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the cross-service dashboard's tables and return its daily active users and volumes."""
    output = output or new_run_dir(spark, "service-dashboard")
    return jobs.refresh_service_dashboard(
        spark, **Dataset(spark, data_dir).logs(), output=output
    )


def engagement_series(
    spark: SparkSession, data_dir: str, *, only: EventFilter = NO_FILTER
) -> DataFrame:
    """Compute the engagement panel: views, likes and CTR at every grain from hourly to all-time."""
    return feed_panels.engagement(
        feed_panels.aggregate_hourly_activity(
            _read_filtered_feed(spark, data_dir, only)
        )
    )


def active_users(
    spark: SparkSession, data_dir: str, *, only: EventFilter = NO_FILTER
) -> DataFrame:
    """Compute the audience panel: exact DAU, WAU, MAU and all-time user counts for the feed."""
    return audience.active_users(
        audience.user_days(_read_filtered_feed(spark, data_dir, only))
    )


def active_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 30-day active users from stored sketches, per service and combined.

    Exact rolling counts would read a month of events for every day.
    """
    target = f"{output or new_run_dir(spark, 'audience-sketches')}/sketches"
    return jobs.update_trailing_audiences(
        spark, **Dataset(spark, data_dir).logs(), target=target, as_of=as_of
    )


def weekday_activity(
    spark: SparkSession, data_dir: str, *, only: EventFilter = NO_FILTER
) -> DataFrame:
    """Count feed events and active users by day of the week."""
    return feed_panels.weekdays(
        feed_panels.aggregate_daily_activity(_read_filtered_feed(spark, data_dir, only))
    )


def traffic_sources(
    spark: SparkSession, data_dir: str, *, only: EventFilter = NO_FILTER
) -> DataFrame:
    """Compute the acquisition panel: active users and engagement per traffic source and period."""
    return feed_panels.traffic_sources(
        feed_panels.aggregate_daily_activity(
            _read_filtered_feed(spark, data_dir, only), ["source"]
        )
    )


def demographics(
    spark: SparkSession, data_dir: str, *, only: EventFilter = NO_FILTER
) -> DataFrame:
    """Break down feed users by gender, age, country and OS, counting each user once under their latest values."""
    return feed_panels.demographics(_read_filtered_feed(spark, data_dir, only))


def top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    only: EventFilter = NO_FILTER,
) -> DataFrame:
    """Return each day's most viewed posts, with their likes, distinct viewers and CTR."""
    return feed_panels.get_top_posts(_read_filtered_feed(spark, data_dir, only), count)


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events, views, likes, users, posts and CTR for each saved dashboard filter."""
    dataset = Dataset(spark, data_dir)
    return compute_saved_filter_totals(
        dataset.feed(), read_saved_filters(spark, dataset.path("dashboard_filters"))
    )


def today_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DASHBOARD_TIME,
    only: EventFilter = NO_FILTER,
) -> DataFrame:
    """Compute today's metrics up to `as_of`, overall and by source, reading only today's events."""
    feed = filter_by_date_range(
        _read_filtered_feed(spark, data_dir, only),
        DateRange(first=as_utc(as_of).date()),
    )
    return today.compute_period_totals(
        today.select_comparison_periods(feed, as_of)
    ).drop("period")


def intraday_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DASHBOARD_TIME,
    only: EventFilter = NO_FILTER,
) -> DataFrame:
    """Compare 15-minute event counts and running totals for today, yesterday and a week ago."""
    return today.build_intraday_comparison(
        today.select_comparison_periods(
            _read_filtered_feed(spark, data_dir, only), as_of
        ),
        as_of,
    )


def service_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users of the feed, the messenger, both services or only one, at each calendar grain."""
    return audience.compute_service_overlap(
        audience.aggregate_service_user_days(**Dataset(spark, data_dir).logs())
    )


def activity_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, likes and messages per day."""
    return audience.compute_daily_volumes(**Dataset(spark, data_dir).logs())


def typical_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median daily views, likes and messages per active user.

    Bots inflate the mean but not the median.
    """
    return audience.typical_user_day(
        audience.aggregate_service_user_days(**Dataset(spark, data_dir).logs())
    )


def _read_filtered_feed(
    spark: SparkSession, data_dir: str, only: EventFilter
) -> DataFrame:
    return only.apply(Dataset(spark, data_dir).feed())

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.functions.dates import DateRange
from feedgauge.jobs.dashboards import refresh_feed_dashboard, refresh_today_dashboard
from feedgauge.operators.saved_filters import compute_saved_filter_totals
from feedgauge.operators.selection import EventFilter, filter_by_ingestion_time
from feedgauge.plans import dashboards, dashboards_sql
from feedgauge.plans.dataset import Dataset
from tests.builders import at, view
from tests.compare import assert_matches_sql, collect_sorted_rows

FEED_PANELS = {
    "headline": dashboards_sql.HEADLINE,
    "engagement": dashboards_sql.ENGAGEMENT,
    "active_users": dashboards_sql.ACTIVE_USERS,
    "weekdays": dashboards_sql.WEEKDAYS,
    "traffic_sources": dashboards_sql.TRAFFIC_SOURCES,
    "demographics": dashboards_sql.DEMOGRAPHICS,
}


def test_refresh_with_date_filter_overwrites_every_feed_panel(spark, odd_dir, tmp_path):
    june_filter = EventFilter(days=DateRange(date(2023, 6, 1), date(2023, 6, 30)))
    dashboards.feed_dashboard_refresh(spark, odd_dir, output=str(tmp_path))
    dashboards.feed_dashboard_refresh(
        spark, odd_dir, output=str(tmp_path), only=june_filter
    )
    for panel, statement in FEED_PANELS.items():
        june_sql = f"WITH feed_actions AS (FROM main.feed_actions WHERE month(time) = 6) FROM ({statement})"
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{panel}"), june_sql, odd_dir)


def test_service_dashboard_writes_typical_user_day(spark, odd_dir, tmp_path):
    dashboards.service_dashboard_refresh(spark, odd_dir, output=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/typical_user_day")
    assert_matches_sql(stored, dashboards_sql.TYPICAL_USER_DAY, odd_dir)


def test_comparison_days_share_filter_and_cutoff_time(spark, build, tmp_path):
    times = [
        "2023-07-01 00:00",
        "2023-07-01 00:19",
        "2023-06-30 00:19",
        "2023-06-30 00:20",
        "2023-06-24 00:14",
    ]
    feed = build.feed(
        [view(time, post_id=post_id) for time in times for post_id in (1, 2)]
    )
    job_args = {"feed": feed, "output": str(tmp_path), "only": EventFilter(post_id=2)}

    assert refresh_today_dashboard(spark, **job_args, as_of=at("2023-07-01")).isEmpty()
    totals = refresh_today_dashboard(
        spark, **job_args, as_of=at("2023-07-01 00:20")
    ).filter(F.col("is_total"))

    assert collect_sorted_rows(totals.select("period", "events")) == [
        ("today", 2),
        ("week_ago", 1),
        ("yesterday", 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/intraday")) == [
        ("00:00", 1, 0, 1, 1, 0, 1),
        ("00:15", 1, 1, 0, 2, 1, 1),
    ]


def test_incremental_feed_dashboard_adds_new_events_to_totals(spark, odd_dir, tmp_path):
    feed = Dataset(spark, odd_dir).feed()
    cutoff = at("2023-06-20")
    for batch in (
        filter_by_ingestion_time(feed, before=cutoff),
        filter_by_ingestion_time(feed, since=cutoff),
    ):
        refresh_feed_dashboard(
            spark, feed=batch, output=str(tmp_path), state=f"{tmp_path}/state"
        )
    for panel, statement in FEED_PANELS.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{panel}"), statement, odd_dir
        )


@pytest.mark.parametrize(
    ("first", "step"), [(0, -1), (-100, 11)], ids=["one set", "several sets"]
)
def test_saved_filter_totals_are_independent_of_filter_ids(spark, odd_dir, first, step):
    dataset = Dataset(spark, odd_dir)
    filters = spark.read.parquet(dataset.path("dashboard_filters"))
    ids = sorted(row.filter_id for row in filters.collect())[:64]
    new_id = first + step * F.array_position(F.lit(ids), F.col("filter_id"))
    renumbered = filters.filter(F.col("filter_id").isin(ids)).withColumn(
        "filter_id", new_id
    )
    expected = compute_saved_filter_totals(dataset.feed(), filters).filter(
        F.col("filter_id").isin(ids)
    )
    assert collect_sorted_rows(
        compute_saved_filter_totals(dataset.feed(), renumbered)
    ) == collect_sorted_rows(expected.withColumn("filter_id", new_id))

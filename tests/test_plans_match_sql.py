"""Check that every plan expressible in SQL returns the same columns and rows as its reference query."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from feedgauge.plans import (
    anomalies,
    anomalies_sql,
    dashboards,
    dashboards_sql,
    experiments,
    experiments_sql,
    kpis,
    kpis_sql,
    loading,
    loading_sql,
    retention,
    retention_sql,
    slices,
    slices_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    slices.daily_slices_load: slices_sql.YESTERDAYS_SLICES,
    slices.daily_slices_backfill: slices_sql.ALL_SLICES,
    slices.daily_slices_late_correction: slices_sql.CORRECTED_SLICES,
    slices.feed_user_day: slices_sql.FEED_USER_DAYS,
    slices.message_user_day: slices_sql.MESSAGE_USER_DAYS,
    slices.user_day_activity: slices_sql.USER_DAY_ACTIVITY,
    slices.dimension_slices: slices_sql.ALL_SLICES,
    slices.dimension_slices_lossless: slices_sql.LOSSLESS_SLICES,
    slices.slices_reconciliation: slices_sql.RECONCILIATION,
    loading.feed_ingest: loading_sql.FEED_LINE_OUTCOMES,
    loading.message_ingest: loading_sql.MESSAGE_LINE_OUTCOMES,
    loading.event_log_audit: loading_sql.LOG_DEFECTS,
    loading.user_profile_upsert: loading_sql.USER_TABLE,
    loading.sql_extract: loading_sql.CAMPAIGN_WEEK_BY_OS,
    kpis.report_outbox_replay: kpis_sql.REPLAYED_REPORTS,
    kpis.daily_kpis: kpis_sql.REPORT_DAY_KPIS,
    kpis.kpi_trend: kpis_sql.KPI_TREND,
    kpis.kpi_comparison: kpis_sql.KPI_CHANGES,
    anomalies.alert_outbox_replay: anomalies_sql.REPLAYED_ALERTS,
    anomalies.refresh_interval_metrics: anomalies_sql.REFRESHED_SERIES,
    anomalies.feed_interval_metrics: anomalies_sql.FEED_INTERVALS,
    anomalies.message_interval_metrics: anomalies_sql.MESSAGE_INTERVALS,
    anomalies.iqr_anomalies: anomalies_sql.SCORED_POINTS,
    anomalies.latest_alerts: anomalies_sql.LATEST_ALERTS,
    anomalies.anomaly_history: anomalies_sql.ANOMALY_HISTORY,
    anomalies.outage_alerts: anomalies_sql.OUTAGE_ALERTS,
    anomalies.segment_alerts: anomalies_sql.SEGMENT_ALERTS,
    anomalies.alert_root_causes: anomalies_sql.ROOT_CAUSES,
    anomalies.detector_sweep: anomalies_sql.ALERTS_PER_SETTING,
    experiments.group_balance: experiments_sql.GROUP_BALANCE,
    experiments.user_ctr: experiments_sql.UNITS,
    experiments.group_summary: experiments_sql.GROUP_SUMMARY,
    experiments.welch_ttest: experiments_sql.WELCH_ON_CTR,
    experiments.mann_whitney: experiments_sql.MANN_WHITNEY_ON_CTR,
    experiments.smoothed_ctr: experiments_sql.SMOOTHED_CTR,
    experiments.smoothed_ctr_test: experiments_sql.WELCH_ON_SMOOTHED_CTR,
    experiments.bucket_ctr: experiments_sql.BUCKETS,
    experiments.bucket_tests: experiments_sql.TESTS_ON_BUCKETS,
    experiments.linearized_likes: experiments_sql.LINEARIZED_LIKES,
    experiments.linearized_test: experiments_sql.WELCH_ON_LINEARIZED_LIKES,
    experiments.experiment_batch_tests: experiments_sql.WELCH_PER_EXPERIMENT,
    experiments.segment_ab_tests: experiments_sql.WELCH_PER_SEGMENT,
    experiments.cumulative_ab_test: experiments_sql.WELCH_AFTER_EACH_DAY,
    experiments.metric_histogram: experiments_sql.METRIC_HISTOGRAMS,
    experiments.ctr_by_profile: experiments_sql.PROFILE_POINTS,
    experiments.segment_box_stats: experiments_sql.BOX_PLOTS,
    experiments.ctr_by_age_gender: experiments_sql.CTR_BY_AGE_AND_GENDER,
    retention.cohort_activity: retention_sql.COHORT_ACTIVITY,
    retention.retention_rates: retention_sql.RETENTION_RATES,
    retention.retention_matrix: retention_sql.RETENTION_MATRIX,
    retention.retention_gap_by_cohort: retention_sql.GAP_BY_COHORT,
    retention.retention_gap_overall: retention_sql.OVERALL_GAP,
    retention.weekly_service_retention: retention_sql.WEEKLY_RETENTION,
    retention.audience_churn: retention_sql.AUDIENCE_CHURN,
    retention.audience_composition: retention_sql.AUDIENCE_COMPOSITION,
    retention.campaign_cohort_quality: retention_sql.CAMPAIGN_RETENTION,
    retention.campaign_active_days: retention_sql.CAMPAIGN_ACTIVE_DAYS,
    retention.audience_drop_breakdown: retention_sql.SEGMENT_LOSSES,
    retention.audience_drop_users: retention_sql.MISSING_USERS,
    dashboards.feed_dashboard_refresh: dashboards_sql.HEADLINE,
    dashboards.today_dashboard_refresh: dashboards_sql.PERIOD_TOTALS,
    dashboards.service_dashboard_refresh: dashboards_sql.DAILY_SERVICE_TOTALS,
    dashboards.engagement_series: dashboards_sql.ENGAGEMENT,
    dashboards.active_users: dashboards_sql.ACTIVE_USERS,
    dashboards.weekday_activity: dashboards_sql.WEEKDAYS,
    dashboards.traffic_sources: dashboards_sql.TRAFFIC_SOURCES,
    dashboards.demographics: dashboards_sql.DEMOGRAPHICS,
    dashboards.top_posts: dashboards_sql.TOP_POSTS,
    dashboards.filter_events: dashboards_sql.SAVED_FILTER_TOTALS,
    dashboards.today_totals: dashboards_sql.TODAYS_TOTALS,
    dashboards.intraday_comparison: dashboards_sql.INTRADAY_EVENTS,
    dashboards.service_audience: dashboards_sql.SERVICE_OVERLAP,
    dashboards.activity_intensity: dashboards_sql.DAILY_VOLUMES,
    dashboards.typical_user_day: dashboards_sql.TYPICAL_USER_DAY,
    streams.stream_feed_ingest: streams_sql.LINES_PER_FILE_AND_STATUS,
    streams.stream_interval_metrics: streams_sql.CLOSED_POINTS,
    streams.stream_alerts: streams_sql.LIVE_ALERTS,
    streams.stream_silence_alerts: streams_sql.SILENCES,
    # Sketches are exact for tables of these sizes.
    streams.stream_today_dashboard: streams_sql.EXACT_FILTER_PERIODS,
    streams.stream_service_audience: streams_sql.DAILY_OVERLAP,
    streams.stream_experiment_summary: experiments_sql.GROUP_MOMENTS,
    streams.stream_new_users: streams_sql.NEW_USERS,
}

# Spark session config for each dataset. The edge-case ("odd") dataset also uses a time zone far from
# UTC and forces the join strategies normally reserved for large tables.
SETTINGS = {
    "small": {},
    "odd": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "0",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons in a thread pool, since a single query on small tables leaves most cores idle."""

    def run_comparison(plan: Callable, tables: str, folder: str) -> int:
        session = spark.newSession()
        for key, value in SETTINGS[tables].items():
            session.conf.set(key, value)
        return assert_matches_sql(plan(session, folder), STATEMENTS[plan], folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["plan"], case["tables"]): pool.submit(
            run_comparison,
            **case,
            folder=request.getfixturevalue(f"{case['tables']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("plan", STATEMENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan, tables):
    row_count = comparisons[plan, tables].result()
    assert row_count > 0 or tables == "empty"

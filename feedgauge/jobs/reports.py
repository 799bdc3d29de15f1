"""Publish the daily KPI report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import DateRange
from feedgauge.operators.kpis import (
    REPORT_DAYS,
    compute_daily_kpis,
    build_kpi_trend,
    build_report_lines,
)
from feedgauge.operators.notifications import (
    KPI_REPORT,
    REPLAYED_REPORT,
    build_headline_messages,
    build_report_messages,
)
from feedgauge.operators.replay import REPORT_METRICS, replay_reports
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.runtime import checkpoint
from feedgauge.sinks.outbox import Outbox
from feedgauge.sinks.tables import TableLayout, open_table
from feedgauge.sources.logs import Source, read_feed, read_job_runs

REPORT_CHARTS = TableLayout(
    "report_day date, metric string, day date, day_label string, value double",
    key=("report_day", "metric", "day"),
    partition_by="report_day",
)


def publish_kpi_report(
    spark: SparkSession,
    *,
    feed: Source,
    outbox: str,
    charts: str,
    as_of: date,
    approximate: bool = False,
) -> DataFrame:
    """Publish the previous day's six feed metrics as one message, and return the report lines.

    The eight days of chart data are written first, so they are available to the outbox consumer. Publishing is
    idempotent per day. If `approximate` is set, user and post counts are estimated to avoid
    shuffling ids.
    """
    days = DateRange.before(as_of, REPORT_DAYS)
    kpis = checkpoint(
        compute_daily_kpis(
            filter_by_date_range(read_feed(spark, feed), days), approximate
        )
    )
    trend = build_kpi_trend(kpis).withColumn("report_day", F.lit(days.last))
    open_table(spark, charts, REPORT_CHARTS).append_missing(trend, [days.last])
    report_lines = build_report_lines(kpis, days.last)
    Outbox(spark, outbox, KPI_REPORT).publish(build_report_messages(report_lines))
    return report_lines


def replay_kpi_reports(
    spark: SparkSession, *, feed: Source, job_runs: Source, outbox: str
) -> DataFrame:
    """Publish each day's report as of its first scheduled run, and measure the late-arriving data it missed."""
    reports = checkpoint(
        replay_reports(read_feed(spark, feed), read_job_runs(spark, job_runs))
    )
    reported_metrics = reports.select("day", "run_id", *REPORT_METRICS)
    report_outbox = Outbox(spark, outbox, REPLAYED_REPORT)
    report_outbox.publish(build_headline_messages(reported_metrics))
    missed_columns = [
        (F.col(f"complete_{metric}") - F.col(metric)).alias(f"missed_{metric}")
        for metric in REPORT_METRICS
    ]
    return (
        report_outbox.details(reported_metrics.schema)
        .join(reports.drop("run_id", *REPORT_METRICS), "day")
        .select("day", "run_id", "runs", *REPORT_METRICS, *missed_columns)
    )

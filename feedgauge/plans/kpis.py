"""Plans for the daily KPI report and its underlying tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DAY, DateRange
from feedgauge.jobs.reports import publish_kpi_report, replay_kpi_reports
from feedgauge.operators import kpis
from feedgauge.operators.notifications import build_report_messages
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import TODAY
from feedgauge.runtime import new_run_dir


def daily_kpi_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    approximate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Publish the previous day's feed KPI report to the outbox and return its six lines.

    Each metric includes its day-over-day and week-over-week change, which makes it easy to spot an unusual
    day.
    """
    output = output or new_run_dir(spark, "kpi-report")
    feed = Dataset(spark, data_dir).feed()
    targets = {"outbox": f"{output}/outbox", "charts": f"{output}/report_charts"}
    return publish_kpi_report(
        spark, feed=feed, **targets, as_of=as_of, approximate=approximate
    )


def report_outbox_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay each past KPI report as of its run time and measure the undercount caused by late-arriving events.

    This shows whether the report is scheduled late enough to include most of the reporting day's events.
    """
    dataset = Dataset(spark, data_dir)
    outbox = f"{output or new_run_dir(spark, 'report-replay')}/outbox"
    return replay_kpi_reports(
        spark, feed=dataset.feed(), job_runs=dataset.path("job_runs"), outbox=outbox
    )


def kpi_report(spark: SparkSession, data_dir: str, *, as_of: date = TODAY) -> DataFrame:
    """Preview the text of the daily KPI report without publishing it."""
    lines = kpis.build_report_lines(
        _compute_report_kpis(spark, data_dir, as_of), as_of - DAY
    )
    return build_report_messages(lines).select("day", "text")


def daily_kpis(spark: SparkSession, data_dir: str, *, as_of: date = TODAY) -> DataFrame:
    """Compute exact daily posts, views, likes, CTR and DAU for the eight-day report window, with chart labels."""
    return kpis.with_chart_labels(_compute_report_kpis(spark, data_dir, as_of))


def kpi_trend(spark: SparkSession, data_dir: str, *, as_of: date = TODAY) -> DataFrame:
    """Return the report's chart data in long format: daily views, likes, CTR percentage and DAU."""
    return kpis.build_kpi_trend(_compute_report_kpis(spark, data_dir, as_of))


def daily_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs over the full history, with approximate distinct counts of users and posts.

    Sketches avoid shuffling IDs, which keeps long histories cheap to process.
    """
    return kpis.compute_daily_kpis(Dataset(spark, data_dir).feed(), approximate=True)


def kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six report metrics for every day, with day-over-day and week-over-week changes.

    This provides a baseline for normal variation.
    """
    return kpis.compare_kpis(kpis.compute_daily_kpis(Dataset(spark, data_dir).feed()))


def _compute_report_kpis(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return kpis.compute_daily_kpis(
        filter_by_date_range(
            Dataset(spark, data_dir).feed(), DateRange.before(as_of, kpis.REPORT_DAYS)
        )
    )

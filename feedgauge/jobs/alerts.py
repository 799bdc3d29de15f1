"""Monitor the 15-minute time series: detect anomalies, maintain the series table, and replay past checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAY, as_utc, utc_day
from feedgauge.operators.anomalies import (
    ALERT_COLUMNS,
    DEFAULT_DETECTOR,
    Detector,
    alert_charts,
    get_latest_alerts,
)
from feedgauge.operators.notifications import (
    ANOMALY_ALERT,
    REPLAYED_ALERT,
    Links,
    build_alert_messages,
)
from feedgauge.operators.replay import replay_alerts
from feedgauge.operators.selection import (
    in_time_range,
    filter_by_ingestion_time,
    filter_as_of,
)
from feedgauge.operators.series import (
    POINT_COLUMNS,
    build_gap_filled_series,
    filter_monitoring_window,
    build_monitored_series,
)
from feedgauge.runtime import checkpoint
from feedgauge.sinks.outbox import Outbox
from feedgauge.sinks.tables import TableLayout, open_table
from feedgauge.sources.logs import Source, read_feed, read_job_runs, read_messages

SERIES = TableLayout(
    "day date, service string, metric string, t15 timestamp, value bigint",
    partition_by="day",
)

ALERT_CHARTS = TableLayout(
    "day date, service string, metric string, alert_t15 timestamp, t15 timestamp, value bigint, "
    "low double, up double, is_alert boolean",
    key=("service", "metric", "alert_t15", "t15"),
    partition_by="day",
)


def check_anomalies(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    outbox: str,
    charts: str,
    as_of: datetime,
    links: Links | None = None,
    detector: Detector = DEFAULT_DETECTOR,
    fill_gaps: bool = False,
) -> DataFrame:
    """Publish an alert for each monitored series whose latest complete 15-minute interval is anomalous.

    Returns this run's alerts with a ``message`` column. Chart data is written before its alert is published, and
    alerts already in the outbox are not republished. With `fill_gaps`, intervals with no events are
    zero-filled so that a full outage also triggers an alert.
    """
    logs = [
        filter_monitoring_window(log, as_of)
        for log in (read_feed(spark, feed), read_messages(spark, messages))
    ]
    series_df = (
        build_gap_filled_series(*logs, until=as_of)
        if fill_gaps
        else build_monitored_series(*logs)
    )
    scored_df = checkpoint(detector.score(series_df, centered=True))
    charts_df = alert_charts(scored_df).withColumn("day", utc_day("alert_t15"))
    open_table(spark, charts, ALERT_CHARTS).append_missing(
        charts_df, _get_monitored_days(as_of)
    )
    alerts_df = build_alert_messages(get_latest_alerts(scored_df), links)
    Outbox(spark, outbox, ANOMALY_ALERT).publish(alerts_df)
    return alerts_df.select(*ALERT_COLUMNS, F.col("text").alias("message"))


def load_series(
    spark: SparkSession, *, feed: Source, messages: Source, target: str, as_of: datetime
) -> DataFrame:
    """Load the series table from all events whose event time and ingestion time are before `as_of`."""
    logs = [
        filter_by_ingestion_time(log, before=as_of).filter(
            in_time_range(log, None, as_of)
        )
        for log in (read_feed(spark, feed), read_messages(spark, messages))
    ]
    table = open_table(spark, target, SERIES)
    table.replace_partitions(_with_day_column(build_monitored_series(*logs)))
    return table.read().select(*POINT_COLUMNS)


def refresh_series(
    spark: SparkSession, *, feed: Source, messages: Source, target: str, as_of: datetime
) -> DataFrame:
    """Recompute yesterday's and today's partitions of the series table to include late-arriving events.

    Earlier partitions are unchanged. Returns the full table.
    """
    logs = [
        filter_monitoring_window(filter_as_of(log, as_of), as_of)
        for log in (read_feed(spark, feed), read_messages(spark, messages))
    ]
    table = open_table(spark, target, SERIES)
    table.replace_partitions(
        _with_day_column(build_monitored_series(*logs)),
        covering=_get_monitored_days(as_of),
    )
    return table.read().select(*POINT_COLUMNS)


def replay_anomaly_checks(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    job_runs: Source,
    outbox: str,
    links: Links | None = None,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Replay all scheduled checks, publish each alert once, and return the alerts in the outbox."""
    logs = read_feed(spark, feed), read_messages(spark, messages)
    alerts_df = replay_alerts(*logs, read_job_runs(spark, job_runs), detector)
    alert_outbox = Outbox(spark, outbox, REPLAYED_ALERT)
    alert_outbox.publish(build_alert_messages(alerts_df, links))
    return alert_outbox.details(alerts_df.drop("change_pct").schema)


def _get_monitored_days(as_of: datetime) -> list[date]:
    today = as_utc(as_of).date()
    return [today - DAY, today]


def _with_day_column(series_df: DataFrame) -> DataFrame:
    return series_df.withColumn("day", utc_day("t15"))

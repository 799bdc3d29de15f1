"""Plans for the 15-minute time series and their anomaly alerts."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.jobs.alerts import (
    check_anomalies,
    load_series,
    refresh_series,
    replay_anomaly_checks,
)
from feedgauge.operators import anomalies, notifications, series
from feedgauge.operators.anomalies import DEFAULT_DETECTOR, Detector
from feedgauge.operators.notifications import Links
from feedgauge.operators.root_causes import CAUSE_DIMENSIONS, find_root_causes
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import CHECK_TIME, DASHBOARD_LINKS, SERIES_LOAD_TIME
from feedgauge.runtime import new_run_dir


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CHECK_TIME,
    links: Links = DASHBOARD_LINKS,
    output: str | None = None,
) -> DataFrame:
    """Check the last completed 15-minute interval and write an alert to the outbox for each anomalous series.

    When scheduled every 15 minutes, this notifies the team while an incident is still in progress.
    """
    output = output or new_run_dir(spark, "anomaly-check")
    output_paths = {"outbox": f"{output}/outbox", "charts": f"{output}/alert_charts"}
    return check_anomalies(
        spark,
        **Dataset(spark, data_dir).logs(),
        **output_paths,
        as_of=as_of,
        links=links,
    )


def alert_outbox_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay past scheduled checks and return each alert with the first run that raised it.

    Each run reads only events ingested by its start time, so the result reflects missed runs, retries and late events.
    """
    dataset = Dataset(spark, data_dir)
    outbox = f"{output or new_run_dir(spark, 'alert-replay')}/outbox"
    return replay_anomaly_checks(
        spark, **dataset.logs(), job_runs=dataset.path("job_runs"), outbox=outbox
    )


def refresh_interval_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_at: datetime = SERIES_LOAD_TIME,
    as_of: datetime = CHECK_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run an initial load at `loaded_at`, refresh the last two days at `as_of`, and return the stored series.

    The incremental refresh applies late events to recent points without recomputing the full history.
    """
    target = f"{output or new_run_dir(spark, 'series')}/series"
    logs = Dataset(spark, data_dir).logs()
    load_series(spark, **logs, target=target, as_of=loaded_at)
    return refresh_series(spark, **logs, target=target, as_of=as_of)


def feed_interval_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Compute feed users, views, likes and CTR per completed 15-minute interval in the two-day monitoring window."""
    return series.aggregate_feed_intervals(
        series.filter_monitoring_window(Dataset(spark, data_dir).feed(), as_of)
    )


def message_interval_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Count senders and messages per completed 15-minute interval in the two-day monitoring window."""
    return series.aggregate_message_intervals(
        series.filter_monitoring_window(Dataset(spark, data_dir).messages(), as_of)
    )


def iqr_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CHECK_TIME,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return the quartiles, bounds, percent change and alert flag for every point from yesterday and today.

    Plot the result to see why a point did or did not trigger an alert.
    """
    return _score_series(spark, data_dir, as_of, detector).select(
        *series.POINT_COLUMNS,
        "q25",
        "q75",
        (F.col("q75") - F.col("q25")).alias("iqr"),
        "low",
        "up",
        "is_out",
        F.abs("change_pct").alias("diff"),
        "is_alert",
        "is_latest",
    )


def latest_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CHECK_TIME,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return the alerts that a check at `as_of` would raise, without publishing them."""
    return anomalies.get_latest_alerts(_score_series(spark, data_dir, as_of, detector))


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CHECK_TIME,
    links: Links = DASHBOARD_LINKS,
) -> DataFrame:
    """Preview the outbox messages for a check at `as_of`."""
    messages = notifications.build_alert_messages(
        latest_alerts(spark, data_dir, as_of=as_of), links
    )
    return messages.select("dedup_key", "event_time", "text")


def anomaly_history(
    spark: SparkSession, data_dir: str, *, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return all historical anomalies, scored with both a trailing (live) and a centered window.

    A mismatch between the two flags indicates a false positive or a missed incident in live alerting.
    """
    return anomalies.get_anomaly_history(
        series.build_monitored_series(**Dataset(spark, data_dir).logs()), detector
    )


def outage_alerts(
    spark: SparkSession, data_dir: str, *, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return all historical alerts, treating empty 15-minute intervals as zero.

    A service that is down writes no events, so without gap filling there is no point to alert on.
    """
    # Once the detector's lookback contains only zeros, further zeros neither alert nor affect later scores. Skipping
    # them prevents a single event with an outlier timestamp from generating millions of points.
    points = series.build_gap_filled_series(
        **Dataset(spark, data_dir).logs(), longest_gap=detector.memory
    )
    scored = detector.score(points)
    return scored.filter("is_alert").select(
        *series.POINT_COLUMNS, "previous", "low", "up", "is_empty"
    )


def segment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = anomalies.SEGMENT_DIMENSIONS,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return all historical alerts on user counts per country, city, OS or source.

    An outage in one city barely affects the total, but stands out in that city's series.
    """
    points = anomalies.build_segment_series(Dataset(spark, data_dir).feed(), dimensions)
    scored = detector.score(points, anomalies.SEGMENT_KEYS)
    return scored.filter("is_alert").select(*points.columns, "previous", "low", "up")


def alert_root_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = CAUSE_DIMENSIONS,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Find the country, city, OS, source and account that contributed most to each historical alert.

    This distinguishes a bot traffic spike from a regional outage without opening a dashboard.
    """
    return find_root_causes(
        **Dataset(spark, data_dir).logs(), dimensions=dimensions, detector=detector
    )


def detector_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[float] = (1.5, 2.5, 4.0),
    windows: Sequence[int] = (5, 7, 11),
    min_changes: Sequence[int] = (0, 25, 50),
) -> DataFrame:
    """Backtest each combination of detector parameters and count the alerts it would have raised.

    Use the result to choose parameters that keep the alert volume manageable.
    """
    detectors = [Detector(*params) for params in product(factors, windows, min_changes)]
    return anomalies.sweep_detectors(
        series.build_monitored_series(**Dataset(spark, data_dir).logs()), detectors
    )


def _score_series(
    spark: SparkSession, data_dir: str, as_of: datetime, detector: Detector
) -> DataFrame:
    logs = [
        series.filter_monitoring_window(log, as_of)
        for log in Dataset(spark, data_dir).logs().values()
    ]
    return detector.score(series.build_monitored_series(*logs), centered=True)

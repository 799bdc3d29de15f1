"""Reconstruct the point-in-time output of past scheduled runs from the events visible to each run.

Rerunning each job would scan the logs once per run. Instead, the logs are aggregated once into a
version history of each metric as late events arrived, and each run is joined to the versions it saw.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    DAY,
    QUARTER_HOUR,
    interval_start_from_number,
    interval_number,
    interval_start,
    utc_midnight,
    utc_day,
)
from feedgauge.functions.measures import LIKE, VIEW, likes, messages_sent, sums, views
from feedgauge.operators.anomalies import DEFAULT_DETECTOR, Detector
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.selection import both_logs
from feedgauge.operators.series import (
    COUNT_METRICS,
    METRICS,
    SERIES_KEYS,
    unpivot_metrics,
)

# Job names used by the scheduler.
ALERT_JOB = "anomaly_check"
REPORT_JOB = "kpi_report"

REPORT_METRICS = ("dau", "views", "likes")

# Timestamps at which an event becomes visible to same-day and next-day runs.
_VISIBILITY_COLUMNS = ("seen_same_day", "seen_next_day")


def replay_alerts(
    feed: DataFrame,
    messages: DataFrame,
    job_runs: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Reconstruct every alert raised by the scheduled checks, with values from the first run that raised it.

    A run reads the events ingested by its start time, from yesterday's midnight (exclusive) through
    its last closed 15-minute interval, and evaluates the latest point of each series.
    """
    runs = job_runs.filter(F.col("job") == ALERT_JOB).select(
        "run_id", "started_at", _slot("started_at").alias("slot")
    )
    versions = _build_interval_versions(
        _compute_metric_increments(
            _with_visibility_times(both_logs(feed, messages), runs)
        ),
        detector.memory + 1,
    )
    visible_versions = (
        versions.withColumn(
            "slot", F.explode(F.sequence(_slot("valid_from"), _slot("valid_until")))
        )
        .join(runs, "slot")
        .filter(
            (F.col("valid_from") <= F.col("started_at"))
            & (F.col("started_at") < F.col("valid_until"))
        )
    )
    scored = detector.score(
        unpivot_metrics(visible_versions, "run_id", "started_at"),
        keys=("run_id", *SERIES_KEYS),
    )
    alert_cols = ("run_id", "value", "previous", "change_pct")
    return (
        scored.filter(F.col("is_latest") & F.col("is_alert"))
        .groupBy(*SERIES_KEYS, "t15")
        .agg(F.min(F.struct("started_at", *alert_cols)).alias("first"))
        .select(*SERIES_KEYS, "t15", *[f"first.{name}" for name in alert_cols])
    )


def replay_reports(feed: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return each report date's run count, metrics as of its first run, and current ``complete_`` metrics."""
    first_runs = (
        job_runs.filter(F.col("job") == REPORT_JOB)
        .groupBy(F.date_sub(utc_day("started_at"), 1).alias("day"))
        .agg(
            F.min(F.struct("started_at", "run_id")).alias("first"),
            F.count("*").alias("runs"),
        )
        .select("day", "first.*", "runs")
    )
    is_on_time = F.col("ingested_at") <= F.col("started_at")
    has_user_id = F.col("user_id").isNotNull()
    metric_cols = [*REPORT_METRICS, *[f"complete_{name}" for name in REPORT_METRICS]]
    daily_metrics = (
        feed.withColumn("day", utc_day())
        # Safe to broadcast: one row per calendar day.
        .join(F.broadcast(first_runs), "day")
        .groupBy("day", "user_id")
        .agg(
            F.max(has_user_id & is_on_time).cast("long").alias("dau"),
            F.count_if(is_on_time & (F.col("action") == VIEW)).alias("views"),
            F.count_if(is_on_time & (F.col("action") == LIKE)).alias("likes"),
            has_user_id.cast("long").alias("complete_dau"),
            views().alias("complete_views"),
            likes().alias("complete_likes"),
        )
        .groupBy("day")
        .agg(*sums(*metric_cols))
    )
    return (
        first_runs.drop("started_at")
        .join(daily_metrics, "day", "left")
        .fillna(0, metric_cols)
    )


def _slot(timestamp: Column | str) -> Column:
    return interval_number(timestamp, QUARTER_HOUR)


def _with_visibility_times(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``t15`` and `_VISIBILITY_COLUMNS`. An event is visible once it is ingested and its interval has closed.

    Late arrival times are rounded up to the next run start or 15-minute boundary. This does not change what
    any run sees, and bounds the number of versions by the schedule regardless of how many events are late.
    """
    interval_end = interval_start_from_number(_slot("time") + 1, QUARTER_HOUR)
    arrival = F.col("arrival")
    arrivals = events.withColumn(
        "arrival", F.greatest("ingested_at", interval_end)
    ).withColumn("slot", _slot(arrival))
    run_starts = runs.groupBy("slot").agg(F.collect_set("started_at").alias("starts"))
    next_run = F.array_min(F.filter("starts", lambda start: start >= arrival))
    next_slot = interval_start_from_number(F.col("slot") + 1, QUARTER_HOUR)
    visible_at = F.when(arrival == interval_end, interval_end).otherwise(
        F.coalesce(next_run, next_slot)
    )
    # The lookback of next-day runs has an exclusive lower bound, so they miss events at exactly midnight.
    after_midnight = F.col("time") > interval_start("time", DAY)
    return (
        lookup_join(arrivals, run_starts, ["slot"], "left")
        .withColumns({"t15": interval_start(), "seen_same_day": visible_at})
        .withColumn("seen_next_day", F.when(after_midnight, F.col("seen_same_day")))
    )


def _compute_metric_increments(events: DataFrame) -> DataFrame:
    """Compute each interval's metric increments per ``run_day`` and ``seen_at``.

    An event increments the counts when it becomes visible. A user is counted when their first event does.
    """
    interval_keys = ["service", "t15"]
    grouped_by_visibility = F.grouping("seen") == 0
    count_exprs = dict(
        zip(COUNT_METRICS, (views(), likes(), messages_sent()), strict=True)
    )
    run_day = F.date_add(utc_day("t15"), F.col("days_later"))
    return (
        events.withColumn("seen", F.struct(*_VISIBILITY_COLUMNS))
        .groupingSets(
            [[*interval_keys, "seen"], [*interval_keys, "user_id"]],
            *interval_keys,
            "seen",
            "user_id",
        )
        .agg(
            F.array([F.min(name) for name in _VISIBILITY_COLUMNS]).alias("first_seen"),
            F.col("user_id").isNotNull().cast("int").alias("users"),
            *[
                F.when(grouped_by_visibility, expr).alias(name)
                for name, expr in count_exprs.items()
            ],
        )
        .select("*", F.posexplode("first_seen").alias("days_later", "seen_at"))
        .filter(utc_day("seen_at") <= run_day)
        .withColumns(
            {
                "run_day": run_day,
                "seen_at": F.greatest("seen_at", utc_midnight(run_day)),
            }
        )
        .groupBy("service", "run_day", "t15", "seen_at")
        .agg(*sums(*METRICS))
    )


def _build_interval_versions(increments: DataFrame, window_size: int) -> DataFrame:
    """Build each interval's versions, valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).

    An interval expires once `window_size` later intervals are visible, so each run is joined to
    roughly that many intervals instead of its entire visible history.
    """
    interval_window = Window.partitionBy("service", "run_day", "t15").orderBy("seen_at")
    # Repartition once so that all the windows below share a single shuffle.
    versions = increments.repartition("service", "run_day").select(
        "service",
        "run_day",
        "t15",
        "seen_at",
        (F.row_number().over(interval_window) == 1).alias("is_first"),
        F.lead("seen_at").over(interval_window).alias("revised_at"),
        *[F.sum(name).over(interval_window).alias(name) for name in METRICS],
    )
    lookahead_window = (
        Window.partitionBy("service", "run_day", "is_first")
        .orderBy("t15")
        .rowsBetween(1, window_size)
    )
    is_superseded = F.col("is_first") & (
        F.count("*").over(lookahead_window) == window_size
    )
    day_end = utc_midnight(F.date_add("run_day", 1))
    return (
        versions.withColumn(
            "displaced_at",
            F.when(is_superseded, F.max("seen_at").over(lookahead_window)),
        )
        .withColumn(
            "valid_until",
            F.least(
                "revised_at", F.first("displaced_at").over(interval_window), day_end
            ),
        )
        .withColumnRenamed("seen_at", "valid_from")
        .filter(F.col("valid_from") < F.col("valid_until"))
    )

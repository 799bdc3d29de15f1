"""Plans that run the streaming jobs by replaying stored tables.

Each plan replays the tables in batches, in arrival order. The job is started for each batch and stops
once it has processed all available input, so every batch after the first also resumes from stored state.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange
from feedgauge.operators.notifications import ANOMALY_ALERT, SILENCE_ALERT
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import DASHBOARD_LINKS, TEST_WEEK
from feedgauge.runtime import new_run_dir
from feedgauge.sinks.outbox import Outbox
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sources.exports import read_lines
from feedgauge.sources.logs import open_stream, read_clock_ticks
from feedgauge.streaming import summaries
from feedgauge.streaming.alerts import (
    HEARTBEAT_COLUMNS,
    start_alerts,
    start_heartbeats,
    start_silence_alerts,
)
from feedgauge.streaming.dashboard import (
    DASHBOARD_COLUMNS,
    METRICS_LAYOUT,
    start_today_dashboard,
)
from feedgauge.streaming.ingest import FILE_COUNTS_LAYOUT, start_feed_ingest
from feedgauge.streaming.queries import await_queries
from feedgauge.streaming.replay import NUM_REPLAY_BATCHES, replay_tables
from feedgauge.streaming.series import (
    POINT_SCHEMA,
    SERIES_COLUMNS,
    read_points,
    get_series_folders,
    start_series,
)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Ingest feed exports as they arrive and return line counts per file and status.

    The counts show immediately when a collector starts sending malformed lines.
    """
    run_dir = new_run_dir(spark, "live-ingest")
    paths = {
        name: f"{run_dir}/{name}" for name in ("target", "quarantine", "tally", "state")
    }
    lines_df = read_lines(spark, Dataset(spark, data_dir).path("feed_lines"))
    for input_dirs in replay_tables(
        {"lines": lines_df}, lines_df.columns, run_dir, deliveries, order="line_id"
    ):
        await_queries(start_feed_ingest(spark, **input_dirs, **paths))
    return SnapshotTable(spark, paths["tally"], FILE_COUNTS_LAYOUT).read()


def stream_interval_metrics(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Stream the monitored time series, emitting each point once, when its 15-minute window is finalized."""
    run_dir = new_run_dir(spark, "live-series")
    series_dir = f"{run_dir}/series"
    for input_dirs in replay_tables(
        Dataset(spark, data_dir).logs(), SERIES_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            *start_series(
                spark, **input_dirs, target=series_dir, state=f"{run_dir}/state"
            )
        )
    return read_points(spark, get_series_folders(series_dir))


def stream_alerts(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Stream anomaly alerts for finalized windows, without a scheduler or rescanning the logs."""
    run_dir = new_run_dir(spark, "live-alerts")
    target = f"{run_dir}/series"
    outbox = f"{run_dir}/outbox"
    for input_dirs in replay_tables(
        Dataset(spark, data_dir).logs(), SERIES_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            *start_series(
                spark, **input_dirs, target=target, state=f"{run_dir}/series_state"
            )
        )
        await_queries(
            start_alerts(
                spark,
                series=target,
                outbox=outbox,
                state=f"{run_dir}/state",
                links=DASHBOARD_LINKS,
            )
        )
    return Outbox(spark, outbox, ANOMALY_ALERT).details(
        f"{POINT_SCHEMA}, previous bigint, low double, up double"
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Alert once each time a service has no on-time events for 30 minutes, including at the end of the logs.

    Recorded clock ticks are replayed with the logs, so a gap is detected even if no later event arrives.
    """
    run_dir = new_run_dir(spark, "live-silence")
    dataset = Dataset(spark, data_dir)
    heartbeat_dir = f"{run_dir}/heartbeats"
    outbox = f"{run_dir}/outbox"
    ticks_df = read_clock_ticks(spark, dataset.path("clock_ticks"))
    ticks_df = ticks_df.select(
        [ticks_df.tick_at.alias(name) for name in HEARTBEAT_COLUMNS]
    )
    alert_args = {
        "heartbeats": heartbeat_dir,
        "outbox": outbox,
        "state": f"{run_dir}/state",
        "links": DASHBOARD_LINKS,
    }
    for input_dirs in replay_tables(
        {**dataset.logs(), "clock": ticks_df}, HEARTBEAT_COLUMNS, run_dir, deliveries
    ):
        sources = {
            **input_dirs,
            "clock": open_stream(spark, input_dirs["clock"], ticks_df.schema, "clock"),
        }
        await_queries(
            start_heartbeats(
                spark,
                **sources,
                target=heartbeat_dir,
                state=f"{run_dir}/heartbeat_state",
            )
        )
        await_queries(start_silence_alerts(spark, **alert_args))
    schema = "service string, silent_since timestamp, expected_events double"
    return Outbox(spark, outbox, SILENCE_ALERT).details(schema)


def stream_today_dashboard(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return all operational dashboard metrics for every saved filter, updated as events arrive.

    A late event also corrects the day-over-day and week-over-week comparisons that depend on it.
    """
    run_dir = new_run_dir(spark, "live-dashboard")
    dataset = Dataset(spark, data_dir)
    paths = {
        "filters": dataset.path("dashboard_filters"),
        "output": run_dir,
        "state": f"{run_dir}/state",
    }
    for input_dirs in replay_tables(
        {"feed": dataset.feed()}, DASHBOARD_COLUMNS, run_dir, deliveries
    ):
        await_queries(start_today_dashboard(spark, **input_dirs, **paths))
    return SnapshotTable(spark, f"{run_dir}/figures", METRICS_LAYOUT).read()


def stream_today_totals(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return the operational dashboard's totals per day and source, updated as events arrive.

    Distinct user and post counts are approximate, so state size does not grow with their cardinality.
    """
    run_dir = new_run_dir(spark, "live-totals")
    target = f"{run_dir}/totals"
    state = f"{run_dir}/state"
    logs = {"feed": Dataset(spark, data_dir).feed()}
    for input_dirs in replay_tables(
        logs, summaries.DAY_TOTAL_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            summaries.start_day_totals(spark, **input_dirs, target=target, state=state)
        )
    return SnapshotTable(spark, target, summaries.DAY_TOTALS_LAYOUT).read()


def stream_service_audience(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return the daily audience overlap between the two services, updated as events arrive."""
    run_dir = new_run_dir(spark, "live-audience")
    target = f"{run_dir}/audience"
    state = f"{run_dir}/state"
    for input_dirs in replay_tables(
        Dataset(spark, data_dir).logs(), summaries.AUDIENCE_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            summaries.start_service_audience(
                spark, **input_dirs, target=target, state=state
            )
        )
    return SnapshotTable(spark, target, summaries.SERVICE_AUDIENCE_LAYOUT).read()


def stream_experiment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    deliveries: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Return each experiment group's size, CTR and variance of per-user CTR, updated as events arrive.

    Use it to detect a harmful treatment before the experiment ends.
    """
    run_dir = new_run_dir(spark, "live-experiment")
    target = f"{run_dir}/summary"
    state = f"{run_dir}/state"
    logs = {"feed": Dataset(spark, data_dir).feed()}
    for input_dirs in replay_tables(
        logs, summaries.EXPERIMENT_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            summaries.start_experiment_summary(
                spark, **input_dirs, target=target, state=state, days=days
            )
        )
    return SnapshotTable(spark, target, summaries.EXPERIMENT_SUMMARY_LAYOUT).read()


def stream_new_users(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return daily new users per source and their next-day retention, updated as events arrive.

    If a late event gives a user an earlier start date, the user is reassigned to that cohort.
    """
    run_dir = new_run_dir(spark, "live-new-users")
    target = f"{run_dir}/cohorts"
    state = f"{run_dir}/state"
    logs = {"feed": Dataset(spark, data_dir).feed()}
    for input_dirs in replay_tables(
        logs, summaries.NEW_USER_COLUMNS, run_dir, deliveries
    ):
        await_queries(
            summaries.start_new_users(spark, **input_dirs, target=target, state=state)
        )
    return SnapshotTable(spark, target, summaries.NEW_USERS_LAYOUT).read()

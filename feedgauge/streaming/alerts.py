"""Streaming alerts for anomalous 15-minute intervals and for streams that stop producing events."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.dates import (
    QUARTER_HOUR,
    interval_start_from_number,
    interval_number,
)
from feedgauge.operators.anomalies import (
    ALERT_COLUMNS,
    DEFAULT_DETECTOR,
    Detector,
    detect_outages,
)
from feedgauge.operators.notifications import (
    ANOMALY_ALERT,
    SILENCE_ALERT,
    Links,
    build_alert_messages,
    build_silence_messages,
)
from feedgauge.operators.ranking import get_top_n_per_group
from feedgauge.operators.reshape import fill_gaps, explode_variants
from feedgauge.operators.selection import both_logs
from feedgauge.operators.series import POINT_COLUMNS, SERIES_KEYS
from feedgauge.sinks import files
from feedgauge.sinks.outbox import Outbox
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout
from feedgauge.sources.logs import Source, stream_feed, stream_messages
from feedgauge.sources.schemas import SERVICES
from feedgauge.streaming.queries import start
from feedgauge.streaming.series import (
    GRACE_PERIOD,
    POINT_SCHEMA,
    build_watermarked_window,
    read_points,
    get_series_folders,
    start_points_writer,
    filter_on_time_events,
)

# Number of consecutive empty 15-minute intervals that triggers a silence alert for a service.
ALERT_CONSECUTIVE_POINTS = 2

HEARTBEAT_COLUMNS = ("time", "ingested_at")


def start_alerts(
    spark: SparkSession,
    *,
    series: str,
    outbox: str,
    state: str,
    every: timedelta | None = None,
    links: Links | None = None,
    detector: Detector = DEFAULT_DETECTOR,
) -> StreamingQuery:
    """Score each point that `start_series` appends to the `series` directory, and publish each anomaly alert once."""

    def build_alerts(points: DataFrame) -> DataFrame:
        return build_alert_messages(
            detector.score(points).filter("is_alert").select(*ALERT_COLUMNS), links
        )

    alert_outbox = Outbox(spark, outbox, ANOMALY_ALERT)
    return _start_alert_query(
        spark,
        get_series_folders(series),
        detector.memory,
        build_alerts,
        alert_outbox,
        state,
        every,
    )


def start_heartbeats(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    target: str,
    state: str,
    every: timedelta | None = None,
    grace: timedelta = GRACE_PERIOD,
    clock: DataFrame | None = None,
) -> StreamingQuery:
    """Append each service's event count per 15-minute interval to the `target` directory, including zero counts.

    Only events advance the watermark, so an idle stream would never close a window. Clock ticks are
    therefore unioned in as zero-valued events, which open windows and close them on time.
    `clock` is a stream with a ``time`` in nearly every 15-minute interval; it defaults to the wall clock.
    """
    if clock is None:
        clock = (
            spark.readStream.format("rate")
            .load()
            .select(F.col("timestamp").alias("time"))
        )
    ticks = clock.select(
        "time",
        explode_variants({"service": service, "value": 0} for service in SERVICES),
    )
    logs = stream_feed(spark, feed, HEARTBEAT_COLUMNS), stream_messages(
        spark, messages, HEARTBEAT_COLUMNS
    )
    events = filter_on_time_events(both_logs(*logs), grace)
    watermarked_df, window = build_watermarked_window(
        events.select("time", "service", F.lit(1).alias("value")).union(ticks), grace
    )
    points = (
        watermarked_df.groupBy("service", window)
        .agg(F.sum("value").alias("value"))
        .withColumns({"metric": F.lit("events"), "t15": F.col("window.start")})
    )
    return start_points_writer(points.select(*POINT_COLUMNS), target, state, every)


def start_silence_alerts(
    spark: SparkSession,
    *,
    heartbeats: str,
    outbox: str,
    state: str,
    every: timedelta | None = None,
    links: Links | None = None,
    patience: int = ALERT_CONSECUTIVE_POINTS,
) -> StreamingQuery:
    """Publish one alert whenever a service's `heartbeats` are zero for `patience` consecutive 15-minute intervals.

    An interval that the clock skipped has no heartbeat. It is zero-filled once a later interval has closed.
    """
    lookback = patience + DEFAULT_DETECTOR.window

    def fill_missing(points: DataFrame) -> DataFrame:
        indexed_df = points.withColumn("step", interval_number("t15", QUARTER_HOUR))
        filled_df = fill_gaps(
            indexed_df, SERIES_KEYS, "step", zero=["value"], longest_gap=lookback
        )
        return filled_df.withColumn(
            "t15", interval_start_from_number(F.col("step"), QUARTER_HOUR)
        ).select(points.columns)

    def build_alerts(points: DataFrame) -> DataFrame:
        return build_silence_messages(detect_outages(points, patience), links)

    return _start_alert_query(
        spark,
        [heartbeats],
        lookback,
        build_alerts,
        Outbox(spark, outbox, SILENCE_ALERT),
        state,
        every,
        fill_missing,
    )


def _start_alert_query(
    spark: SparkSession,
    input_paths: list[str],
    lookback: int,
    build_alerts: Callable[[DataFrame], DataFrame],
    outbox: Outbox,
    state: str,
    every: timedelta | None,
    fill_missing: Callable[[DataFrame], DataFrame] = lambda points: points,
) -> StreamingQuery:
    """Start a query that publishes alerts for new and gap-filled points, using the preceding `lookback` points.

    That history is stored alongside the query's checkpoint, so it survives restarts and a micro-batch never reads
    the whole series. The history table's version equals the number of completed batches.
    """
    history_table = SnapshotTable(spark, f"{state}/history", TableLayout(POINT_SCHEMA))

    def process_batch(new_points: DataFrame, batch_id: int) -> None:
        if history_table.version() <= batch_id:
            points = fill_missing(history_table.read().union(new_points))
            outbox.publish(
                build_alerts(points).join(
                    history_table.read(), [*SERIES_KEYS, "t15"], "left_anti"
                )
            )
            history_table.commit(
                get_top_n_per_group(
                    points, SERIES_KEYS, [F.desc("t15")], lookback, "age"
                )
            )

    # The upstream queries that write to these directories may start later than this one.
    for path in input_paths:
        files.ensure_dir(spark, path)
    writer = read_points(spark, input_paths, streaming=True).writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, f"{state}/progress", every)

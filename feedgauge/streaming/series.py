"""Stream the five monitored time series, emitting points as their 15-minute windows close."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.dates import QUARTER_HOUR, interval_start, to_seconds
from feedgauge.functions.measures import likes, messages_sent, sums, views
from feedgauge.operators.series import POINT_COLUMNS, MONITORED_METRICS
from feedgauge.sources.logs import (
    Source,
    stream_feed,
    stream_messages,
    create_stream_reader,
)
from feedgauge.sources.schemas import FEED, MESSENGER
from feedgauge.streaming.queries import start

POINT_SCHEMA = "service string, metric string, t15 timestamp, value bigint"
SERIES_COLUMNS = ("time", "ingested_at", "user_id", "action", "receiver_id")

# Allowed lateness: how long a window accepts events after it ends.
GRACE_PERIOD = timedelta(minutes=15)


def filter_on_time_events(
    events_df: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Keep events ingested at or after their event time and before their window's end plus `grace`.

    With a watermark alone, whether a late event is dropped depends on micro-batch boundaries. This filter
    is deterministic per row and leaves nothing for the watermark to drop. It also prevents future-dated
    events caused by clock skew from closing windows early.
    """
    ingested_at = F.col("ingested_at")
    return events_df.filter(
        (F.col("time") <= ingested_at)
        & (ingested_at < interval_start() + (QUARTER_HOUR + grace))
    )


def build_watermarked_window(
    events_df: DataFrame, grace: timedelta = GRACE_PERIOD
) -> tuple[DataFrame, Column]:
    """Return the watermarked events and a tumbling window that closes once event time is `grace` past its end."""
    watermarked_df = events_df.withWatermark("time", f"{to_seconds(grace)} seconds")
    return watermarked_df, F.window("time", f"{to_seconds(QUARTER_HOUR)} seconds")


def aggregate_series_points(
    events_df: DataFrame, service: str, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Aggregate a service's event stream into its monitored series, emitting each point once, when its window closes."""
    count_exprs = [views(), likes()] if service == FEED else [messages_sent()]
    users_metric, *other_metrics = MONITORED_METRICS[service]
    watermarked_df, window = build_watermarked_window(
        filter_on_time_events(events_df, grace), grace
    )
    # Streaming does not support distinct counts. One state row per user gives an exact count and,
    # unlike one set per window, distributes the state across executors.
    return (
        watermarked_df.groupBy(window, "user_id")
        .agg(*count_exprs)
        .groupBy("window")
        .agg(F.count("user_id").alias(users_metric), *sums(*other_metrics))
        .withColumns({"service": F.lit(service), "t15": F.col("window.start")})
        .unpivot(["service", "t15"], [users_metric, *other_metrics], "metric", "value")
        .select(*POINT_COLUMNS)
    )


def start_points_writer(
    points_df: DataFrame, folder: str, state: str, every: timedelta | None
) -> StreamingQuery:
    """Append a stream of points to `folder` as Parquet, with exactly-once semantics."""
    return start(
        points_df.sparkSession,
        points_df.writeStream.format("parquet").option("path", folder),
        state,
        every,
    )


def start_series(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    target: str,
    state: str,
    every: timedelta | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> list[StreamingQuery]:
    """Append finalized points of the monitored series to the live series table in the `target` directory.

    Each log has its own query and watermark, so a lagging log does not block the other.
    """
    logs = {
        FEED: stream_feed(spark, feed, SERIES_COLUMNS),
        MESSENGER: stream_messages(spark, messages, SERIES_COLUMNS),
    }
    return [
        start_points_writer(
            aggregate_series_points(log_df, service, grace),
            f"{target}/{service}",
            f"{state}/{service}",
            every,
        )
        for service, log_df in logs.items()
    ]


def get_series_folders(target: str) -> list[str]:
    """Return the per-service directories of the live series table under `target`."""
    return [f"{target}/{service}" for service in MONITORED_METRICS]


def read_points(
    spark: SparkSession, folders: list[str], streaming: bool = False
) -> DataFrame:
    """Read the points that `start_points_writer` has committed to `folders`."""
    # Read each directory separately, because Spark only uses the file sink's commit log for single-path reads.
    dfs = [
        (create_stream_reader(spark) if streaming else spark.read)
        .schema(POINT_SCHEMA)
        .parquet(folder)
        for folder in folders
    ]
    return reduce(DataFrame.union, dfs)

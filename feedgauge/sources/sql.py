"""Let analysts query the feed and message logs with Spark SQL."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import as_utc
from feedgauge.sources.logs import Source, read_feed, read_messages

FEED_VIEW = "feed_actions"
MESSAGE_VIEW = "message_actions"


def register_log_views(spark: SparkSession, feed: Source, messages: Source) -> None:
    """Register the validated logs as the temporary views ``feed_actions`` and ``message_actions``."""
    read_feed(spark, feed).createOrReplaceTempView(FEED_VIEW)
    read_messages(spark, messages).createOrReplaceTempView(MESSAGE_VIEW)


def run_sql(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterized SQL statement against the views ``feed_actions`` and ``message_actions``.

    Each ``:name`` marker is bound to a value from `parameters`. Values are never interpolated into
    the statement, which prevents SQL injection. Naive datetimes are interpreted as UTC.
    """
    register_log_views(spark, feed, messages)
    sql_args = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return spark.sql(statement, args=sql_args)

"""Format reports and alerts as outbox messages.

Each function returns ``dedup_key``, ``event_time``, ``text`` and the underlying metric values.
The deduplication key identifies the message's subject so that it is sent only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import utc_midnight, format_datetime_minute
from feedgauge.functions.text import signed_percent

# Outbox message types.
KPI_REPORT = "kpi_report"
ANOMALY_ALERT = "anomaly_alert"
SILENCE_ALERT = "silence_alert"
REPLAYED_REPORT = "replayed_report"
REPLAYED_ALERT = "replayed_alert"

# Maps each service name to its dashboard URL.
Links = Mapping[str, str]


def build_report_messages(lines: DataFrame) -> DataFrame:
    """Build one message per day from `kpis.build_report_lines`: a date header followed by the ordered lines."""
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    bodies = lines.groupBy("day").agg(
        F.array_join(sorted_lines["line"], "\n").alias("body")
    )
    return _with_daily_message(bodies, F.col("body")).drop("body")


def build_headline_messages(reports: DataFrame) -> DataFrame:
    """Build one summary message per ``day`` with its ``dau``, ``views`` and ``likes``."""
    return _with_daily_message(
        reports,
        F.format_string("DAU: %d\nViews: %d\nLikes: %d", "dau", "views", "likes"),
    )


def build_alert_messages(alerts: DataFrame, links: Links | None = None) -> DataFrame:
    """Build one message per alert on a monitored series."""
    text = F.format_string(
        "Anomaly in the %s: %s is %d in the interval from %s UTC. Change from the interval before: %s.",
        "service",
        "metric",
        "value",
        format_datetime_minute("t15"),
        signed_percent(F.col("change_pct")),
    )
    return _with_interval_message(alerts, ["service", "metric"], text, links)


def build_silence_messages(outages: DataFrame, links: Links | None = None) -> DataFrame:
    """Build one message per row returned by `anomalies.detect_outages`."""
    text = F.format_string(
        "The %s has fallen silent: no events since %s UTC, where about %.0f were expected.",
        "service",
        format_datetime_minute("silent_since"),
        "expected_events",
    )
    return _with_interval_message(outages, ["service"], text, links)


def _with_daily_message(df: DataFrame, body: Column) -> DataFrame:
    day = F.col("day").cast("string")
    text = F.format_string("Feed report for %s\n\n%s", day, body)
    return df.withColumns(
        {"dedup_key": day, "event_time": utc_midnight("day"), "text": text}
    )


def _with_interval_message(
    df: DataFrame, key_cols: list[str], text: Column, links: Links | None
) -> DataFrame:
    link_lines = [
        F.when(F.col("service") == service, f"Details: {url}")
        for service, url in (links or {}).items()
    ]
    return df.withColumns(
        {
            "dedup_key": F.concat_ws("/", *key_cols, format_datetime_minute("t15")),
            "event_time": F.col("t15"),
            "text": F.concat_ws("\n", text, *link_lines),
        }
    )

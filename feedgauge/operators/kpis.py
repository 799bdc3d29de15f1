"""Daily feed KPIs, day-over-day and week-over-week comparisons, and the KPI report."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import utc_day
from feedgauge.functions.measures import (
    ctr,
    estimated_distinct,
    likes,
    round_half_even,
    views,
)
from feedgauge.functions.text import (
    signed_percent,
    two_decimals,
    two_significant_digits,
    whole_number,
)
from feedgauge.operators.reshape import add_placeholder_rows

# The report date plus the previous seven days, as needed for the week-over-week comparison.
REPORT_DAYS = 8


class ReportLine(NamedTuple):
    """Display title and formatter for one report metric."""

    title: str
    format: Callable[[Column], Column]


# Report lines in display order.
REPORT_LINES = {
    "dau": ReportLine("DAU", whole_number),
    "views": ReportLine("Views", whole_number),
    "likes": ReportLine("Likes", whole_number),
    "ctr": ReportLine("CTR", two_significant_digits),
    "likes_per_user": ReportLine("Likes per user", two_decimals),
    "likes_per_post": ReportLine("Likes per post", two_decimals),
}

_KPIS = ("posts", "views", "likes", "ctr", "dau")


def compute_daily_kpis(feed: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute distinct posts, views, likes, CTR (to four decimal places) and DAU for each day with events.

    With `approximate`, the distinct counts are estimated, so only per-day sketches are shuffled.
    """
    count_distinct = estimated_distinct if approximate else F.count_distinct
    return (
        feed.groupBy(utc_day().alias("day"))
        .agg(
            count_distinct("post_id").alias("posts"),
            views(),
            likes(),
            count_distinct("user_id").alias("dau"),
        )
        .withColumn("ctr", round_half_even(ctr(), 4))
        .select("day", *_KPIS)
    )


def with_chart_labels(kpis: DataFrame) -> DataFrame:
    """Add a date label and the CTR percentage to `compute_daily_kpis` output for charting."""
    day_label = F.date_format("day", "dd/MM/yyyy").alias("day_label")
    ctr_pct = (F.col("ctr") * 100).alias("ctr_pct")
    return kpis.select(
        "day", day_label, "posts", "views", "likes", "ctr", ctr_pct, "dau"
    )


def build_kpi_trend(kpis: DataFrame) -> DataFrame:
    """Unpivot the four chart metrics from `compute_daily_kpis` to one row per day and metric."""
    chart_metrics = ["views", "likes", "ctr_pct", "dau"]
    return with_chart_labels(kpis).unpivot(
        ["day", "day_label"], chart_metrics, "metric", "value"
    )


def compare_kpis(kpis: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week changes for the six report metrics.

    Changes are relative, except for CTR, which is already a ratio and uses a simple difference. A change
    is null if the comparison date is missing; there is no fallback to another date.
    """
    metrics = kpis.withColumns(
        {
            "likes_per_user": F.try_divide("likes", "dau"),
            "likes_per_post": F.try_divide("likes", "posts"),
        }
    ).unpivot("day", list(REPORT_LINES), "metric", "value")
    return metrics.withColumns(
        {"vs_day": _change_over(days=1), "vs_week": _change_over(days=7)}
    )


def build_report_lines(kpis: DataFrame, day: date) -> DataFrame:
    """Build the six report lines and their metric values for `day`, even if it has no events."""
    padded_kpis = (
        add_placeholder_rows(kpis, [{"day": day}])
        .groupBy("day")
        .agg(*[F.max(k).alias(k) for k in _KPIS])
    )
    line_no = F.array_position(F.lit(list(REPORT_LINES)), F.col("metric")).cast("int")
    formatted_metrics = [
        F.when(
            F.col("metric") == metric,
            F.concat(F.lit(f"{spec.title}: "), spec.format(F.col("value"))),
        )
        for metric, spec in REPORT_LINES.items()
    ]
    line = F.format_string(
        "%s (%s on the day before, %s on the week before)",
        F.coalesce(*formatted_metrics),
        signed_percent(F.col("vs_day") * 100),
        signed_percent(F.col("vs_week") * 100),
    )
    return (
        compare_kpis(padded_kpis)
        .filter(F.col("day") == day)
        .select(
            "day",
            line_no.alias("line_no"),
            "metric",
            "value",
            "vs_day",
            "vs_week",
            line.alias("line"),
        )
    )


def _change_over(days: int) -> Column:
    lag_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -days)
    )
    previous_value = F.max("value").over(lag_window)
    difference = F.col("value") - previous_value
    return F.when(F.col("metric") == "ctr", difference).otherwise(
        F.try_divide(difference, previous_value)
    )

"""Root cause analysis: attribute each alert to the segments that contributed most to the change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import interval_start
from feedgauge.functions.measures import likes, messages_sent, sums, views
from feedgauge.operators.anomalies import (
    DEFAULT_DETECTOR,
    SEGMENT_DIMENSIONS,
    SEGMENT_KEYS,
    Detector,
)
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.reshape import explode_by_segment, explode_variants
from feedgauge.operators.selection import both_logs
from feedgauge.operators.series import (
    COUNT_METRICS,
    METRICS,
    SERIES_KEYS,
    build_monitored_series,
)
from feedgauge.runtime import checkpoint

CAUSE_DIMENSIONS = (*SEGMENT_DIMENSIONS, "user_id")

_ALERT_COLUMNS = (*SERIES_KEYS, "t15", "previous", "change")
_POINT_KEYS = ["service", "point"]


def find_root_causes(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = CAUSE_DIMENSIONS,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Find the top contributing segment per dimension for each live alert on the monitored series.

    This is the segment whose metric changed most in the alert's direction since the series' previous point.
    A segment counts as 0 where it is absent. Ties are broken by ascending string value, nulls first.
    Only events in alert intervals and their preceding points are broken down by segment.
    """
    previous_t15 = F.lag("t15").over(Window.partitionBy(*SERIES_KEYS).orderBy("t15"))
    alerts = detector.score(
        build_monitored_series(feed, messages).withColumn("before", previous_t15)
    ).filter("is_alert")
    endpoints = explode_variants(
        [{"point": F.col("before"), "sign": -1}, {"point": F.col("t15"), "sign": 1}]
    )
    comparison_points = checkpoint(
        alerts.withColumn("change", F.col("value") - F.col("previous")).select(
            *_ALERT_COLUMNS, endpoints
        )
    )

    events = both_logs(feed, messages).withColumn("point", interval_start())
    user_metrics = (
        lookup_join(
            events,
            comparison_points.select(_POINT_KEYS).distinct(),
            _POINT_KEYS,
            "left_semi",
            salt_by=["time"],
        )
        .groupBy(*_POINT_KEYS, F.col("user_id").alias("account"), *dimensions)
        .agg(views(), likes(), messages_sent())
    )
    segment_metrics = (
        explode_by_segment(
            user_metrics, dimensions, keep=(*_POINT_KEYS, "account", *COUNT_METRICS)
        )
        .groupBy(*_POINT_KEYS, *SEGMENT_KEYS)
        .agg(F.count_distinct("account").alias("users"), *sums(*COUNT_METRICS))
    )
    metric_value = F.coalesce(
        *(F.when(F.col("metric") == metric, F.col(metric)) for metric in METRICS)
    )
    segment_changes = (
        lookup_join(
            segment_metrics, comparison_points, _POINT_KEYS, salt_by=SEGMENT_KEYS
        )
        .groupBy(*_ALERT_COLUMNS, *SEGMENT_KEYS)
        .agg(
            F.sum(F.when(F.col("sign") < 0, metric_value).otherwise(0)).alias(
                "segment_previous"
            ),
            F.sum(F.col("sign") * metric_value).alias("segment_change"),
        )
    )
    sort_key = F.when(F.col("change") > 0, -1).otherwise(1) * F.col("segment_change")
    top_contributor = F.min(
        F.struct(sort_key, "dimension_value", "segment_previous", "segment_change")
    ).alias("cause")
    causes = segment_changes.groupBy(*_ALERT_COLUMNS, "dimension").agg(top_contributor)
    value_cols = "previous", "change", "cause.segment_previous", "cause.segment_change"
    return causes.select(
        *SERIES_KEYS, "t15", "dimension", "cause.dimension_value", *value_cols
    )

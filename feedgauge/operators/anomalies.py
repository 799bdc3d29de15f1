"""Detect anomalies in time series using a smoothed interquartile range (IQR) band."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.functions.dates import QUARTER_HOUR, interval_start, utc_day
from feedgauge.operators.reshape import explode_by_segment, explode_variants
from feedgauge.operators.selection import filter_known_users
from feedgauge.operators.series import POINT_COLUMNS, SERIES_KEYS

SEGMENT_DIMENSIONS = ("country", "city", "os", "source")
SEGMENT_KEYS = ("dimension", "dimension_value")

ALERT_COLUMNS = (*POINT_COLUMNS, "previous", "low", "up", "change_pct")


@dataclass(frozen=True)
class Detector:
    """Rolling IQR anomaly detector for time series.

    A point's raw band extends `factor` IQRs beyond the quartiles of the preceding `window` points,
    ignoring gaps. The band is smoothed by averaging it with the raw bands of the preceding
    ``window // 2`` points and, in centered mode, the same number of following points. A point triggers
    an alert if it is outside the smoothed band and differs from the previous point by over `min_change` percent.
    """

    factor: float = 2.5
    window: int = 7
    min_change: int = 25

    def __post_init__(self) -> None:
        if self.window < 1 or self.factor < 0 or self.min_change < 0:
            raise ValueError(
                f"The window must be positive and the thresholds not negative, got {self}."
            )

    @property
    def memory(self) -> int:
        """The number of preceding points needed to score a point in live mode."""
        return self.window + self.window // 2

    def score(
        self,
        points: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        centered: bool = False,
    ) -> DataFrame:
        """Score every point of the series identified by `keys`, with trailing (live) or `centered` smoothing.

        Expects ``t15`` and ``value``, and adds ``previous``, ``change_pct``, ``q25``, ``q75``, the band
        limits ``low`` and ``up``, ``is_out``, ``is_alert`` and ``is_latest``. Both modes give the same
        result for the latest point.
        """
        band = F.col("band")
        return (
            _with_history(points, keys, [self.window])
            .withColumn("sums", _quartile_sums(keys, self.window, centered))
            .withColumn("band", _iqr_band("sums", self.factor))
            .select(
                *points.columns,
                "previous",
                "change_pct",
                f"{_quartiles_column_name(self.window)}.*",
                "band.*",
                _is_outside_band(band).alias("is_out"),
                _should_alert(band, self.min_change).alias("is_alert"),
                "is_latest",
            )
        )


DEFAULT_DETECTOR = Detector()


def get_latest_alerts(scored_df: DataFrame) -> DataFrame:
    """Return the latest point of each monitored series in `Detector.score` output, if it is an alert."""
    return scored_df.filter(F.col("is_latest") & F.col("is_alert")).select(
        *ALERT_COLUMNS
    )


def alert_charts(scored_df: DataFrame) -> DataFrame:
    """Return all points of each series whose latest point is an alert, with the alert time as ``alert_t15``."""
    alert_time = F.when(F.col("is_latest") & F.col("is_alert"), F.col("t15"))
    chart_df = scored_df.withColumn(
        "alert_t15", F.max(alert_time).over(Window.partitionBy(*SERIES_KEYS))
    )
    return chart_df.filter(F.col("alert_t15").isNotNull())


def get_anomaly_history(
    points: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the points of the monitored series that trigger an alert in live mode, centered mode, or both."""
    modes = {"live_alert": False, "centered_alert": True}
    sums = {
        name: _quartile_sums(SERIES_KEYS, detector.window, centered)
        for name, centered in modes.items()
    }
    return (
        _with_history(points, SERIES_KEYS, [detector.window])
        .withColumns(sums)
        .withColumns(
            {
                name: _should_alert(
                    _iqr_band(name, detector.factor), detector.min_change
                )
                for name in modes
            }
        )
        .filter(F.col("live_alert") | F.col("centered_alert"))
        .select(*POINT_COLUMNS, "previous", "change_pct", *modes)
    )


def sweep_detectors(points: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Count scored points, alerts and days with alerts per monitored series and detector, in live mode.

    The series are sorted once, and detectors with the same window size share quartiles.
    """
    thresholds = defaultdict(list)
    for detector in dict.fromkeys(detectors):
        thresholds[detector.window].append(
            [float(detector.factor), float(detector.min_change)]
        )
    variants = [
        {"n": n, "sums": F.col(f"sums_{n}"), "thresholds": pairs}
        for n, pairs in thresholds.items()
    ]
    factor = F.col("threshold")[0]
    min_change = F.col("threshold")[1].cast("int")
    # The series are small enough for Spark to coalesce into one partition, but each point is expensive to score.
    repartitioned_df = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *SERIES_KEYS
    )
    return (
        _with_history(repartitioned_df, SERIES_KEYS, list(thresholds))
        .withColumns(
            {
                f"sums_{n}": _quartile_sums(SERIES_KEYS, n, centered=False)
                for n in thresholds
            }
        )
        .select(
            *SERIES_KEYS,
            utc_day("t15").alias("day"),
            "value",
            "previous",
            explode_variants(variants),
        )
        .withColumn("threshold", F.explode("thresholds"))
        .withColumn("is_alert", _should_alert(_iqr_band("sums", factor), min_change))
        .groupBy(
            *SERIES_KEYS, factor.alias("factor"), "n", min_change.alias("min_change")
        )
        .agg(
            F.count("sums.q25").alias("scored"),
            F.count_if("is_alert").alias("alerts"),
            F.count_distinct(F.when(F.col("is_alert"), F.col("day"))).alias(
                "alert_days"
            ),
        )
    )


def build_segment_series(
    feed: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    interval: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Build a time series of distinct user counts for each value of each dimension, keyed by `SEGMENT_KEYS`."""
    visits = (
        filter_known_users(feed)
        .select(interval_start("time", interval).alias("t15"), "user_id", *dimensions)
        .distinct()
    )
    return (
        explode_by_segment(visits, dimensions, keep=("t15", "user_id"))
        .groupBy(*SEGMENT_KEYS, "t15")
        .agg(F.count_distinct("user_id").alias("value"))
    )


def detect_outages(
    points: DataFrame, patience: int, window: int = DEFAULT_DETECTOR.window
) -> DataFrame:
    """Return one row per outage in gap-filled event count series, at its `patience`-th consecutive empty interval.

    ``expected_events`` estimates the events missed so far from the mean of the `window` intervals before the outage.
    """
    series_window = _time_ordered_window(SERIES_KEYS)
    outage_window = series_window.rowsBetween(1 - patience, 0)
    baseline_window = series_window.rowsBetween(1 - patience - window, -patience)
    is_new_outage = (F.sum("value").over(outage_window) == 0) & (
        F.lag("value", patience).over(series_window) > 0
    )
    columns = {
        "silent_since": F.min("t15").over(outage_window),
        "expected_events": F.avg("value").over(baseline_window) * patience,
    }
    flagged_df = points.withColumns({**columns, "is_alert": is_new_outage})
    return flagged_df.filter("is_alert").select(*SERIES_KEYS, "t15", *columns)


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("t15")


def _quartiles_column_name(window: int) -> str:
    return f"quartiles_{window}"


def _with_history(
    points: DataFrame, keys: Sequence[str], window_sizes: Sequence[int]
) -> DataFrame:
    """Add each point's baseline columns: the previous value and the rolling quartiles for each window size."""
    series_window = _time_ordered_window(keys)
    lagged_values = F.array(
        [
            F.lag("value", offset).over(series_window)
            for offset in range(1, max(window_sizes) + 1)
        ]
    )
    previous = F.col("earlier")[0]
    columns = {
        "previous": previous,
        "change_pct": F.try_divide((F.col("value") - previous) * 100, previous),
    }
    quartiles = {}
    for window in window_sizes:
        name = _quartiles_column_name(window)
        has_full_window = F.col("earlier")[window - 1].isNotNull()
        columns[name] = F.when(
            has_full_window, F.sort_array(F.slice("earlier", 1, window))
        )
        quartiles[name] = F.struct(
            _interpolate_quantile(F.col(name), 0.25 * (window - 1)).alias("q25"),
            _interpolate_quantile(F.col(name), 0.75 * (window - 1)).alias("q75"),
        )
    return (
        points.withColumns(
            {
                "earlier": lagged_values,
                "is_latest": F.lead("t15").over(series_window).isNull(),
            }
        )
        .withColumns(columns)
        .withColumns(quartiles)
    )


def _interpolate_quantile(sorted_values: Column, position: float) -> Column:
    index, fraction = int(position), position % 1
    lower = sorted_values[index].cast("double")
    return lower + (sorted_values[index + 1] - lower) * fraction if fraction else lower


def _quartile_sums(keys: Sequence[str], window: int, centered: bool) -> Column:
    """Return the sums and count of the quartiles in each point's smoothing window."""
    name = _quartiles_column_name(window)
    radius = window // 2
    smoothing_window = _time_ordered_window(keys).rowsBetween(
        -radius, radius if centered else 0
    )
    return F.struct(
        F.sum(f"{name}.q25").over(smoothing_window).alias("q25"),
        F.sum(f"{name}.q75").over(smoothing_window).alias("q75"),
        F.count(f"{name}.q25").over(smoothing_window).alias("count"),
    )


def _iqr_band(sums_col: str, factor: Column | float) -> Column:
    # Divide last to avoid rounding errors for values exactly on the band boundary.
    q25, q75, count = (
        F.col(f"{sums_col}.{field}") for field in ("q25", "q75", "count")
    )
    margin = (q75 - q25) * factor
    return F.struct(
        F.try_divide(q25 - margin, count).alias("low"),
        F.try_divide(q75 + margin, count).alias("up"),
    )


def _is_outside_band(band: Column) -> Column:
    return (~F.col("value").between(band["low"], band["up"])).eqNullSafe(True)


def _should_alert(band: Column, min_change: Column | int) -> Column:
    # Cross-multiply instead of dividing, so that an increase from zero counts as a change.
    value = F.col("value")
    previous = F.col("previous")
    exceeds_min_change = F.abs(value - previous) * 100 > F.abs(previous) * min_change
    return _is_outside_band(band) & exceeds_min_change.eqNullSafe(True)

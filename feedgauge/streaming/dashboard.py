"""Streaming operational dashboard: daily and 15-minute metrics for every saved filter."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.dates import (
    DAY,
    interval_number,
    interval_start,
    to_seconds,
    utc_day,
)
from feedgauge.functions.measures import (
    VOLUMES,
    ctr,
    events,
    id_sketch_agg,
    likes,
    sketch_union_agg,
    sums,
    views,
)
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.saved_filters import (
    FILTERED_COLUMNS,
    explode_filter_ids,
    with_filter_bitmasks,
)
from feedgauge.runtime import checkpoint, run_concurrently
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import FolderTable, TableLayout
from feedgauge.sources.logs import Source, read_saved_filters, stream_feed
from feedgauge.streaming.queries import is_batch_pending, start

DASHBOARD_COLUMNS = (*FILTERED_COLUMNS, "user_id", "action", "source")

METRICS_LAYOUT = TableLayout(
    "filter_id bigint, grain string, period_start timestamp, events bigint, yesterday_events bigint, "
    "week_ago_events bigint, views bigint, likes bigint, ctr double, users bigint, posts bigint"
)
SOURCES_LAYOUT = TableLayout("filter_id bigint, day date, source string, events bigint")

_COMPARISON_LAG_DAYS = {"yesterday_events": 1, "week_ago_events": 7}
_PERIOD_KEY = ("filter_id", "grain", "period_start")
_FILTER_SET_KEY = ("period_start", "first_id", "filters")
_TRAFFIC_COLUMNS = (*_FILTER_SET_KEY, "source", "events", "latest")
_SKETCH_COLUMNS = {"users": "user_id", "posts": "post_id"}
_COUNT_COLUMNS = (*VOLUMES, *_SKETCH_COLUMNS)
# Totals per filter, grain and period. Rows with a null grain hold the traffic per filter set, day and source.
_PERIODS_LAYOUT = TableLayout(
    "filter_id bigint, grain string, period_start timestamp, first_id bigint, filters bigint, source string, "
    f"{' bigint, '.join(_COUNT_COLUMNS)} bigint, latest timestamp"
)
# Each day is double-buffered in slots 2 * day and 2 * day + 1, so a failed batch leaves the active slot intact.
_QUARTER_HOURS_LAYOUT = TableLayout(
    "period_start timestamp, first_id bigint, filters bigint, events bigint, views bigint, likes bigint, "
    "users binary, posts binary, slot bigint",
    partition_by="slot",
    is_large=True,
)


def start_today_dashboard(
    spark: SparkSession,
    *,
    feed: Source,
    filters: Source,
    output: str,
    state: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain daily and 15-minute metrics per saved filter, with the event counts from a day and a week earlier.

    Writes two `SnapshotTable`s under `output`: ``figures`` with the metrics, and ``sources`` with event counts per day
    and traffic source. Both cover the periods in a filter's date range, up to the latest event; the comparisons may
    use data from outside that range. Late events are never dropped.

    The state holds three counts and two sketches per 15-minute interval and set of matching filters, so an event is
    aggregated once per set rather than once per filter. Each micro-batch rewrites only the days it has events for, and
    re-aggregates only those days by filter. The state is valid only for the `filters` table it was built with.
    """
    saved_filters = checkpoint(read_saved_filters(spark, filters))
    stream = stream_feed(spark, feed, DASHBOARD_COLUMNS)
    undated_filters = saved_filters.withColumns(
        dict.fromkeys(["start_date", "end_date"], F.lit(None).cast("date"))
    )
    matched_df = with_filter_bitmasks(stream, undated_filters).drop(
        "country", "gender", "os"
    )
    quarter_hours_table = FolderTable(spark, f"{state}/quarters", _QUARTER_HOURS_LAYOUT)
    periods_table = SnapshotTable(spark, f"{state}/periods", _PERIODS_LAYOUT)
    metrics_table = SnapshotTable(spark, f"{output}/figures", METRICS_LAYOUT)
    sources_table = SnapshotTable(spark, f"{output}/sources", SOURCES_LAYOUT)

    def merge_batch(batch_df: DataFrame, active_slots: set[int]) -> None:
        """Merge a micro-batch with the totals in `active_slots`. Committing the periods also activates the new slots."""
        batch_totals = checkpoint(_aggregate_quarter_hours(batch_df))
        day_number = interval_number("period_start", DAY)
        affected_days = {
            day for (day,) in batch_totals.select(day_number).distinct().collect()
        }
        affected_slots = {
            2 * day + offset for day in affected_days for offset in (0, 1)
        }
        new_slots = {2 * day + (2 * day in active_slots) for day in affected_days}
        totals = (
            quarter_hours_table.read(active_slots & affected_slots)
            .drop("slot")
            .unionByName(batch_totals.drop("source", "latest"))
        )
        target_slot = 2 * day_number + (2 * day_number).isin(
            active_slots & affected_slots
        ).cast("long")
        quarter_hours_table.replace_partitions(
            totals.groupBy(*_FILTER_SET_KEY)
            .agg(*_build_rollup_aggregates())
            .withColumn("slot", target_slot)
        )

        existing_df = periods_table.read()
        batch_traffic = batch_totals.withColumn(
            "period_start", interval_start("period_start", DAY)
        ).select(*_TRAFFIC_COLUMNS)
        all_traffic = (
            existing_df.filter(F.isnull("grain"))
            .select(*_TRAFFIC_COLUMNS)
            .unionByName(batch_traffic)
        )
        period_dfs = (
            existing_df.filter(F.isnotnull("grain") & ~day_number.isin(affected_days)),
            _aggregate_by_filter(quarter_hours_table.read(new_slots), saved_filters),
            all_traffic.groupBy(*_FILTER_SET_KEY, "source").agg(
                *sums("events"), F.max("latest").alias("latest")
            ),
        )
        merged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), period_dfs
        )
        periods_table.commit(
            merged_df, {"slots": sorted((active_slots - affected_slots) | new_slots)}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(periods_table, batch_id):
            merge_batch(
                batch_df, set(periods_table.note()["slots"] if batch_id else ())
            )
        run_concurrently(
            spark,
            lambda: metrics_table.commit(
                _filter_to_date_range(
                    _add_period_comparisons(periods_table.read()), saved_filters
                )
            ),
            lambda: sources_table.commit(
                _filter_to_date_range(
                    _aggregate_by_source(periods_table.read()), saved_filters
                )
            ),
        )

    return start(
        spark,
        matched_df.writeStream.foreachBatch(process_batch),
        f"{state}/progress",
        every,
    )


def _aggregate_quarter_hours(matched_df: DataFrame) -> DataFrame:
    """Compute counts and sketches per 15-minute interval, filter set and source.

    Rows with an empty filter set are kept so that ``latest`` reflects all events.
    """
    sketches = [
        id_sketch_agg(id_column).alias(name)
        for name, id_column in _SKETCH_COLUMNS.items()
    ]
    # With many sketches Spark uses sort-based aggregation, which is fast only if the first key has high cardinality.
    return (
        matched_df.withColumn("period_start", interval_start())
        .groupBy(
            F.xxhash64(*_FILTER_SET_KEY, "source").alias("key_hash"),
            *_FILTER_SET_KEY,
            "source",
        )
        .agg(events(), views(), likes(), *sketches, F.max("time").alias("latest"))
        .drop("key_hash")
    )


def _build_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the counts and union the sketches of pre-aggregated rows."""
    return [
        *sums(*VOLUMES),
        *(sketch_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    ]


def _aggregate_by_filter(
    quarter_hour_totals: DataFrame, filters: DataFrame
) -> DataFrame:
    """Roll up 15-minute filter set totals by filter, grain and period. The input must cover whole days.

    Outside a filter's date range only event counts are needed, for the comparisons, so distinct counts are skipped.
    """
    daily_totals = (
        quarter_hour_totals.withColumn(
            "period_start", interval_start("period_start", DAY)
        )
        .groupBy(*_FILTER_SET_KEY)
        .agg(*_build_rollup_aggregates())
    )
    filter_set_totals = daily_totals.withColumn("grain", F.lit("day")).unionByName(
        quarter_hour_totals.select(
            *daily_totals.columns, F.lit("quarter_hour").alias("grain")
        )
    )
    # Repartition by period before exploding the filter sets to avoid shuffling the exploded rows.
    exploded_df = _with_is_shown(
        explode_filter_ids(filter_set_totals.repartition("grain", "period_start")),
        filters,
    )
    masked_df = exploded_df.withColumns(
        {name: F.when(F.col("is_shown"), F.col(name)) for name in _SKETCH_COLUMNS}
    )
    totals = masked_df.groupBy("period_start", "grain", "filter_id").agg(
        *_build_rollup_aggregates()
    )
    return totals.withColumns(
        {name: F.theta_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )


def _aggregate_by_source(periods: DataFrame) -> DataFrame:
    """Sum each filter's events per day and source across the filter sets that contain it."""
    exploded_df = explode_filter_ids(periods.filter(F.isnull("grain")))
    totals = exploded_df.groupBy("filter_id", "period_start", "source").agg(
        *sums("events")
    )
    return totals.withColumn("day", utc_day("period_start"))


def _add_period_comparisons(periods: DataFrame) -> DataFrame:
    """Return each period's metrics with the event counts for the same period a day and a week earlier."""
    filter_totals = periods.filter(F.isnotnull("grain"))
    metrics_df = filter_totals.select(*_PERIOD_KEY, *_COUNT_COLUMNS)
    for name, lag_days in _COMPARISON_LAG_DAYS.items():
        shifted_start = F.timestamp_seconds(
            F.unix_seconds("period_start") + lag_days * to_seconds(DAY)
        )
        lagged_df = filter_totals.select(
            "filter_id",
            "grain",
            shifted_start.alias("period_start"),
            F.col("events").alias(name),
        )
        metrics_df = metrics_df.unionByName(lagged_df, allowMissingColumns=True)
    started_periods = metrics_df.filter(
        F.col("period_start") <= periods.agg(F.max("latest")).scalar()
    )
    return (
        started_periods.groupBy("filter_id", "grain", "period_start")
        .agg(*sums(*_COUNT_COLUMNS, *_COMPARISON_LAG_DAYS))
        .select("*", ctr())
    )


def _filter_to_date_range(periods: DataFrame, filters: DataFrame) -> DataFrame:
    return _with_is_shown(periods, filters).filter("is_shown")


def _with_is_shown(periods: DataFrame, filters: DataFrame) -> DataFrame:
    day = utc_day("period_start")
    date_ranges = filters.select("filter_id", "start_date", "end_date")
    joined_df = lookup_join(
        periods, date_ranges, ["filter_id"], salt_by=["period_start"]
    )
    return joined_df.withColumn(
        "is_shown",
        day.between(F.coalesce("start_date", day), F.coalesce("end_date", day)),
    )

"""Streaming summary tables that include every event, however late it arrives.

Each job maintains a `SnapshotTable` in the `target` directory. Because lateness is unbounded, state is never evicted;
each job documents what its state holds. Jobs with per-user state process only the users in each batch: they retract
those users' previous contributions to the table and add their current ones. `target` is therefore tied to the
checkpoint in `state`: reset both or neither.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.dates import DAY, DateRange, interval_number, utc_day
from feedgauge.functions.measures import (
    ctr,
    id_sketch_agg,
    likes,
    sketch_union_agg,
    sums,
    views,
)
from feedgauge.operators.audience import overlap_counts
from feedgauge.operators.experiments.units import filter_experiment_events
from feedgauge.operators.reshape import negate_measures
from feedgauge.operators.selection import (
    NO_FILTER,
    EventFilter,
    both_logs,
    filter_known_users,
)
from feedgauge.operators.today import TOTAL_KEYS, add_source_total_rows
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout, open_table
from feedgauge.sources.logs import Source, stream_feed, stream_messages
from feedgauge.sources.schemas import FEED, MESSENGER, SERVICES
from feedgauge.streaming.queries import (
    start_incremental_summary_query,
    start_summary_query,
)

DAY_TOTALS_LAYOUT = TableLayout(
    "day date, is_total boolean, source string, views bigint, likes bigint, ctr double, users bigint, posts bigint"
)
SERVICE_AUDIENCE_LAYOUT = TableLayout(
    "day date, feed_only bigint, messenger_only bigint, both_users bigint, any_users bigint"
)
EXPERIMENT_SUMMARY_LAYOUT = TableLayout(
    "exp_group int, users bigint, viewers bigint, likes bigint, views bigint, "
    "global_ctr double, mean_ctr double, var_ctr double"
)
NEW_USERS_LAYOUT = TableLayout(
    "start_date date, source string, new_users bigint, next_day_users bigint"
)

# The columns that each job reads.
DAY_TOTAL_COLUMNS = ("time", "user_id", "post_id", "action", "source")
AUDIENCE_COLUMNS = ("time", "user_id")
EXPERIMENT_COLUMNS = ("time", "user_id", "action", "exp_group")
NEW_USER_COLUMNS = ("time", "user_id", "source")

# Unlike doubles, decimals do not accumulate rounding error over repeated additions and retractions.
_DECIMAL_TYPE = "decimal(38, 18)"
_EXPERIMENT_SUMS_LAYOUT = TableLayout(
    f"{EXPERIMENT_SUMMARY_LAYOUT.columns}, ctr_sum {_DECIMAL_TYPE}, ctr_squares {_DECIMAL_TYPE}"
)
_COHORT_ENTRIES_LAYOUT = TableLayout(
    "user_id bigint, source string, came_next_day boolean, batch bigint, start_date date",
    partition_by="start_date",
    is_large=True,
)


def start_day_totals(
    spark: SparkSession,
    *,
    feed: Source,
    target: str,
    state: str,
    every: timedelta | None = None,
    only: EventFilter = NO_FILTER,
) -> StreamingQuery:
    """Maintain daily views, likes, CTR and approximate distinct users and posts, in total and by source.

    The state holds two counts and two sketches per day and source. Changing the `only` filter invalidates it.
    """
    id_columns = {"users": "user_id", "posts": "post_id"}
    totals_df = (
        only.apply(stream_feed(spark, feed, [*DAY_TOTAL_COLUMNS, *only.columns()]))
        .groupBy(utc_day().alias("day"), "source")
        .agg(
            views(),
            likes(),
            *(id_sketch_agg(column).alias(name) for name, column in id_columns.items()),
        )
    )

    def summarize(source_totals_df: DataFrame) -> DataFrame:
        estimates = [
            F.theta_sketch_estimate(sketch_union_agg(name)).alias(name)
            for name in id_columns
        ]
        daily_df = (
            add_source_total_rows(source_totals_df)
            .groupBy("day", *TOTAL_KEYS)
            .agg(*sums("views", "likes"), *estimates)
        )
        return daily_df.select("*", ctr())

    return start_summary_query(
        totals_df,
        summarize,
        SnapshotTable(spark, target, DAY_TOTALS_LAYOUT),
        state,
        every,
    )


def start_service_audience(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    target: str,
    state: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain exact daily counts of users active in the feed only, the messenger only, and both.

    The state holds one count per service for each user and active day.
    """
    logs_df = both_logs(
        stream_feed(spark, feed, AUDIENCE_COLUMNS),
        stream_messages(spark, messages, AUDIENCE_COLUMNS),
    )
    events_df = filter_known_users(logs_df).select(
        "user_id", utc_day().alias("day"), "service"
    )
    count_exprs = {name: F.count_if(F.col("service") == name) for name in SERVICES}

    def aggregate_overlap(user_days_df: DataFrame) -> DataFrame:
        service_flags = {
            "in_feed": F.col(FEED) > 0,
            "in_messenger": F.col(MESSENGER) > 0,
        }
        return SERVICE_AUDIENCE_LAYOUT.typed(
            user_days_df.withColumns(service_flags)
            .groupBy("day")
            .agg(*overlap_counts())
        )

    def merge_batch(summary_df: DataFrame, updates_df: DataFrame, _: int) -> DataFrame:
        return _update_summary(
            summary_df,
            ["day"],
            aggregate_overlap,
            _get_previous_counts(updates_df, count_exprs),
            updates_df,
        )

    table = SnapshotTable(spark, target, SERVICE_AUDIENCE_LAYOUT)
    return start_incremental_summary_query(
        events_df, ["user_id", "day"], count_exprs, merge_batch, table, state, every
    )


def start_experiment_summary(
    spark: SparkSession,
    *,
    feed: Source,
    target: str,
    state: str,
    days: DateRange,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each experiment group's user count, overall CTR, and mean and variance of per-user CTR.

    The state holds three counts per experiment unit.
    """
    events_df = filter_experiment_events(
        stream_feed(spark, feed, EXPERIMENT_COLUMNS), days
    )
    count_exprs = {"events": F.count("time"), "likes": likes(), "views": views()}

    def aggregate_groups(units_df: DataFrame) -> DataFrame:
        return units_df.groupBy("exp_group").agg(
            F.count("*").alias("users"),
            F.count(ctr()).alias("viewers"),
            *sums("likes", "views"),
            F.sum(ctr().cast(_DECIMAL_TYPE)).alias("ctr_sum"),
            F.sum((ctr() * ctr()).cast(_DECIMAL_TYPE)).alias("ctr_squares"),
        )

    def merge_batch(summary_df: DataFrame, updates_df: DataFrame, _: int) -> DataFrame:
        viewers, ctr_sum, sum_of_squares = (
            F.col(name).cast("double") for name in ("viewers", "ctr_sum", "ctr_squares")
        )
        variance = F.when(
            viewers > 1,
            F.greatest(sum_of_squares - ctr_sum * ctr_sum / viewers, F.lit(0))
            / (viewers - 1),
        )
        groups_df = _update_summary(
            summary_df,
            ["exp_group"],
            aggregate_groups,
            _get_previous_counts(updates_df, count_exprs),
            updates_df,
        )
        return groups_df.withColumns(
            {
                "global_ctr": ctr(),
                "mean_ctr": F.try_divide(ctr_sum, viewers),
                "var_ctr": variance,
            }
        )

    table = SnapshotTable(spark, target, _EXPERIMENT_SUMS_LAYOUT)
    return start_incremental_summary_query(
        events_df,
        ["exp_group", "user_id"],
        count_exprs,
        merge_batch,
        table,
        state,
        every,
    )


def start_new_users(
    spark: SparkSession,
    *,
    feed: Source,
    target: str,
    state: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain new user counts and next-day retention counts per day and source.

    The state holds one fixed-size row per user: their first event, first even day and first odd day. A user returned
    the next day if and only if those two days are consecutive. A late event that predates a user's first known event
    moves them to another cohort. Their previous cohort is looked up in a changelog partitioned by cohort start date,
    so a batch only reads partitions as far back as its events are late.
    """
    day_number = interval_number("time", DAY)
    first_event = F.min(F.when(F.isnotnull("time"), F.struct("time", "source")))
    changelog = open_table(spark, f"{state}/cohorts", _COHORT_ENTRIES_LAYOUT)

    def first_day_with_parity(parity: int) -> Column:
        return F.min(F.when(F.pmod(day_number, F.lit(2)) == parity, day_number))

    def aggregate_cohorts(users_df: DataFrame) -> DataFrame:
        count_exprs = F.count("*").alias("new_users"), F.count_if(
            "came_next_day"
        ).alias("next_day_users")
        return users_df.groupBy("start_date", "source").agg(*count_exprs)

    def merge_batch(
        summary_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        # Only events from a user's first two days can change their cohort or next-day retention.
        affected_users_df = updates_df.filter(
            F.datediff("batch_start_date", "start_date") <= 1
        )
        entries_df = affected_users_df.withColumnRenamed(
            "first_source", "source"
        ).withColumn("batch", F.lit(batch_id))
        existing_users_df = entries_df.filter(F.col("events") > F.col("batch_events"))
        candidate_cohorts_df = summary_df.filter(
            F.col("start_date") >= existing_users_df.agg(F.min("start_date")).scalar()
        )
        history_df = changelog.read(
            [
                start_date
                for (start_date,) in candidate_cohorts_df.select("start_date")
                .distinct()
                .collect()
            ]
        )
        user_history_df = history_df.filter(F.col("batch") < batch_id).join(
            existing_users_df, "user_id", "left_semi"
        )
        previous_entries_df = (
            user_history_df.groupBy("user_id")
            .agg(F.max_by(F.struct("*"), "batch").alias("entry"))
            .select("entry.*")
        )
        changelog.append(entries_df)
        merged_df = _update_summary(
            summary_df,
            ["start_date", "source"],
            aggregate_cohorts,
            previous_entries_df,
            entries_df,
        )
        return merged_df.filter(F.col("new_users") > 0)

    aggregates = {
        "events": F.count("time"),
        "start_date": utc_day(F.min("time")),
        "first_source": first_event["source"],
        "came_next_day": F.abs(first_day_with_parity(0) - first_day_with_parity(1))
        == 1,
    }
    events_df = filter_known_users(stream_feed(spark, feed, NEW_USER_COLUMNS))
    table = SnapshotTable(spark, target, NEW_USERS_LAYOUT)
    return start_incremental_summary_query(
        events_df,
        ["user_id"],
        aggregates,
        merge_batch,
        table,
        f"{state}/progress",
        every,
    )


def _get_previous_counts(
    updates_df: DataFrame, count_columns: Collection[str]
) -> DataFrame:
    """Return the pre-batch values of `count_columns` for the updated keys, excluding keys first seen in this batch."""
    previous_df = updates_df.withColumns(
        {name: F.col(name) - F.col(f"batch_{name}") for name in count_columns}
    )
    return previous_df.filter(F.greatest(*count_columns) > 0)


def _update_summary(
    summary_df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    old_df: DataFrame,
    new_df: DataFrame,
) -> DataFrame:
    """Return the sums in `summary_df` by `keys`, after retracting `summarize(old_df)` and adding `summarize(new_df)`."""
    additions_df = summarize(new_df)
    combined_df = additions_df.union(negate_measures(summarize(old_df), keys)).union(
        summary_df.select(additions_df.columns)
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in additions_df.columns if name not in keys)
    )

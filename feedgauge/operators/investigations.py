"""Analyze unusual days: the retention of campaign users, and the segments and users behind a DAU drop."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAY, DateRange, utc_day
from feedgauge.functions.measures import sums
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.profiles import latest
from feedgauge.operators.ranking import rank_values
from feedgauge.operators.reshape import explode_by_segment, fill_gaps
from feedgauge.operators.retention import ADS
from feedgauge.operators.selection import (
    both_logs,
    filter_known_users,
    filter_by_date_range,
)
from feedgauge.runtime import checkpoint

DROP_DIMENSIONS = ("country", "city", "os", "source", "gender", "age")
BASELINE_DAYS = 7


def compute_campaign_retention(
    feed: DataFrame, day: date, source: str = ADS
) -> DataFrame:
    """Compare the retention of users acquired from `source` on `day` with that of the source's other users.

    Returns one row per ``day_of_using`` that the campaign cohort has reached. Other users are included
    in a row only if their own cohort is old enough to have reached that day.
    """
    cohort_counts = checkpoint(
        _user_days_since_start(feed, source)
        .groupBy("start_date", "from_source", "day_of_using")
        .agg(F.count("*").alias("active"), F.max("day").alias("day"))
    )
    last_day = cohort_counts.agg(F.max("day")).scalar()
    cohorts = cohort_counts.filter("from_source").withColumns(
        {
            "users": F.max("active").over(Window.partitionBy("start_date")),
            "reach": F.datediff(last_day, "start_date") + 1,
        }
    )
    curves = fill_gaps(
        cohorts, ["start_date"], "day_of_using", last=F.col("reach"), zero=["active"]
    )
    campaign_days = (
        cohort_counts.agg((F.datediff(F.max("day"), F.lit(day)) + 1).alias("reach"))
        .filter(F.col("reach") >= 1)
        .select(F.explode(F.sequence(F.lit(1), "reach")).alias("day_of_using"))
    )
    agg_exprs = []
    for name, in_cohort in {
        "campaign": F.col("start_date") == day,
        "other": F.col("start_date") != day,
    }.items():
        size, active = (
            F.sum(F.when(in_cohort, F.col(count_col)).otherwise(0))
            for count_col in ("users", "active")
        )
        agg_exprs += [
            size.alias(f"{name}_users"),
            active.alias(f"{name}_active"),
            F.try_divide(active, size).alias(f"{name}_rate"),
        ]
    return (
        campaign_days.join(curves, "day_of_using", "left")
        .groupBy("day_of_using")
        .agg(*agg_exprs)
    )


def compute_campaign_active_days(
    feed: DataFrame, day: date, source: str = ADS, horizon_days: int = 14
) -> DataFrame:
    """Compute each cohort's distribution of active days within a user's first `horizon_days` days.

    The cohorts are ``campaign``, the source's other users, and all remaining users. Users who started
    too recently to have a full observation window are excluded.
    """
    cohort_counts = checkpoint(
        _user_days_since_start(feed, source)
        .groupBy("user_id", "start_date", "from_source")
        .agg(
            F.count_if(F.col("day_of_using") <= horizon_days)
            .cast("int")
            .alias("active_days"),
            F.max("day").alias("day"),
        )
        .groupBy("start_date", "from_source", "active_days")
        .agg(F.count("*").alias("users"), F.max("day").alias("day"))
    )
    cohort = (
        F.when(~F.col("from_source"), f"not_{source}")
        .when(F.col("start_date") == day, "campaign")
        .otherwise(f"other_{source}")
    )
    return (
        cohort_counts.filter(
            F.date_add("start_date", horizon_days - 1)
            <= cohort_counts.agg(F.max("day")).scalar()
        )
        .groupBy(cohort.alias("cohort"), "active_days")
        .agg(*sums("users"))
        .withColumn(
            "user_share",
            F.col("users") / F.sum("users").over(Window.partitionBy("cohort")),
        )
    )


def rank_segments_by_user_loss(
    feed: DataFrame,
    day: date,
    dimensions: Sequence[str] = DROP_DIMENSIONS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Rank each dimension's segments by user loss on `day` relative to their baseline daily mean.

    Segments with no users on `day` are retained. Growth is a negative loss, and ties share a rank.
    """
    events = filter_known_users(
        filter_by_date_range(feed, DateRange(day - baseline_days * DAY, day))
    ).withColumn("day", utc_day())
    # Scale the loss by `baseline_days` so it stays an integer and ties compare exactly.
    segments = checkpoint(
        explode_by_segment(
            events.select("day", "user_id", *dimensions).distinct(),
            dimensions,
            keep=("day", "user_id"),
        )
        .distinct()
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count_if(F.col("day") < day).alias("user_days"),
            F.count_if(F.col("day") == day).alias("day_users"),
        )
        .withColumn("lost", F.col("user_days") - F.col("day_users") * baseline_days)
    )
    losses = rank_values(
        segments.groupBy("dimension", "lost").count(), ["dimension"], "lost", "count"
    )
    higher_loss_count = F.col("total") - F.col("before") - F.col("count")
    ranks = checkpoint(
        losses.select(
            "dimension", "lost", (higher_loss_count + 1).cast("int").alias("loss_rank")
        )
    )
    return lookup_join(segments, ranks, ["dimension", "lost"]).select(
        "dimension",
        "dimension_value",
        (F.col("user_days") / baseline_days).alias("baseline_users"),
        "day_users",
        (F.col("lost") / baseline_days).alias("loss"),
        F.try_divide("lost", "user_days").alias("loss_share"),
        "loss_rank",
    )


def find_missing_users(
    feed: DataFrame, messages: DataFrame, day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return users who were active in the baseline period but used neither service on `day`.

    Each row includes the user's last location and OS before `day`, whether that entire city was
    inactive on `day`, and whether the user returned afterwards.
    """
    city_keys = ["country", "city"]
    profile_cols = ["country", "city", "os"]
    events = filter_known_users(
        filter_by_date_range(
            both_logs(feed, messages), DateRange(first=day - baseline_days * DAY)
        )
    )
    # Only presence matters from `day` onward, so null out the attributes and collapse later days into one.
    user_days = events.groupBy(
        "user_id",
        F.least(utc_day(), F.lit(day + DAY)).alias("day"),
        *[F.when(utc_day() < day, F.col(name)).alias(name) for name in profile_cols],
    ).agg(F.max("time").alias("last_seen"))
    in_baseline = F.col("day") < day
    missing_users = (
        user_days.groupBy("user_id")
        .agg(
            F.size(F.collect_set(F.when(in_baseline, F.col("day")))).alias(
                "active_days"
            ),
            latest("last_seen", profile_cols, among=in_baseline),
            F.bool_or(F.col("day") == day).alias("present"),
            F.bool_or(F.col("day") > day).alias("came_back"),
        )
        .filter((F.col("active_days") > 0) & ~F.col("present"))
        .select("user_id", "active_days", "latest.*", "came_back")
    )
    active_cities = checkpoint(
        filter_by_date_range(events, DateRange(day, day))
        .select(*city_keys, F.lit(True).alias("heard"))
        .distinct()
    )
    return lookup_join(missing_users, active_cities, city_keys, "left").select(
        "user_id",
        "active_days",
        "last_seen",
        *profile_cols,
        F.isnull("heard").alias("city_silent"),
        "came_back",
    )


def _user_days_since_start(feed: DataFrame, source: str) -> DataFrame:
    """Return each user's active days, with their ``start_date`` and whether they came from `source` on that date."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        filter_known_users(feed)
        .groupBy("user_id", utc_day().alias("day"))
        .agg(F.bool_or(F.col("source").eqNullSafe(source)).alias("from_source"))
        .withColumns(
            {
                "start_date": F.first("day").over(user_window),
                "from_source": F.first("from_source").over(user_window),
            }
        )
        .withColumn("day_of_using", F.datediff("day", "start_date") + 1)
    )

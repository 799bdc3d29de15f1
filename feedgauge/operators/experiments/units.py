"""The experiment unit table (one row per group and user) and the metrics derived from it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import ALL_DAYS, DateRange
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.measures import ctr, likes, overall_ctr, sums, views
from feedgauge.operators.ranking import quantile, rank_values
from feedgauge.operators.selection import filter_known_users, filter_by_date_range

# Smoothing pseudocount: each user is treated as having this many extra views at the group's CTR.
PRIOR_VIEWS = 5
BUCKETS = 50


class Groups(NamedTuple):
    """The two groups being compared. Results label the control arm a and the treatment arm b."""

    control: int
    treatment: int

    def sides(self, value: Column | str) -> tuple[Column, Column]:
        """Return control and treatment columns, each holding `value` for its group's rows and null otherwise."""
        value = F.col(value) if isinstance(value, str) else value
        control, treatment = (
            F.when(F.col("exp_group") == group, value) for group in self
        )
        return control, treatment


def filter_experiment_events(
    feed: DataFrame,
    date_range: DateRange = ALL_DAYS,
    groups: Sequence[int] | None = None,
) -> DataFrame:
    """Filter to known users' events within `date_range` and in `groups` (any non-null group by default)."""
    group = F.col("exp_group")
    return filter_known_users(filter_by_date_range(feed, date_range)).filter(
        group.isNotNull() if groups is None else group.isin(*groups)
    )


def compute_user_ctr(events: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Build the unit table of likes, views and CTR per group, user and any extra grouping keys in `by`.

    A user who appears in two groups gets a row in each. CTR is null if there are no views, and can exceed 1.
    """
    return (
        events.groupBy(*by, "exp_group", "user_id")
        .agg(likes(), views())
        .select("*", ctr())
    )


def compute_group_moments(units: DataFrame) -> DataFrame:
    """Compute each group's totals and the mean and sample variance of its viewers' CTRs."""
    return units.groupBy("exp_group").agg(
        *_unit_totals(),
        overall_ctr().alias("global_ctr"),
        F.avg("ctr").alias("mean_ctr"),
        F.var_samp("ctr").alias("var_ctr"),
    )


def summarize_groups(units: DataFrame) -> DataFrame:
    """Compute each group's totals and the mean and exact median of its viewers' CTRs."""
    totals_by_ctr = units.groupBy("exp_group", "ctr").agg(*_unit_totals())
    return (
        rank_values(totals_by_ctr, ["exp_group"], "ctr", "viewers")
        .groupBy("exp_group")
        .agg(
            *sums("users", "viewers", "likes", "views"),
            overall_ctr().alias("global_ctr"),
            F.try_divide(
                F.sum(F.col("ctr") * F.col("viewers")), F.sum("viewers")
            ).alias("mean_ctr"),
            quantile("ctr", 0.5).alias("median_ctr"),
        )
    )


def baseline_ctr(units: DataFrame, group: int | None = None) -> Column:
    """Return the overall CTR of `group`, or of all units if it is None, as a scalar subquery."""
    # Unlike a filter, conditional aggregation lets Spark reuse the shuffle that produced the units.
    in_baseline = F.lit(True) if group is None else F.col("exp_group") == group
    total_likes, total_views = (
        F.sum(F.when(in_baseline, F.col(name))) for name in ("likes", "views")
    )
    return units.agg(F.try_divide(total_likes, total_views)).scalar()


def smooth_ctr(baseline: Column, prior_views: float = PRIOR_VIEWS) -> Column:
    """Shrink a unit's CTR towards `baseline`, with stronger shrinkage for units with fewer views."""
    return F.try_divide(
        F.col("likes") + baseline * prior_views, F.col("views") + prior_views
    )


def linearize_likes(baseline: Column) -> Column:
    """Return a unit's likes minus the likes expected at the `baseline` CTR.

    The mean of this metric tracks the group's overall CTR, but it is a per-user value suitable for a t-test.
    """
    return F.col("likes") - baseline * F.col("views")


def with_smoothed_ctr(
    units: DataFrame, groups: Sequence[int], prior_views: float = PRIOR_VIEWS
) -> DataFrame:
    """Add ``group_ctr``, the overall CTR of the unit's group, and ``smoothed_ctr``, which uses it as the prior."""
    group_ctr = F.coalesce(
        *[
            F.when(F.col("exp_group") == group, baseline_ctr(units, group))
            for group in groups
        ]
    )
    return units.withColumn("group_ctr", group_ctr).withColumn(
        "smoothed_ctr", smooth_ctr(F.col("group_ctr"), prior_views)
    )


def bucket_ctr(
    units: DataFrame, num_buckets: int = BUCKETS, id_bits: int = 64
) -> DataFrame:
    """Hash each group's users into `num_buckets` buckets and compute each bucket's totals and overall CTR.

    The hash is computed on the ID's bytes, so to match another system's buckets, `id_bits` (64 or 32)
    must equal the ID width in that system.
    """
    user_id = F.col("user_id")
    id_by_width = {
        64: user_id,
        32: F.shiftright(F.shiftleft(user_id, 32), 32).cast("int"),
    }
    if id_bits not in id_by_width:
        raise ValueError(f"Ids have 32 or 64 bits, got {id_bits}.")
    return units.groupBy(
        "exp_group", hash_bucket(id_by_width[id_bits], num_buckets).alias("bucket")
    ).agg(
        F.count("*").alias("users"),
        *sums("likes", "views"),
        overall_ctr().alias("bucket_ctr"),
    )


def tally(units: DataFrame) -> DataFrame:
    """Build a frequency table of ``users`` per group and (likes, views) pair.

    Most users share a few low-count pairs, so this is much smaller than the unit table and is
    sufficient for resampling and model fitting.
    """
    return units.groupBy("exp_group", "likes", "views").agg(F.count("*").alias("users"))


def _unit_totals() -> list[Column]:
    return [
        F.count("*").alias("users"),
        F.count("ctr").alias("viewers"),
        *sums("likes", "views"),
    ]

"""Distributions of experiment metrics for histograms, box plots and scatter plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import utc_day
from feedgauge.functions.measures import users
from feedgauge.operators.experiments.units import (
    Groups,
    baseline_ctr,
    bucket_ctr,
    filter_experiment_events,
    linearize_likes,
    compute_user_ctr,
    with_smoothed_ctr,
)
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.ranking import quantile, rank_values
from feedgauge.operators.reshape import (
    explode_by_segment,
    explode_variants,
    add_placeholder_rows,
)
from feedgauge.operators.selection import filter_known_users
from feedgauge.runtime import checkpoint

BINS = 20
PROFILE_COLUMNS = ("gender", "age", "country", "os")
BOX_DIMENSIONS = ("country", "os", "gender")
TRACKED_PERCENTILES = (10, 25, 50, 75, 90)

# Maximum whisker length in interquartile ranges (IQR), with a tolerance for floating-point error.
_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-12


def compute_histogram(
    samples: DataFrame, metric_groups: Mapping[str, Sequence[int]], num_bins: int = BINS
) -> DataFrame:
    """Count ``value`` in equal-width bins per ``metric`` and ``exp_group``. A metric's groups share bin edges.

    `metric_groups` maps each metric to the groups to include. A metric with any values gets a row for every
    group and bin. Its maximum falls in the last bin, unless all values are equal, which puts them in the first.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    included_groups = F.coalesce(
        *[
            F.when(F.col("metric") == metric, F.lit(list(metric_groups[metric])))
            for metric in metric_groups
        ]
    )
    values = samples.filter(
        F.array_contains(included_groups, F.col("exp_group")) & value.isNotNull()
    )
    bounds = values.groupBy("metric").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    bin_offset = F.coalesce(
        F.try_divide((value - low) * num_bins, high - low), F.lit(0)
    )
    # Safe to broadcast: one row per metric.
    binned = values.join(F.broadcast(bounds), "metric").select(
        "*", _bin_number(bin_offset, num_bins)
    )
    all_bins = bounds.withColumn("exp_group", F.explode(included_groups)).withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("metric", "exp_group", "bin")
        .agg(
            F.max(low + (F.col("bin") - 1) * (high - low) / num_bins).alias("bin_low"),
            F.max(low + F.col("bin") * (high - low) / num_bins).alias("bin_high"),
            F.count(value).alias("frequency"),
        )
    )


def compute_metric_histograms(
    units: DataFrame, groups: Groups, num_bins: int = BINS
) -> DataFrame:
    """Compute histograms of raw CTR, smoothed CTR, linearized likes and bucket CTR for both groups.

    Linearization uses the CTR of all units, which may include other groups. `units` is read
    several times and should be materialized or cached.
    """
    user_metrics = ["ctr", "smoothed_ctr", "linearized_likes"]
    samples = (
        with_smoothed_ctr(units, groups)
        .withColumn("linearized_likes", linearize_likes(baseline_ctr(units)))
        .unpivot("exp_group", user_metrics, "metric", "value")
        .unionByName(
            bucket_ctr(units).unpivot("exp_group", "bucket_ctr", "metric", "value")
        )
    )
    return compute_histogram(
        samples, dict.fromkeys([*user_metrics, "bucket_ctr"], groups), num_bins
    )


def compute_bootstrap_histograms(
    differences: DataFrame, groups: Groups, num_bins: int = BINS
) -> DataFrame:
    """Compute histograms of each group's bootstrap ``ctr`` and of the ``difference``, reported under treatment."""
    metrics = [
        {"metric": "ctr", "exp_group": groups.control, "value": F.col("ctr_a")},
        {"metric": "ctr", "exp_group": groups.treatment, "value": F.col("ctr_b")},
        {
            "metric": "difference",
            "exp_group": groups.treatment,
            "value": F.col("difference"),
        },
    ]
    return compute_histogram(
        differences.select(explode_variants(metrics)),
        {"ctr": groups, "difference": [groups.treatment]},
        num_bins,
    )


def p_value_histogram(
    p_values: DataFrame, num_tests: int, num_bins: int = BINS
) -> DataFrame:
    """Count p-values in equal-width bins from 0 to 1, with the ``expected`` count under a uniform distribution."""
    p_value = F.col("p_value")
    binned = p_values.filter(p_value.isNotNull()).select(
        p_value, _bin_number(p_value * num_bins, num_bins)
    )
    return (
        add_placeholder_rows(
            binned, [{"bin": bin_number} for bin_number in range(1, num_bins + 1)]
        )
        .groupBy("bin")
        .agg(
            ((F.col("bin") - 1) / num_bins).alias("bin_low"),
            (F.col("bin") / num_bins).alias("bin_high"),
            F.count("p_value").alias("frequency"),
            F.lit(num_tests / num_bins).alias("expected"),
        )
    )


def join_user_profiles(units: DataFrame, feed: DataFrame) -> DataFrame:
    """Join one group's units to user profiles, returning a row for each distinct profile a user has in `feed`."""
    profiles = filter_known_users(feed).select("user_id", *PROFILE_COLUMNS).distinct()
    return profiles.join(units.select("user_id", "likes", "views", "ctr"), "user_id")


def summarize_ctr_by_age_gender(units_with_profiles: DataFrame) -> DataFrame:
    """Aggregate `join_user_profiles` output into viewer counts and mean, min and max CTR per age and gender."""
    return (
        units_with_profiles.filter(F.col("ctr").isNotNull())
        .groupBy("age", "gender")
        .agg(
            F.count("*").alias("points"),
            users(),
            F.avg("ctr").alias("mean_ctr"),
            F.min("ctr").alias("min_ctr"),
            F.max("ctr").alias("max_ctr"),
        )
    )


def compute_box_plot_stats(
    df: DataFrame, value_column: str, dimensions: Sequence[str] = BOX_DIMENSIONS
) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of `value_column` per segment.

    The whiskers are the most extreme values within 1.5 IQR of the quartiles.
    """
    segment_keys = ["dimension", "dimension_value"]
    frequencies = checkpoint(
        explode_by_segment(
            df.filter(F.col(value_column).isNotNull()), dimensions, keep=[value_column]
        )
        .groupBy(*segment_keys, value_column)
        .count()
    )
    levels = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    quartiles = checkpoint(
        rank_values(frequencies, segment_keys, value_column, "count")
        .groupBy(segment_keys)
        .agg(
            F.sum("count").alias("points"),
            *[quantile(value_column, p).alias(name) for name, p in levels.items()],
        )
    )
    fence_offset = (
        F.col("q75") - F.col("q25")
    ) * _WHISKER_IQR_FACTOR + _FENCE_TOLERANCE
    is_inlier = F.col(value_column).between(
        F.col("q25") - fence_offset, F.col("q75") + fence_offset
    )
    return (
        lookup_join(frequencies, quartiles, segment_keys)
        .groupBy(quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, F.col(value_column))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_column))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def estimate_daily_ctr_quantiles(
    feed: DataFrame,
    percentiles: Sequence[int] = TRACKED_PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of viewer CTR per day and group, with a relative rank error of at most 1/`accuracy`."""
    viewers = compute_user_ctr(
        filter_experiment_events(feed), by=[utc_day().alias("day")]
    ).filter(F.col("views") > 0)
    estimates = F.percentile_approx(
        "ctr", [percentile / 100 for percentile in percentiles], accuracy
    )
    return viewers.groupBy("day", "exp_group").agg(
        F.count("*").alias("users"),
        *[
            estimates[index].alias(f"q{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def _bin_number(bin_offset: Column, num_bins: int) -> Column:
    return F.least(F.floor(bin_offset) + 1, F.lit(num_bins)).cast("int").alias("bin")

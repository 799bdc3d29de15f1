"""Hypothesis tests for an experiment's effect on CTR."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import DateRange, utc_day
from feedgauge.functions.measures import (
    ctr,
    likes,
    overall_ctr,
    round_half_even,
    sums,
    views,
)
from feedgauge.operators.experiments.resampling import REPLICATES, run_poisson_bootstrap
from feedgauge.operators.experiments.significance import (
    ALPHA,
    Comparison,
    mann_whitney_test,
    welch_test,
    run_welch_tests,
)
from feedgauge.operators.experiments.units import (
    PRIOR_VIEWS,
    Groups,
    baseline_ctr,
    bucket_ctr,
    filter_experiment_events,
    linearize_likes,
    smooth_ctr,
    compute_user_ctr,
    with_smoothed_ctr,
)
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.reshape import (
    explode_by_segment,
    fill_gaps,
    explode_variants,
    add_placeholder_rows,
)

SEGMENT_DIMENSIONS = ("gender", "age", "os", "country", "source")


def run_smoothed_ctr_tests(
    units: DataFrame,
    groups: Groups,
    prior_views: float = PRIOR_VIEWS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on CTR smoothed towards each group's overall CTR, for two populations.

    In ``own``, each sample contains only its group's users. In ``pooled``, each sample contains the
    users of both groups, which isolates the effect of the two priors on the result.
    """
    smoothed = units.filter(F.col("exp_group").isin(*groups)).withColumns(
        {
            arm: smooth_ctr(baseline_ctr(units, group), prior_views)
            for arm, group in zip("ab", groups)
        }
    )
    comparisons = [
        Comparison({"population": "own"}, groups.sides("a")[0], groups.sides("b")[1]),
        Comparison({"population": "pooled"}, F.col("a"), F.col("b")),
    ]
    return run_welch_tests(smoothed, comparisons, alpha)


def run_linearized_tests(
    units: DataFrame,
    group_pairs: Sequence[Groups],
    baseline_group: int | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on linearized likes for each pair of groups.

    Linearization uses the CTR of `baseline_group`, or the CTR of all units if it is None.
    """
    linearized = units.withColumn(
        "value", linearize_likes(baseline_ctr(units, baseline_group))
    )
    comparisons = [
        Comparison(
            {"group_a": pair.control, "group_b": pair.treatment}, *pair.sides("value")
        )
        for pair in group_pairs
    ]
    return run_welch_tests(linearized, comparisons, alpha)


def run_bucket_tests(
    buckets: DataFrame, groups: Groups, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on `bucket_ctr` output, reporting t or U as ``statistic``."""
    arm_values = groups.sides("bucket_ctr")

    def format_result(
        method: str, result: DataFrame, statistic_column: str
    ) -> DataFrame:
        defined_statistic = F.when(
            F.col("p_value").isNotNull(), F.col(statistic_column)
        ).alias("statistic")
        return result.select(
            F.lit(method).alias("method"),
            "n_a",
            "n_b",
            defined_statistic,
            "p_value",
            "rejected",
        )

    return format_result(
        "welch", welch_test(buckets, *arm_values, alpha=alpha), "t_stat"
    ).unionByName(
        format_result(
            "mann_whitney", mann_whitney_test(buckets, *arm_values, alpha=alpha), "u_a"
        )
    )


def scorecard(
    units: DataFrame,
    groups: Groups,
    seed: int,
    replicates: int = REPLICATES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run six significance tests on one experiment, rounding p-values to four decimal places.

    ``bootstrap_welch`` treats replicates as observations, so its rejection rate grows with the number of
    replicates; use `resampling.summarize_ctr_difference` for valid bootstrap inference. `units` is read
    several times and should be materialized or cached.
    """

    def select_metric(df: DataFrame, value_column: str, prefix: str) -> DataFrame:
        values = df.select(
            F.lit(prefix).alias("prefix"),
            "exp_group",
            F.col(value_column).alias("value"),
        )
        return add_placeholder_rows(values, [{"prefix": prefix}])

    def format_results(results: DataFrame, test_name: str) -> DataFrame:
        p_value = round_half_even(F.col("p_value"), 4).alias("p_value")
        return results.select(
            F.concat("prefix", F.lit(test_name)).alias("method"), p_value, "rejected"
        )

    u_test_input = select_metric(units, "ctr", "").union(
        select_metric(bucket_ctr(units), "bucket_ctr", "bucket_")
    )
    t_test_input = u_test_input.union(
        select_metric(with_smoothed_ctr(units, groups), "smoothed_ctr", "smoothed_")
    ).union(
        select_metric(
            run_poisson_bootstrap(units, seed, replicates), "ctr", "bootstrap_"
        )
    )
    arm_values = groups.sides("value")
    return format_results(
        welch_test(t_test_input, *arm_values, by=["prefix"], alpha=alpha), "welch"
    ).union(
        format_results(
            mann_whitney_test(u_test_input, *arm_values, by=["prefix"], alpha=alpha),
            "mann_whitney",
        )
    )


def run_segment_tests(
    events: DataFrame,
    groups: Groups,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on user CTR within each segment of the `filter_experiment_events` output.

    Each event is assigned to segments by its own attributes. No multiple testing correction is applied.
    """
    segment_keys = ["dimension", "dimension_value"]
    units = (
        explode_by_segment(
            compute_user_ctr(events, by=dimensions),
            dimensions,
            keep=("exp_group", "user_id", "likes", "views"),
        )
        .groupBy(*segment_keys, "exp_group", "user_id")
        .agg(overall_ctr().alias("ctr"))
    )
    return welch_test(units, *groups.sides("ctr"), by=segment_keys, alpha=alpha)


def run_cumulative_tests(
    feed: DataFrame, date_range: DateRange, groups: Groups, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on cumulative linearized likes for each day in `date_range`.

    Linearization uses the cumulative CTR of all groups through that day.
    """
    events = filter_experiment_events(feed, date_range).withColumn(
        "day", F.unix_date(utc_day())
    )
    last_day = F.unix_date(F.lit(date_range.last))
    baselines = (
        events.groupBy("day")
        .agg(likes(), views())
        .withColumn("day", F.explode(F.sequence("day", last_day)))
        .groupBy("day")
        .agg(overall_ctr().alias("baseline"))
    )
    unit_keys = ["exp_group", "user_id"]
    cumulative_window = Window.partitionBy(unit_keys).orderBy("day")
    running_totals = compute_user_ctr(
        events.filter(F.col("exp_group").isin(*groups)), by=["day"]
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("likes", "views")}
    )
    linearized = (
        fill_gaps(running_totals, unit_keys, "day", last=last_day)
        # Safe to broadcast: one row per day of the experiment.
        .join(F.broadcast(baselines), "day").select(
            F.date_from_unix_date("day").alias("day"),
            "exp_group",
            linearize_likes(F.col("baseline")).alias("value"),
        )
    )
    padded = add_placeholder_rows(
        linearized, [{"day": day} for day in date_range.dates()]
    )
    return welch_test(padded, *groups.sides("value"), by=["day"], alpha=alpha)


def build_registry_units(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the unit table for every experiment in `registry` in a single pass over the feed.

    ``is_control`` identifies the arm. An experiment with a null end date is still running.
    """
    date_bounds = registry.agg(
        F.min("start_date"), F.max("end_date"), F.bool_or(F.isnull("end_date"))
    )
    first_day, last_day, any_running = date_bounds.first()
    events = filter_experiment_events(
        feed, DateRange(first_day, None if any_running else last_day)
    )
    arms = registry.select(
        "experiment_id",
        "start_date",
        "end_date",
        explode_variants(
            [
                {"is_control": True, "exp_group": F.col("control_group")},
                {"is_control": False, "exp_group": F.col("test_group")},
            ]
        ),
    )
    is_running = F.col("day").between(
        F.col("start_date"), F.coalesce("end_date", "day")
    )
    return (
        lookup_join(
            compute_user_ctr(events, by=[utc_day().alias("day")]),
            arms,
            ["exp_group"],
            where=is_running,
        )
        .groupBy("experiment_id", "is_control", "user_id")
        .agg(*sums("likes", "views"))
    )


def run_registry_tests(
    units: DataFrame, registry: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on CTR and linearized likes for each experiment in `registry`.

    Linearization uses the CTR of the experiment's control group. `units`, the output of
    `build_registry_units`, is read several times and should be materialized or cached.
    """
    baselines = (
        units.filter("is_control")
        .groupBy("experiment_id")
        .agg(overall_ctr().alias("baseline"))
    )
    metrics = [
        {"metric": "ctr", "value": ctr()},
        {"metric": "linearized_likes", "value": linearize_likes(F.col("baseline"))},
    ]
    metric_values = (
        lookup_join(units, baselines, ["experiment_id"], "left")
        .unionByName(registry.select("experiment_id"), allowMissingColumns=True)
        .select("experiment_id", "is_control", explode_variants(metrics))
    )
    return welch_test(
        metric_values,
        _arm_value(True),
        _arm_value(False),
        by=["experiment_id", "metric"],
        alpha=alpha,
    )


def _arm_value(is_control: bool) -> Column:
    return F.when(F.col("is_control") == is_control, F.col("value"))

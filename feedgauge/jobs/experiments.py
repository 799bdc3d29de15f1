"""A/B testing jobs, from group assignment to significance testing, that persist each step's tables.

Jobs that take `output` write their tables to that directory and overwrite them on rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange
from feedgauge.operators.experiments import (
    assignment,
    comparisons,
    distributions,
    resampling,
)
from feedgauge.operators.experiments.significance import ALPHA
from feedgauge.operators.experiments.units import (
    Groups,
    filter_experiment_events,
    compute_user_ctr,
)
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.runtime import cached
from feedgauge.sinks.tables import TableLayout, open_table, store
from feedgauge.sources.logs import Source, read_experiments, read_feed

EXPERIMENT_RESULTS = TableLayout(
    "experiment_id bigint, metric string, n_a bigint, n_b bigint, mean_a double, mean_b double, "
    "t_stat double, df double, p_value double, rejected boolean",
    partition_by="experiment_id",
)


def split_users(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    days: DateRange,
    salt: str = assignment.DEFAULT_SALT,
    group_count: int = assignment.GROUP_COUNT,
) -> DataFrame:
    """Assign the users active during `days` to experiment groups, and return the group sizes.

    Writes ``assignment``.
    """
    assignments_df = assignment.assign_groups(
        filter_by_date_range(read_feed(spark, feed), days), salt, group_count
    )
    return assignment.count_users_per_group(store(assignments_df, output, "assignment"))


def check_split(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    days: DateRange,
    groups: Groups,
    seed: int,
    sample_size: int = resampling.SAMPLE_SIZE,
    tests: int = resampling.AA_TESTS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run A/A tests on two untreated groups, and return the false positive rate.

    Writes ``units``, ``p_values`` and ``p_value_histogram``, which is uniform if the split is unbiased.
    """
    units_df = _store_user_ctr(spark, feed, output, days, groups)
    population = resampling.count_aa_population(units_df, groups, sample_size)
    p_values_df = store(
        resampling.run_aa_tests(units_df, groups, population, seed, tests),
        output,
        "p_values",
    )
    store(
        distributions.p_value_histogram(p_values_df, tests), output, "p_value_histogram"
    )
    return resampling.compute_false_positive_rate(p_values_df, population, tests, alpha)


def score_experiment(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    days: DateRange,
    groups: Groups,
    seed: int,
    replicates: int = resampling.REPLICATES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Evaluate an experiment's effect on CTR with six statistical tests.

    Writes ``units`` and ``scorecard``.
    """
    units_df = _store_user_ctr(spark, feed, output, days, groups)
    return store(
        comparisons.scorecard(units_df, groups, seed, replicates, alpha),
        output,
        "scorecard",
    )


def bootstrap_experiment(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    days: DateRange,
    groups: Groups,
    seed: int,
    replicates: int = resampling.REPLICATES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the difference in overall CTR (treatment minus control).

    Writes ``units``, ``replicates`` (with the difference per replicate) and their ``histograms``.
    """
    units_df = _store_user_ctr(spark, feed, output, days, groups)
    bootstrap_df = resampling.run_poisson_bootstrap(units_df, seed, replicates)
    differences_df = store(
        resampling.compute_replicate_differences(bootstrap_df, groups),
        output,
        "replicates",
    )
    store(
        distributions.compute_bootstrap_histograms(differences_df, groups),
        output,
        "histograms",
    )
    return resampling.summarize_ctr_difference(units_df, differences_df, groups, alpha)


def evaluate_register(
    spark: SparkSession,
    *,
    feed: Source,
    experiments: Source,
    target: str,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run significance tests for every experiment in the registry, and return the results.

    Overwrites these experiments' partitions in `target` and leaves other partitions unchanged.
    """
    registry_df = read_experiments(spark, experiments)
    units_df = comparisons.build_registry_units(read_feed(spark, feed), registry_df)
    table = open_table(spark, target, EXPERIMENT_RESULTS)
    with cached(units_df):
        table.replace_partitions(
            comparisons.run_registry_tests(units_df, registry_df, alpha)
        )
    return table.read().join(registry_df, "experiment_id", "left_semi")


def _store_user_ctr(
    spark: SparkSession, feed: Source, output: str, days: DateRange, groups: Groups
) -> DataFrame:
    return store(
        compute_user_ctr(
            filter_experiment_events(read_feed(spark, feed), days, groups)
        ),
        output,
        "units",
    )

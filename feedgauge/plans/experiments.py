"""Plans for analyzing a ranker experiment, from group assignment to segment-level treatment effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange
from feedgauge.jobs import experiments as jobs
from feedgauge.operators.experiments import (
    assignment,
    comparisons,
    distributions,
    power,
    resampling,
    significance,
    units,
)
from feedgauge.operators.experiments.units import Groups
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import (
    AA_GROUPS,
    AA_WEEK,
    SECOND_TEST_GROUPS,
    SEED,
    SPLIT_WEEK,
    TEST_GROUPS,
    TEST_WEEK,
)
from feedgauge.runtime import checkpoint, new_run_dir


def ab_test_power(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = AA_WEEK,
    sample_sizes: Sequence[int] = power.SAMPLE_SIZES,
    lifts_pct: Sequence[int] = power.LIFTS_PCT,
    trials: int = power.TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the power of four tests to detect a lift in likes at each sample size, using an untreated week.

    Run this before an experiment to choose the test and the sample size per group.
    """
    return power.estimate_power(
        filter_by_date_range(Dataset(spark, data_dir).feed(), days),
        seed,
        sample_sizes,
        lifts_pct,
        trials,
    )


def split_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = SPLIT_WEEK,
    salt: str = assignment.DEFAULT_SALT,
    group_count: int = assignment.GROUP_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Assign the users active in `days` to experiment groups, write the assignments, and return the group sizes.

    Assignment uses a salted hash of the user ID, so any service can compute it independently.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "split")
    return jobs.split_users(
        spark, feed=feed, output=output, days=days, salt=salt, group_count=group_count
    )


def group_balance(
    spark: SparkSession, data_dir: str, *, days: DateRange = TEST_WEEK
) -> DataFrame:
    """Test for sample ratio mismatch and count the users who appear in multiple experiment groups.

    Unequal or overlapping groups indicate faulty assignment, which invalidates any test on them.
    """
    return assignment.check_group_balance(
        filter_by_date_range(Dataset(spark, data_dir).feed(), days)
    )


def group_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = AA_WEEK,
    groups: Groups = AA_GROUPS,
    size: int = resampling.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random sample of `size` viewers from each group for inspection."""
    return resampling.sample_units(
        user_ctr(spark, data_dir, days=days, groups=groups), seed, size
    )


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = AA_WEEK,
    groups: Groups = AA_GROUPS,
    sample_size: int = resampling.SAMPLE_SIZE,
    tests: int = resampling.AA_TESTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the sample means, sample variances and p-value of each A/A test."""
    user_ctr_df = checkpoint(user_ctr(spark, data_dir, days=days, groups=groups))
    return resampling.run_aa_tests(
        user_ctr_df,
        groups,
        resampling.count_aa_population(user_ctr_df, groups, sample_size),
        seed,
        tests,
    )


def aa_false_positive_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = AA_WEEK,
    groups: Groups = AA_GROUPS,
    sample_size: int = resampling.SAMPLE_SIZE,
    tests: int = resampling.AA_TESTS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Estimate the false positive rate from repeated A/A tests.

    Run this before an experiment: a rate well above 5% means the group assignment or the test is unreliable.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "split-check")
    return jobs.check_split(
        spark,
        feed=feed,
        output=output,
        days=days,
        groups=groups,
        seed=seed,
        sample_size=sample_size,
        tests=tests,
    )


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Sequence[int] | None = None,
) -> DataFrame:
    """Compute likes, views and CTR per user and experiment group, the base input for every test."""
    return units.compute_user_ctr(
        units.filter_experiment_events(Dataset(spark, data_dir).feed(), days, groups)
    )


def group_summary(
    spark: SparkSession, data_dir: str, *, days: DateRange = TEST_WEEK
) -> DataFrame:
    """Summarize each experiment group's size, overall CTR, and mean and median user CTR."""
    return units.summarize_groups(user_ctr(spark, data_dir, days=days))


def ab_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Evaluate an experiment with six statistical methods, since no single one detects every kind of effect."""
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "scorecard")
    return jobs.score_experiment(
        spark, feed=feed, output=output, days=days, groups=groups, seed=seed
    )


def welch_ttest(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Compare mean user CTR between two groups with Welch's t-test, which does not assume equal variances."""
    return significance.welch_test(
        user_ctr(spark, data_dir, days=days, groups=groups), *groups.sides("ctr")
    )


def mann_whitney(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Compare user CTR between two groups with the Mann-Whitney U test.

    As a rank test, it can detect a distribution change that leaves the mean unchanged.
    """
    user_ctr_df = user_ctr(spark, data_dir, days=days, groups=groups)
    return significance.mann_whitney_test(user_ctr_df, *groups.sides("ctr"))


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Shrink each user's CTR towards their group's CTR, with stronger shrinkage for users with fewer views.

    This prevents one like on one view from counting as a CTR of 100%.
    """
    return units.with_smoothed_ctr(
        user_ctr(spark, data_dir, days=days, groups=groups), groups
    ).drop("ctr")


def smoothed_ctr_test(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Test for a difference in mean smoothed CTR, and report how much of it is due to smoothing alone."""
    return comparisons.run_smoothed_ctr_tests(
        user_ctr(spark, data_dir, days=days, groups=groups), groups
    )


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Hash each group's users into 50 buckets and compute the overall CTR per bucket.

    Bucketing turns a group-level ratio metric into a sample of approximately normal values.
    """
    return units.bucket_ctr(user_ctr(spark, data_dir, days=days, groups=groups))


def bucket_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Test for a difference in overall CTR by running Welch and Mann-Whitney tests on the bucket CTRs."""
    return comparisons.run_bucket_tests(
        bucket_ctr(spark, data_dir, days=days, groups=groups), groups
    )


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    control: int = TEST_GROUPS.control,
) -> DataFrame:
    """Compute each user's linearized likes (actual minus expected) against the pooled and control CTR baselines.

    Unlike user CTR, this metric weights users by activity, as overall CTR does.
    """
    user_ctr_df = user_ctr(spark, data_dir, days=days)
    baseline_groups = {"linearized_pooled": None, "linearized_control": control}
    return user_ctr_df.drop("ctr").withColumns(
        {
            name: units.linearize_likes(units.baseline_ctr(user_ctr_df, group))
            for name, group in baseline_groups.items()
        }
    )


def linearized_test(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    pairs: Sequence[Groups] = (TEST_GROUPS, SECOND_TEST_GROUPS),
    baseline_group: int | None = None,
) -> DataFrame:
    """Test each pair of groups on linearized likes, a more sensitive metric than user CTR."""
    return comparisons.run_linearized_tests(
        user_ctr(spark, data_dir, days=days), pairs, baseline_group
    )


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the sampling distribution of each group's overall CTR with 2,000 Poisson resamples of its users."""
    return resampling.run_poisson_bootstrap(
        user_ctr(spark, data_dir, days=days, groups=groups), seed
    )


def bootstrap_test(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test on the bootstrap replicates, as reported in the scorecard's bootstrap row."""
    replicates = poisson_bootstrap(spark, data_dir, days=days, groups=groups, seed=seed)
    return significance.welch_test(replicates, *groups.sides("ctr"))


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Estimate the treatment effect on overall CTR, with a 95% bootstrap confidence interval.

    Unlike a p-value, this gives the effect size.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "bootstrap")
    return jobs.bootstrap_experiment(
        spark, feed=feed, output=output, days=days, groups=groups, seed=seed
    )


def experiment_batch_tests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Test every experiment in the registry on both user CTR and linearized likes.

    A single scan of the feed covers all experiments, even when their date ranges overlap.
    """
    dataset = Dataset(spark, data_dir)
    target = f"{output or new_run_dir(spark, 'experiment-results')}/results"
    return jobs.evaluate_register(
        spark,
        feed=dataset.feed(),
        experiments=dataset.path("experiments"),
        target=target,
    )


def segment_ab_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Test user CTR within each gender, age, OS, country and source segment.

    Positive and negative effects in different segments can cancel out in the overall average.
    """
    return comparisons.run_segment_tests(
        units.filter_experiment_events(Dataset(spark, data_dir).feed(), days, groups),
        groups,
    )


def cumulative_ab_test(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Test linearized likes on the cumulative data through each day of the experiment.

    An effect that decays over time is likely a novelty effect.
    """
    return comparisons.run_cumulative_tests(
        Dataset(spark, data_dir).feed(), days, groups
    )


def metric_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Compute 20-bin histograms of four CTR metrics, with shared bin edges so the two groups can be overlaid."""
    return distributions.compute_metric_histograms(
        checkpoint(user_ctr(spark, data_dir, days=days)), groups
    )


def ctr_by_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    group: int = TEST_GROUPS.treatment,
) -> DataFrame:
    """Join treated users' CTRs to their profile attributes for segment analysis."""
    feed = Dataset(spark, data_dir).feed()
    return distributions.join_user_profiles(
        units.compute_user_ctr(units.filter_experiment_events(feed, days, [group])),
        feed,
    )


def segment_box_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    group: int = TEST_GROUPS.treatment,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of treated users' CTR for each country, OS and gender."""
    return distributions.compute_box_plot_stats(
        ctr_by_profile(spark, data_dir, days=days, group=group), "ctr"
    )


def ctr_by_age_gender(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    group: int = TEST_GROUPS.treatment,
) -> DataFrame:
    """Compute the mean, minimum and maximum of treated users' CTR by age and gender."""
    return distributions.summarize_ctr_by_age_gender(
        ctr_by_profile(spark, data_dir, days=days, group=group)
    )


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of user CTR per day and group to track distribution shifts."""
    return distributions.estimate_daily_ctr_quantiles(Dataset(spark, data_dir).feed())

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedgauge.operators.experiments import resampling
from feedgauge.operators.experiments.units import Groups
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from feedgauge.plans import experiments
from feedgauge.plans.defaults import AA_GROUPS, AA_WEEK
from tests.builders import DataFrameBuilder
from tests.compare import assert_same_rows, collect_sorted_rows

GROUPS = Groups(1, 2)


def make_random_pairs(count, seed=0):
    rng = np.random.default_rng(seed)
    views = rng.geometric(0.1, count) - 1
    return list(zip(rng.binomial(views, 0.2), views))


def repartition_with_task_retries(units_df):
    """Repartition the DataFrame and fail each task's first attempt to force a retry."""

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")
        yield from batches

    return units_df.repartition(3, F.hash("likes", "user_id")).mapInArrow(
        fail_once, units_df.schema
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: resampling.run_poisson_bootstrap(df, seed, replicates=20),
        lambda df, seed: resampling.sample_units(df, seed, size=20),
        lambda df, seed: resampling.run_aa_tests(
            df, GROUPS, resampling.count_aa_population(df, GROUPS), seed, 20
        ),
    ],
    ids=["bootstrap", "sample", "aa"],
)
def test_sampling_depends_on_seed_not_partitioning_or_retries(build, draw):
    units_df = build.units({1: make_random_pairs(100), 2: make_random_pairs(120)})
    baseline_rows = collect_sorted_rows(draw(units_df, -1))
    assert (
        collect_sorted_rows(draw(repartition_with_task_retries(units_df), -1))
        == baseline_rows
    )
    assert collect_sorted_rows(draw(units_df, 2)) != baseline_rows


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_bootstrap_sum_moments_match_independent_poisson_weights(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    units_pdf = (
        experiments.user_ctr(spark, data_dir, groups=GROUPS).toPandas().assign(users=1)
    )
    replicates_pdf = experiments.poisson_bootstrap(spark, data_dir).toPandas()
    for group in GROUPS:
        values = units_pdf.loc[
            units_pdf.exp_group == group, ["users", "likes", "views"]
        ].to_numpy()
        group_pdf = replicates_pdf[replicates_pdf.exp_group == group]
        assert sorted(group_pdf.rep) == list(range(1, 2001))
        assert np.allclose(
            group_pdf.ctr, group_pdf.weighted_likes / group_pdf.weighted_views
        )
        for coefficients in [*np.eye(3), np.array([0, 5, -1])]:
            sums = group_pdf.filter(like="weighted").to_numpy() @ coefficients
            expected_std = np.linalg.norm(values @ coefficients)
            assert sums.mean() == pytest.approx(
                (values @ coefficients).sum(), abs=0.1 * expected_std
            )
            assert sums.std() == pytest.approx(expected_std, rel=0.08)


def test_bootstrap_confidence_interval_matches_delta_method(spark, large_dir, tmp_path):
    units_pdf = experiments.user_ctr(spark, large_dir, groups=GROUPS).toPandas()
    totals_pdf = units_pdf.groupby("exp_group")[["likes", "views"]].transform("sum")
    std_error = np.linalg.norm(
        (units_pdf.likes - totals_pdf.likes / totals_pdf.views * units_pdf.views)
        / totals_pdf.views
    )
    ctr_a, ctr_b = (
        (totals_pdf.likes / totals_pdf.views).groupby(units_pdf.exp_group).first()
    )

    summary = experiments.bootstrap_difference(
        spark, large_dir, output=str(tmp_path)
    ).first()

    observed_diff = ctr_b - ctr_a
    assert summary[:3] == pytest.approx((ctr_a, ctr_b, observed_diff))
    assert summary[3:6] == pytest.approx(
        observed_diff + np.array([0, -1.96, 1.96]) * std_error, abs=0.25 * std_error
    )
    assert summary.covers_zero == (summary.ci_low <= 0 <= summary.ci_high)
    assert spark.read.parquet(f"{tmp_path}/replicates").count() == 2000
    histograms_df = (
        spark.read.parquet(f"{tmp_path}/histograms")
        .groupBy("metric", "exp_group")
        .sum("frequency")
    )
    assert collect_sorted_rows(histograms_df) == [
        ("ctr", 1, 2000),
        ("ctr", 2, 2000),
        ("difference", 2, 2000),
    ]


def test_sample_has_exact_size_and_is_unbiased(spark, large_dir):
    viewers_pdf = (
        experiments.user_ctr(spark, large_dir, days=AA_WEEK, groups=AA_GROUPS)
        .toPandas()
        .dropna()
    )
    viewers_pdf["id_rank"] = viewers_pdf.groupby("exp_group").user_id.rank()
    sample_pdf = (
        experiments.group_sample(spark, large_dir)
        .toPandas()
        .drop_duplicates()
        .merge(viewers_pdf)
    )
    for group in AA_GROUPS:
        group_sample_pdf, population_pdf = (
            pdf.loc[pdf.exp_group == group, ["ctr", "id_rank"]]
            for pdf in (sample_pdf, viewers_pdf)
        )
        assert len(group_sample_pdf) == 500 < len(population_pdf)
        std_error = population_pdf.std() * np.sqrt(
            (1 - 500 / len(population_pdf)) / 500
        )
        assert (
            (group_sample_pdf.mean() - population_pdf.mean()).abs() < 4 * std_error
        ).all()


def test_sample_includes_all_viewers_of_small_group(spark, odd_dir):
    viewers_df = experiments.user_ctr(
        spark, odd_dir, days=AA_WEEK, groups=AA_GROUPS
    ).where("views > 0")
    assert_same_rows(experiments.group_sample(spark, odd_dir), viewers_df)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_aa_sample_moments_match_sampling_without_replacement(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    viewers_pdf = (
        experiments.user_ctr(spark, data_dir, days=AA_WEEK, groups=AA_GROUPS)
        .toPandas()
        .dropna()
    )
    results_pdf = experiments.aa_pvalues(spark, data_dir).toPandas()
    min_group_size = viewers_pdf.groupby("exp_group").size().min()
    sample_size = 500 if min_group_size >= 500 else min_group_size // 2
    assert sorted(results_pdf.rep) == list(range(1, 10_001))
    assert set(results_pdf.sample_size) == {sample_size}
    for suffix, group in zip("ab", AA_GROUPS):
        values = viewers_pdf.ctr[viewers_pdf.exp_group == group]
        std_error = values.std() * np.sqrt(
            (1 - sample_size / len(values)) / sample_size
        )
        assert results_pdf[f"mean_{suffix}"].mean() == pytest.approx(
            values.mean(), abs=0.05 * std_error
        )
        assert results_pdf[f"mean_{suffix}"].std() == pytest.approx(std_error, rel=0.05)
        assert results_pdf[f"var_{suffix}"].mean() == pytest.approx(
            values.var(), rel=0.05
        )
    assert abs(results_pdf.mean_a.corr(results_pdf.mean_b)) < 0.05


def test_false_positive_rate_is_about_five_percent_for_identical_groups(build):
    pairs = make_random_pairs(20_000)
    units_df = build.units({1: pairs, 2: pairs})
    population = resampling.count_aa_population(units_df, GROUPS)
    p_values_df = resampling.run_aa_tests(
        units_df, GROUPS, population, seed=1, tests=3000
    )
    assert resampling.compute_false_positive_rate(
        p_values_df, population, 3000
    ).first().rejected_pct == pytest.approx(5, abs=1.5)


def test_aa_results_match_with_and_without_broadcast(spark):
    def run_with_limit(broadcast_limit):
        session = spark.newSession()
        session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
        units_df = DataFrameBuilder(session).units(
            {1: make_random_pairs(100), 2: make_random_pairs(120)}
        )
        return resampling.run_aa_tests(
            units_df,
            GROUPS,
            resampling.count_aa_population(units_df, GROUPS),
            seed=1,
            tests=50,
        )

    assert_same_rows(run_with_limit("0"), run_with_limit("1000000"))


def test_aa_check_writes_p_values_and_histogram(spark, small_dir, tmp_path):
    summary = experiments.aa_false_positive_rate(
        spark, small_dir, output=str(tmp_path)
    ).first()
    p_values = spark.read.parquet(f"{tmp_path}/p_values").toPandas().p_value
    histogram_pdf = (
        spark.read.parquet(f"{tmp_path}/p_value_histogram").orderBy("bin").toPandas()
    )
    rejected_count = (p_values <= 0.05).sum()
    assert summary[2:] == (
        min(summary.n_a, summary.n_b) // 2,
        len(p_values),
        rejected_count,
        rejected_count / 100,
    )
    assert list(histogram_pdf.frequency) == list(np.histogram(p_values, 20, (0, 1))[0])
    assert set(histogram_pdf.expected) == {500}


def test_empty_log_produces_no_samples(spark, empty_dir):
    for plan in (
        experiments.poisson_bootstrap,
        experiments.group_sample,
        experiments.aa_pvalues,
    ):
        assert plan(spark, empty_dir).collect() == []
    assert collect_sorted_rows(experiments.bootstrap_difference(spark, empty_dir)) == [
        (None,) * 7
    ]
    assert collect_sorted_rows(
        experiments.aa_false_positive_rate(spark, empty_dir)
    ) == [(0, 0, 0, 10_000, 0, 0.0)]

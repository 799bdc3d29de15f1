from collections import Counter
from datetime import date

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions.dates import ALL_DAYS
from feedgauge.jobs.experiments import evaluate_register, split_users
from feedgauge.operators.experiments import comparisons, significance, units
from feedgauge.operators.experiments.units import Groups
from feedgauge.plans import experiments, experiments_sql
from feedgauge.sources.schemas import EXPERIMENTS
from tests.builders import view
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows

GROUPS = Groups(1, 2)
TWO_SAMPLES = {
    1: [(1, 10), (2, 10), (6, 20), (8, 20)],
    2: [(3, 10), (5, 10), (12, 20), (28, 40)],
}


def test_welch_matches_reference_values(build):
    result = significance.welch_test(
        build.units(TWO_SAMPLES), *GROUPS.sides("ctr")
    ).first()
    assert result[:-1] == pytest.approx(
        (4, 4, 0.25, 0.525, -2.569047, 5.584615, 0.045225), abs=1e-6
    )
    assert result.rejected


def test_mann_whitney_matches_reference_values(build):
    result = significance.mann_whitney_test(
        build.units(TWO_SAMPLES), *GROUPS.sides("ctr")
    ).first()
    assert result[:-1] == pytest.approx((4, 4, 1.5, 14.5, 0.081429), abs=1e-6)
    assert result.rejected is False


def test_mann_whitney_u_matches_pairwise_count(build):
    a, b = np.random.default_rng(3).integers(-4, 9, (2, 300)) / 7
    df = build.table(zip(a, b), "a double, b double")
    result = significance.mann_whitney_test(df, F.col("a"), F.col("b")).first()
    assert result.u_a == np.greater.outer(a, b).sum() + np.equal.outer(a, b).sum() / 2


@pytest.mark.parametrize(
    "test", [significance.welch_test, significance.mann_whitney_test]
)
@pytest.mark.parametrize(
    "samples",
    [{1: [(1, 10)] * 77, 2: [(3, 30)] * 91}, {1: TWO_SAMPLES[1]}],
    ids=["constant", "one-sided"],
)
def test_degenerate_samples_return_null_significance(build, test, samples):
    result = test(build.units(samples).repartition(7), *GROUPS.sides("ctr")).first()
    assert (result.p_value, result.rejected) == (None, None)


def test_smoothing_and_linearization_match_reference_values(build):
    units_df = build.units(TWO_SAMPLES)
    pooled, control = (
        units.linearize_likes(units.baseline_ctr(units_df, group))
        for group in (None, 1)
    )
    row = (
        units.with_smoothed_ctr(units_df, GROUPS)
        .filter("likes = 1")
        .select("smoothed_ctr", pooled, control)
        .first()
    )
    assert row == pytest.approx((0.161111, -3.642857, -1.833333), abs=1e-6)


@pytest.mark.parametrize("id_bits", [32, 64])
def test_bucketing_hashes_ids_at_given_bit_width(build, id_bits):
    ids = [1, 2, 3, 2**31, 2**32 - 1]
    units_df = build.table(
        [(1, user, 0, 1) for user in ids],
        "exp_group int, user_id long, likes long, views long",
    )
    expected = Counter(
        xxhash.xxh64_intdigest(user.to_bytes(id_bits // 8, "little")) % 50
        for user in ids
    )
    assert (
        dict(
            units.bucket_ctr(units_df, id_bits=id_bits)
            .select("bucket", "users")
            .collect()
        )
        == expected
    )


def test_split_writes_one_assignment_per_user(spark, build, tmp_path):
    feed = build.feed([view("2023-05-20", user) for user in [None, 1, *range(1, 9)]])
    group_sizes = split_users(spark, feed=feed, output=str(tmp_path), days=ALL_DAYS)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/assignment")) == list(
        enumerate([2, 0, 2, 2, 4, 3, 4, 4], start=1)
    )
    assert collect_sorted_rows(group_sizes) == [(0, 1), (2, 3), (3, 1), (4, 3)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_split_sizes_match_reference_xxhash(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_sql = "SELECT DISTINCT user_id FROM feed_actions WHERE time::DATE BETWEEN '2023-05-17' AND '2023-05-23'"
    users = [
        user
        for (user,) in connect_duckdb(data_dir).sql(users_sql).fetchall()
        if user is not None
    ]
    expected = Counter(xxhash.xxh64_intdigest(f"{user}my_salt") % 5 for user in users)
    assert dict(experiments.split_groups(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_scorecard_matches_individual_tests(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scorecard = experiments.ab_scorecard(spark, data_dir)
    individual_tests_sql = f"""
        SELECT method, round_even(p_value * 1e4, 0) / 1e4 AS p_value, rejected FROM (
            SELECT 'welch' AS method, p_value, rejected FROM ({experiments_sql.WELCH_ON_CTR})
            UNION ALL SELECT 'mann_whitney', p_value, rejected FROM ({experiments_sql.MANN_WHITNEY_ON_CTR})
            UNION ALL SELECT 'bucket_' || method, p_value, rejected FROM ({experiments_sql.TESTS_ON_BUCKETS})
            UNION ALL SELECT 'smoothed_welch', p_value, rejected FROM ({experiments_sql.WELCH_ON_SMOOTHED_CTR})
            WHERE population = 'own'
        )"""
    is_bootstrap = F.col("method") == "bootstrap_welch"
    assert_matches_sql(scorecard.filter(~is_bootstrap), individual_tests_sql, data_dir)
    (bootstrap,), expected = (
        scorecard.filter(is_bootstrap).collect(),
        experiments.bootstrap_test(spark, data_dir).first(),
    )
    assert (bootstrap.p_value, bootstrap.rejected) == (
        pytest.approx(expected.p_value, abs=1e-4),
        expected.rejected,
    )


def test_scorecard_rerun_is_idempotent(spark, odd_dir, tmp_path):
    def run_scorecard():
        experiments.ab_scorecard(spark, odd_dir, output=str(tmp_path))
        return [
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"))
            for name in ("units", "scorecard")
        ]

    assert run_scorecard() == run_scorecard()


def test_linearization_detects_effect_missed_by_user_ctr_test(build):
    rng = np.random.default_rng(5)

    def simulate_users(user_count, views, ctr):
        return [(likes, views) for likes in rng.binomial(views, ctr, user_count)]

    # The treatment group has the same mean per-user CTR, but its heavy users have a lower CTR.
    units_df = build.units(
        {
            1: simulate_users(2000, 50, 0.2),
            2: simulate_users(1000, 80, 0.1) + simulate_users(1000, 20, 0.3),
        }
    )
    assert not significance.welch_test(units_df, *GROUPS.sides("ctr")).first().rejected
    assert (
        comparisons.run_linearized_tests(units_df, [GROUPS], baseline_group=1)
        .first()
        .rejected
    )
    assert all(
        row.rejected
        for row in comparisons.run_bucket_tests(
            units.bucket_ctr(units_df), GROUPS
        ).collect()
    )


def test_new_results_overwrite_only_evaluated_experiments(spark, build, tmp_path):
    def evaluate(experiment_ids, users):
        register = build.table(
            [(exp_id, date.min, date.max, 1, 2) for exp_id in experiment_ids],
            EXPERIMENTS,
        )
        feed = build.feed([view("2023-06-02", user) for user in range(users)])
        return evaluate_register(
            spark, feed=feed, experiments=register, target=str(tmp_path)
        )

    evaluate([1, 2], users=3)
    assert evaluate([2], users=5).count() == 2
    stored = spark.read.parquet(str(tmp_path)).groupBy("experiment_id", "n_a").count()
    assert collect_sorted_rows(stored) == [(1, 3, 2), (2, 5, 2)]

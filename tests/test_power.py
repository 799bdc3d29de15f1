import numpy as np
import pytest

from feedgauge.operators.experiments.power import estimate_power
from tests.builders import like, view
from tests.compare import collect_sorted_rows

SAMPLE_SIZE = 300


def simulate_power(likes, views, lift_pct, trials=1500):
    """Estimate each test's power by simulation. At this sample size, both statistics are approximately normal."""
    rng = np.random.default_rng(1)
    sample_indices = rng.integers(len(views), size=(2, trials, SAMPLE_SIZE))
    sampled_likes = likes[sample_indices]
    sampled_views = views[sample_indices]
    sampled_likes[1] += rng.binomial(sampled_likes[1], lift_pct / 100)

    def compute_welch_power(values):
        means = values.mean(axis=2)
        variances = values.var(axis=2, ddof=1)
        return np.mean(
            np.abs(means[0] - means[1])
            > 1.964 * np.sqrt(variances.sum(axis=0) / SAMPLE_SIZE)
        )

    def compute_pooled_ranks(samples):
        sorted_values = np.sort(samples.ravel())
        return np.searchsorted(sorted_values, samples) + np.searchsorted(
            sorted_values, samples, side="right"
        )

    group_ctr, pooled_ctr = (
        sampled_likes.sum(axes, keepdims=True) / sampled_views.sum(axes, keepdims=True)
        for axes in (2, (0, 2))
    )
    return {
        "welch": compute_welch_power(sampled_likes / sampled_views),
        "mann_whitney": compute_welch_power(
            np.stack(
                [
                    compute_pooled_ranks(trial)
                    for trial in (sampled_likes / sampled_views).swapaxes(0, 1)
                ],
                axis=1,
            )
        ),
        "smoothed_welch": compute_welch_power(
            (sampled_likes + 5 * group_ctr) / (sampled_views + 5)
        ),
        "linearized_welch": compute_welch_power(
            sampled_likes - pooled_ctr * sampled_views
        ),
    }


def test_power_matches_simulation_regardless_of_partitioning(build):
    rng = np.random.default_rng(0)
    views = rng.geometric(0.1, 200)
    likes = rng.binomial(views, 0.2)
    events = [
        view("2023-05-25", user_id)
        for user_id, count in enumerate(views)
        for _ in range(count)
    ]
    events += [
        like("2023-05-25", user_id)
        for user_id, count in enumerate([*likes, 40])
        for _ in range(count)
    ]
    feed_df = build.feed([*events, view("2023-05-25", None)])
    settings = {"sample_sizes": [SAMPLE_SIZE], "lifts_pct": [0, 15]}

    estimates = estimate_power(feed_df, seed=3, trials=1000, **settings).collect()

    expected = {
        (method, lift): power
        for lift in (0, 15)
        for method, power in simulate_power(likes, views, lift).items()
    }
    assert {
        (row.method, row.lift_pct): row.power for row in estimates
    } == pytest.approx(expected, abs=0.06)
    assert collect_sorted_rows(
        estimate_power(feed_df.repartition(3), seed=3, trials=1000, **settings)
    ) == collect_sorted_rows(estimates)


def test_power_is_zero_for_undefined_tests_and_empty_without_viewers(build):
    no_likes_power_df = estimate_power(
        build.feed([view("2023-05-25")]), seed=0, sample_sizes=[2, 5], trials=3
    )
    assert [row.power for row in no_likes_power_df.collect()] == [0] * 24
    assert estimate_power(build.feed([like("2023-05-25")]), seed=0).isEmpty()

"""Test metric invariants that must hold for any input events."""

import pytest

from feedgauge.operators.selection import filter_known_users
from feedgauge.plans import experiments, retention, streams
from feedgauge.plans.dataset import Dataset
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return filter_known_users(Dataset(spark, odd_dir).feed())


def test_every_user_is_new_once_and_every_active_user_has_one_state(
    spark, odd_dir, feed
):
    periods = retention.audience_composition(spark, odd_dir).toPandas()
    assert (
        periods.new_users + periods.retained_users + periods.returned_users
        == periods.active_users
    ).all()
    assert set(periods.groupby("grain").new_users.sum()) == {
        feed.select("user_id").distinct().count()
    }


def test_linearized_likes_sum_to_zero_over_their_baseline(spark, odd_dir):
    units = experiments.linearized_likes(spark, odd_dir).toPandas()
    assert units.linearized_pooled.sum() == pytest.approx(0, abs=1e-9)
    assert units.linearized_control[units.exp_group == 1].sum() == pytest.approx(
        0, abs=1e-9
    )


def test_streaming_alerts_are_independent_of_batch_count(spark, odd_dir):
    single_batch, multi_batch = (
        streams.stream_alerts(spark, odd_dir, deliveries=count) for count in (1, 4)
    )
    assert_same_rows(multi_batch, single_batch)

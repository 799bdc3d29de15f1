from datetime import date

import pytest

from feedgauge.jobs.retention import study_retention
from feedgauge.operators import audience, investigations
from tests.builders import message, view
from tests.compare import collect_sorted_rows

ACTIVE_DAYS = {
    "organic": {1: [1, 2, 3], 2: [1, 2], 5: [2, 3]},
    "ads": {3: [1, 2], 4: [1, 4], 6: [2]},
}


@pytest.fixture
def january(build):
    return build.feed(
        view(f"2024-01-0{day}", user_id, source=source)
        for source, days_by_user in ACTIVE_DAYS.items()
        for user_id, days in days_by_user.items()
        for day in days
    )


def test_overall_retention_gap_weights_cohorts_equally(spark, january, tmp_path):
    overall_gap_df = study_retention(
        spark, feed=january, output=str(tmp_path), as_of=date(2024, 1, 4)
    )
    assert collect_sorted_rows(overall_gap_df) == [(2, 12.5)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/gaps")) == [
        (date(2024, 1, 1), 2, 25.0),
        (date(2024, 1, 2), 1, 0.0),
    ]
    ads_cohort_df = spark.read.parquet(f"{tmp_path}/cohorts").filter(
        "source = 'ads' AND start_date = '2024-01-01'"
    )
    assert collect_sorted_rows(ads_cohort_df.select("day_of_using", "rate")) == [
        (1, 1.0),
        (2, 0.5),
        (4, 0.5),
    ]


def test_cohorts_exclude_users_first_seen_before_lookback(spark, january, tmp_path):
    study_retention(
        spark, feed=january, output=str(tmp_path), as_of=date(2024, 1, 3), lookback=1
    )
    cohorts_df = spark.read.parquet(f"{tmp_path}/cohorts").select(
        "source", "day_of_using", "active_users"
    )
    assert collect_sorted_rows(cohorts_df) == [
        ("ads", 1, 1),
        ("organic", 1, 1),
        ("organic", 2, 1),
    ]


def test_growth_accounting_counts_new_retained_returned_and_churned_users(january):
    growth_df = audience.compute_growth_accounting(
        audience.user_days(january), ["day"]
    ).orderBy("period_start")
    counts_df = growth_df.select(
        "new_users", "retained_users", "returned_users", "churned_users"
    )
    assert counts_df.collect() == [
        (4, 0, 0, 0),
        (2, 3, 0, 1),
        (0, 2, 0, 3),
        (0, 0, 1, 2),
    ]


def test_campaign_baseline_includes_only_users_eligible_for_each_retention_day(january):
    retention_df = investigations.compute_campaign_retention(
        january, date(2024, 1, 1), "organic"
    ).orderBy("day_of_using")
    assert retention_df.collect() == [
        (1, 2, 2, 1.0, 1, 1, 1.0),
        (2, 2, 2, 1.0, 1, 1, 1.0),
        (3, 2, 1, 0.5, 1, 0, 0.0),
        (4, 2, 0, 0.0, 0, 0, None),
    ]


def test_local_outage_is_attributed_to_affected_city(build):
    city_by_user = {1: "Dark", 2: "Dark", 3: "Lit", 4: "Lit", 5: None}
    baseline_events = [
        view(f"2024-01-0{day}", user_id, city=city)
        for user_id, city in city_by_user.items()
        for day in (1, 2)
    ]
    feed_df = build.feed(
        [
            *baseline_events,
            view("2024-01-03", 3, city="Lit"),
            view("2024-01-05", 1, city="Dark"),
        ]
    )
    outage_date = date(2024, 1, 3)

    losses_df = investigations.rank_segments_by_user_loss(
        feed_df, outage_date, ["city"], baseline_days=2
    )
    missing_users_df = investigations.find_missing_users(
        feed_df, build.messages([message("2024-01-03", 5, 2)]), outage_date
    )

    ranking_df = losses_df.select("loss_rank", "dimension_value", "loss")
    assert collect_sorted_rows(ranking_df) == [
        (1, "Dark", 2),
        (2, "Lit", 1),
        (2, None, 1),
    ]
    assert collect_sorted_rows(
        missing_users_df.select("user_id", "city_silent", "came_back")
    ) == [
        (1, True, True),
        (2, True, False),
        (4, False, False),
    ]

"""Test that approximate plans match the exact results within their error bounds."""

from datetime import date

import numpy as np
import pytest

from feedgauge.jobs.dashboards import update_trailing_audiences
from feedgauge.plans import (
    dashboards,
    dashboards_sql,
    experiments,
    kpis,
    kpis_sql,
    streams,
    streams_sql,
)
from tests.builders import at, message, view
from tests.compare import connect_duckdb, collect_sorted_rows

DATA_DIR_FIXTURES = ["large_dir", "odd_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("plan", "statement", "estimated"),
    [
        pytest.param(
            kpis.daily_kpis_approx,
            kpis_sql.EXACT_DAILY_KPIS,
            {"dau", "posts"},
            id="kpis",
        ),
        pytest.param(
            streams.stream_today_totals,
            streams_sql.EXACT_DAY_TOTALS,
            {"users", "posts"},
            id="live",
        ),
        pytest.param(
            dashboards.active_users_approx,
            dashboards_sql.EXACT_ROLLING_ACTIVE_USERS,
            {"dau", "wau", "mau"},
            id="audiences",
        ),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_exact(
    spark, request, tables, plan, statement, estimated
):
    data_dir = request.getfixturevalue(tables)
    result = plan(spark, data_dir)
    exact = connect_duckdb(data_dir).sql(statement)
    columns = result.columns

    def index_by_exact_columns(rows):
        return {
            (
                metric,
                *[value for name, value in zip(columns, row) if name not in estimated],
            ): row[columns.index(metric)]
            for row in rows
            for metric in estimated
        }

    assert columns == exact.columns
    assert index_by_exact_columns(result.collect()) == pytest.approx(
        index_by_exact_columns(exact.fetchall()), rel=0.03
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_ctr_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = """
        SELECT day, exp_group, list(likes / views) FROM (
            SELECT time::DATE AS day, exp_group, user_id,
                   count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
            FROM feed_actions WHERE user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL
        ) WHERE views > 0 GROUP BY ALL"""
    samples = {
        (day, group): np.array(values)
        for day, group, values in connect_duckdb(data_dir).sql(statement).fetchall()
    }
    rows = experiments.ctr_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in samples.items()
    )
    for row in rows:
        values = samples[row.day, row.exp_group]
        for quantile, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), row[3:], strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_trailing_audiences_update_without_historical_events(spark, build, tmp_path):
    def run_update(feed, messages=()):
        logs = {"feed": build.feed(feed), "messages": build.messages(messages)}
        return update_trailing_audiences(spark, **logs, target=str(tmp_path))

    recent_events = [view("2023-06-24", 2), view("2023-06-29", 3)]
    run_update([view("2023-05-31", 9), view("2023-06-01", 1), *recent_events])
    audiences = run_update(
        [*recent_events, view("2023-06-29", 4), view("2023-06-30", 3)],
        [message("2023-06-30", 5)],
    )

    assert collect_sorted_rows(
        audiences.filter(audiences.day == date(2023, 6, 30)).drop("day")
    ) == [
        ("any", 2, 4, 5),
        ("feed", 1, 3, 4),
        ("messenger", 1, 1, 1),
    ]


@pytest.mark.parametrize("as_of", [None, at("2023-07-03")], ids=["now", "as of"])
def test_trailing_audiences_handle_late_and_future_dated_events(
    spark, build, tmp_path, as_of
):
    events = [view("2023-06-01", 0), view("2023-06-30", 0), view("2024-06-30", 0)]
    late_events = [
        view("2023-06-01", user, ingested_at="2023-07-01") for user in range(1, 51)
    ]
    next_day_events = [view("2023-07-02", user) for user in range(50)]

    def run_update(feed, target):
        logs = {"feed": build.feed(feed), "messages": build.messages()}
        return collect_sorted_rows(
            update_trailing_audiences(
                spark, **logs, target=f"{tmp_path}/{target}", as_of=as_of
            )
        )

    run_update(events, "kept")
    assert run_update(events + late_events + next_day_events, "kept") == run_update(
        events + late_events + next_day_events, "fresh"
    )


def test_trailing_audiences_do_not_reprocess_old_events(spark, build, tmp_path):
    for user in (1, 2):
        logs = {
            "feed": build.feed([view("2023-06-29", user), view("2023-06-30", 3)]),
            "messages": build.messages(),
        }
        audiences = update_trailing_audiences(spark, **logs, target=str(tmp_path))
    assert {row.dau for row in audiences.collect()} == {1}

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.functions.dates import HOUR, QUARTER_HOUR
from feedgauge.jobs.alerts import (
    check_anomalies,
    load_series,
    refresh_series,
    replay_anomaly_checks,
)
from feedgauge.operators.anomalies import Detector, detect_outages
from feedgauge.operators.replay import replay_alerts
from feedgauge.operators.series import aggregate_feed_intervals
from feedgauge.plans import anomalies
from feedgauge.plans.anomalies_sql import LATEST_ALERTS, REPLAYED_ALERTS
from feedgauge.plans.dataset import Dataset
from feedgauge.sinks.outbox import read_outbox
from feedgauge.sources.schemas import FEED_LOG, JOB_RUNS, MESSAGE_LOG
from feedgauge.streaming.series import POINT_SCHEMA
from tests.builders import (
    at,
    append_parquet_file,
    message,
    view,
    make_views_per_interval,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

START = at("2023-07-01 10:00")
STABLE_SERIES = [100, 102, 98, 101, 99, 103, 97, 100, 102, 98, 101]


def series(build, values):
    points = [
        ("feed", "views", START + step * QUARTER_HOUR, int(value))
        for step, value in enumerate(values)
    ]
    return build.table(points, POINT_SCHEMA)


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        pytest.param([*STABLE_SERIES, 160], (91, 109, True, True), id="jump"),
        pytest.param([*STABLE_SERIES, 120], (91, 109, True, False), id="small change"),
        pytest.param(
            [*[100] * 11, 125], (100, 100, True, False), id="change on the threshold"
        ),
        pytest.param([*[0] * 11, 5], (0, 0, True, True), id="rise from zero"),
        pytest.param(
            [*[100] * 6, 500], (None, None, False, False), id="too little history"
        ),
    ],
)
def test_detector_scores_latest_point(build, values, verdict):
    scored = Detector().score(series(build, values)).filter("is_latest")
    assert collect_sorted_rows(scored.select("low", "up", "is_out", "is_alert")) == [
        verdict
    ]


@pytest.mark.parametrize("window", [1, 2, 4, 6])
def test_quartiles_are_interpolated_for_any_window(build, window):
    values = np.random.default_rng(window).integers(0, 50, 20)
    scored = (
        Detector(window=window).score(series(build, values)).orderBy("t15").collect()
    )
    expected = [
        tuple(np.quantile(values[end - window : end], [0.25, 0.75]))
        for end in range(window, 20)
    ]
    assert [(row.q25, row.q75) for row in scored] == [(None, None)] * window + expected


def test_each_outage_is_reported_once(build):
    outages = detect_outages(
        series(build, [0, 0, 0, 4, 0, 8, 0, 0, 0, 0, 1, 0, 0]), patience=2, window=2
    )
    assert sorted(
        collect_sorted_rows(outages.select("silent_since", "expected_events"))
    ) == [
        (START + 6 * QUARTER_HOUR, 8.0),
        (START + 11 * QUARTER_HOUR, 1.0),
    ]


def test_interval_length_is_configurable(build):
    hourly_metrics = aggregate_feed_intervals(
        build.feed(make_views_per_interval(START, [1, 2, 0, 3, 4])), every=HOUR
    )
    assert collect_sorted_rows(hourly_metrics.select("hm", "views")) == [
        ("10:00", 6),
        ("11:00", 4),
    ]


def test_alert_is_published_once_with_chart(spark, build, tmp_path):
    job_args = {
        "feed": build.feed(make_views_per_interval(START, [*[4] * 11, 9])),
        "messages": build.messages(),
        "outbox": f"{tmp_path}/outbox",
        "charts": f"{tmp_path}/charts",
        "links": {"feed": "https://example.com/feed?zoom=100%"},
    }
    # The second check finds no newer point, so it scores the same one again.
    for as_of in ("2023-07-01 13:01", "2023-07-01 13:16"):
        (alert,) = check_anomalies(spark, **job_args, as_of=at(as_of)).collect()

    assert alert.message == (
        "Anomaly in the feed: views is 9 in the interval from 2023-07-01 12:45 UTC. "
        "Change from the interval before: +125.00%.\nDetails: https://example.com/feed?zoom=100%"
    )
    published = read_outbox(spark, job_args["outbox"]).select("dedup_key", "text")
    assert collect_sorted_rows(published) == [
        ("feed/views/2023-07-01 12:45", alert.message)
    ]
    chart_counts = (
        spark.read.parquet(job_args["charts"]).groupBy("metric", "is_alert").count()
    )
    assert collect_sorted_rows(chart_counts) == [
        ("views", False, 11),
        ("views", True, 1),
    ]


@pytest.mark.parametrize(
    ("fill_gaps", "alerting"), [(False, []), (True, [("users", 0), ("views", 0)])]
)
def test_full_outage_alerts_only_if_gaps_are_filled(
    spark, build, tmp_path, fill_gaps, alerting
):
    logs = {
        "feed": build.feed(make_views_per_interval(START, [4] * 11)),
        "messages": build.messages(),
    }
    targets = {"outbox": f"{tmp_path}/outbox", "charts": f"{tmp_path}/charts"}
    alerts = check_anomalies(
        spark, **logs, **targets, as_of=at("2023-07-01 13:01"), fill_gaps=fill_gaps
    )
    assert collect_sorted_rows(alerts.select("metric", "value")) == alerting


def test_outage_check_handles_far_future_timestamp(spark, tmp_path):
    append_parquet_file(
        tmp_path / "feed_actions.parquet",
        [*make_views_per_interval(START, [4] * 11), view("9000-01-01")],
        FEED_LOG,
    )
    append_parquet_file(tmp_path / "message_actions.parquet", [], MESSAGE_LOG)
    alerts = anomalies.outage_alerts(spark, str(tmp_path)).filter("metric = 'views'")
    assert collect_sorted_rows(alerts.select("t15", "value", "up", "is_empty")) == [
        (START + 11 * QUARTER_HOUR, 0, 4.0, True),
        (at("9000-01-01"), 1, 0.0, False),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_anomaly_check_publishes_latest_alerts(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    alerts = anomalies.anomaly_alert_run(spark, data_dir, output=str(tmp_path))
    assert_matches_sql(alerts.drop("message"), LATEST_ALERTS, data_dir)
    preview = anomalies.alert_messages(spark, data_dir)
    assert collect_sorted_rows(
        read_outbox(spark, f"{tmp_path}/outbox").select(preview.columns)
    ) == collect_sorted_rows(preview)


def test_refresh_includes_late_events_only_for_yesterday_and_today(
    spark, build, tmp_path
):
    late_arrival = {"ingested_at": "2023-07-01 09:00"}
    feed = [
        view(f"2023-06-{day} 10:00", **overrides)
        for day in (29, 30)
        for overrides in ({}, late_arrival)
    ]
    job_args = {
        "feed": build.feed(feed),
        "messages": build.messages([message("2023-06-30")]),
        "target": str(tmp_path),
    }
    load_series(spark, **job_args, as_of=at("2023-06-30 12:00"))

    for _ in range(2):
        points = refresh_series(spark, **job_args, as_of=at("2023-07-01 09:00")).filter(
            F.col("value") > 0
        )
        assert collect_sorted_rows(
            points.select("metric", F.dayofmonth("t15"), "value")
        ) == [
            ("users", 29, 1),
            ("users", 30, 1),
            ("views", 29, 1),
            ("views", 30, 2),
        ]


def test_replay_uses_only_events_ingested_by_run_start(build):
    spike = [
        view(START + 7 * QUARTER_HOUR, ingested_at=f"2023-07-01 12:{minute}")
        for minute in ("05", "06")
    ]
    feed = build.feed(make_views_per_interval(START, [2] * 8) + spike)
    start_times = ["12:04:59", "12:05", "12:05", "12:20"]
    runs = build.table(
        [
            (-i, "anomaly_check", at(f"2023-07-01 {time}"))
            for i, time in enumerate(start_times)
        ],
        JOB_RUNS,
    )
    alerts = replay_alerts(feed, build.messages(), runs)
    assert collect_sorted_rows(alerts.select("metric", "run_id", "value")) == [
        ("views", -2, 3)
    ]


@pytest.mark.parametrize(
    ("started_at", "alerts"), [("2023-07-01 23:59", 1), ("2023-07-02 00:00", 0)]
)
def test_replay_excludes_events_at_start_of_previous_day(build, started_at, alerts):
    # Without its first point, the series has one point too few to compute the bounds.
    feed = build.feed(make_views_per_interval(at("2023-07-01"), [*[2] * 7, 9]))
    runs = build.table([(1, "anomaly_check", at(started_at))], JOB_RUNS)
    assert replay_alerts(feed, build.messages(), runs).count() == alerts


def test_resumed_replay_publishes_no_duplicate_alerts(spark, odd_dir, tmp_path):
    job_args = {**Dataset(spark, odd_dir).logs(), "outbox": str(tmp_path)}
    runs = spark.read.parquet(f"{odd_dir}/job_runs.parquet")
    replay_anomaly_checks(
        spark,
        **job_args,
        job_runs=runs.filter(F.col("started_at") < at("2023-06-30 17:20")),
    )
    assert_matches_sql(
        replay_anomaly_checks(spark, **job_args, job_runs=runs),
        REPLAYED_ALERTS,
        odd_dir,
    )

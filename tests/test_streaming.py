import os
import time
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructField, StructType

from feedgauge.functions.dates import ALL_DAYS, DAY, QUARTER_HOUR
from feedgauge.operators.selection import EventFilter
from feedgauge.runtime import checkpoint
from feedgauge.sinks.outbox import read_outbox
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import Table
from feedgauge.sources.logs import open_stream, stream_messages
from feedgauge.sources.schemas import (
    EXPORT_LINES,
    FEED_LOG,
    MESSAGE_LOG,
    SAVED_FILTERS,
    SchemaError,
)
from feedgauge.streaming import summaries
from feedgauge.streaming.alerts import (
    start_alerts,
    start_heartbeats,
    start_silence_alerts,
)
from feedgauge.streaming.dashboard import (
    METRICS_LAYOUT,
    SOURCES_LAYOUT,
    start_today_dashboard,
)
from feedgauge.streaming.ingest import FILE_COUNTS_LAYOUT, start_feed_ingest
from feedgauge.streaming.queries import await_queries
from feedgauge.streaming.series import (
    read_points,
    get_series_folders,
    start_points_writer,
    start_series,
)
from tests.builders import (
    at,
    append_parquet_file,
    message,
    view,
    make_views_per_interval,
)
from tests.compare import collect_sorted_rows

START = at("2023-07-01 10:00")

# Synthetic export lines.
VALID_LINE = "2023-06-30 10:00:00\t5\t6\tview\t1\t30\tAland\tAton\tiOS\tads\t2"
MALFORMED_LINE = "cut off"


@pytest.fixture
def deliver(tmp_path):
    def append_logs(feed=(), messages=()):
        return {
            "feed": append_parquet_file(tmp_path / "feed", feed, FEED_LOG),
            "messages": append_parquet_file(
                tmp_path / "messages", messages, MESSAGE_LOG
            ),
        }

    return append_logs


@pytest.fixture
def places(tmp_path):
    return lambda *names: {name: str(tmp_path / name) for name in names}


def crash_after(patch, target_class, method_name):
    """Patch a method to raise after it completes, simulating a job crash at that point."""
    original = getattr(target_class, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("made to fail")

    patch.setattr(target_class, method_name, call_then_raise)


def wait_until(condition, query, timeout_seconds=300):
    """Poll until the condition is true or the timeout expires, propagating any query failure."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        query.awaitTermination(1)


def test_point_is_emitted_once_after_its_source_watermark_passes(
    spark, deliver, places
):
    paths = places("target", "state")

    def run_and_collect_user_counts(**events):
        await_queries(*start_series(spark, **deliver(**events), **paths))
        points_df = read_points(spark, get_series_folders(paths["target"])).filter(
            "metric = 'users'"
        )
        return collect_sorted_rows(points_df.select("service", "t15", "value"))

    assert (
        run_and_collect_user_counts(
            feed=[view(START, 1), view("2023-07-01 10:29:59", 1)],
            messages=[message(START)],
        )
        == []
    )
    on_time, too_late = (
        {"ingested_at": f"2023-07-01 {time_of_day}"}
        for time_of_day in ("10:29:59", "10:30")
    )
    late_events = [
        view(START, 1, **on_time),
        view(START, 2, **on_time),
        view(START, 3, **too_late),
    ]
    assert run_and_collect_user_counts(
        feed=[*late_events, view("2023-07-01 10:30")]
    ) == [("feed", START, 2)]


@pytest.mark.parametrize(
    "crash",
    [(Table, "append"), (SnapshotTable, "commit")],
    ids=["published", "remembered"],
)
def test_alerts_retain_history_and_are_not_duplicated_after_crash(
    spark, deliver, tmp_path, monkeypatch, crash
):
    series_path = f"{tmp_path}/series"
    outbox_path = f"{tmp_path}/outbox"

    def run_pipeline(counts, first_interval):
        events = make_views_per_interval(START + first_interval * QUARTER_HOUR, counts)
        await_queries(
            *start_series(
                spark,
                **deliver(events),
                target=series_path,
                state=f"{tmp_path}/series_state",
            )
        )
        await_queries(
            start_alerts(
                spark, series=series_path, outbox=outbox_path, state=f"{tmp_path}/state"
            )
        )

    run_pipeline([4] * 11, first_interval=0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_after(patch, *crash)
        run_pipeline([9, 9, 9], first_interval=11)
    await_queries(
        start_alerts(
            spark, series=series_path, outbox=outbox_path, state=f"{tmp_path}/state"
        )
    )

    assert collect_sorted_rows(read_outbox(spark, outbox_path).select("dedup_key")) == [
        ("feed/views/2023-07-01 12:45",)
    ]


def test_alerts_are_published_while_queries_are_active(spark, deliver, tmp_path):
    series_path = f"{tmp_path}/series"
    outbox_path = f"{tmp_path}/outbox"
    trigger_interval = timedelta(seconds=1)
    alert_query = start_alerts(
        spark,
        series=series_path,
        outbox=outbox_path,
        state=f"{tmp_path}/state",
        every=trigger_interval,
    )
    queries = [
        *start_series(
            spark,
            **deliver(),
            target=series_path,
            state=f"{tmp_path}/series_state",
            every=trigger_interval,
        ),
        alert_query,
    ]
    try:
        deliver(make_views_per_interval(START, [*[4] * 11, 9, 9, 9]))
        wait_until(lambda: not read_outbox(spark, outbox_path).isEmpty(), alert_query)
        assert collect_sorted_rows(
            read_outbox(spark, outbox_path).select("dedup_key")
        ) == [("feed/views/2023-07-01 12:45",)]
        assert all(query.isActive for query in queries)
        alert_query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def test_clock_ticks_trigger_silence_alert_without_new_events(spark, deliver, tmp_path):
    log_paths = deliver(feed=[view(START)] * 3)
    clock_schema = StructType([FEED_LOG["time"]])
    heartbeats_path = f"{tmp_path}/beats"
    outbox_path = f"{tmp_path}/outbox"

    def run_and_collect_alerts(ticks):
        clock_path = append_parquet_file(
            tmp_path / "clock",
            [(START + tick * QUARTER_HOUR,) for tick in ticks],
            clock_schema,
        )
        clock_df = open_stream(spark, clock_path, clock_schema)
        await_queries(
            start_heartbeats(
                spark,
                **log_paths,
                target=heartbeats_path,
                state=f"{tmp_path}/beat_state",
                clock=clock_df,
            )
        )
        await_queries(
            start_silence_alerts(
                spark,
                heartbeats=heartbeats_path,
                outbox=outbox_path,
                state=f"{tmp_path}/state",
            )
        )
        return [row.text for row in read_outbox(spark, outbox_path).collect()]

    assert run_and_collect_alerts(range(4)) == []
    assert run_and_collect_alerts(range(4, 12)) == [
        "The feed has fallen silent: no events since 2023-07-01 10:15 UTC, where about 6 were expected."
    ]


def test_wall_clock_advances_watermark_of_idle_streams(spark, deliver, places):
    query = start_heartbeats(
        spark, **deliver(), **places("target", "state"), every=timedelta(seconds=1)
    )

    def get_watermark_lag():
        watermark = query.lastProgress and query.lastProgress.eventTime.get("watermark")
        return datetime.now(UTC) - at(watermark or "1970-01-01")

    try:
        wait_until(lambda: get_watermark_lag() <= 2 * QUARTER_HOUR, query)
        assert QUARTER_HOUR <= get_watermark_lag() <= 2 * QUARTER_HOUR
    finally:
        query.stop()


def test_late_event_reassigns_user_and_removes_empty_cohort(spark, deliver, places):
    paths = places("target", "state")

    def run_and_collect_cohorts(*events):
        await_queries(
            summaries.start_new_users(spark, feed=deliver(events)["feed"], **paths)
        )
        return collect_sorted_rows(
            SnapshotTable(spark, paths["target"], summaries.NEW_USERS_LAYOUT).read()
        )

    assert run_and_collect_cohorts(view("2023-06-10"), view("2023-06-13")) == [
        (date(2023, 6, 10), "organic", 1, 0)
    ]
    assert run_and_collect_cohorts(view("2023-06-09", source=None)) == [
        (date(2023, 6, 9), None, 1, 1)
    ]


def test_batch_replay_after_crash_is_idempotent(spark, deliver, places, monkeypatch):
    paths = places("target", "state")
    await_queries(
        summaries.start_service_audience(
            spark, **deliver([view(START, 1), view(START, 2)]), **paths
        )
    )
    log_paths = deliver(messages=[message(START, 1, 2), message(START, 3, 2)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_after(patch, SnapshotTable, "commit")
        await_queries(summaries.start_service_audience(spark, **log_paths, **paths))

    await_queries(summaries.start_service_audience(spark, **log_paths, **paths))

    audience_df = SnapshotTable(
        spark, paths["target"], summaries.SERVICE_AUDIENCE_LAYOUT
    ).read()
    assert collect_sorted_rows(audience_df) == [(START.date(), 1, 1, 1, 3)]


@pytest.mark.parametrize(
    "crash", [(SnapshotTable, "commit"), (Table, "append")], ids=["counted", "stored"]
)
def test_lines_are_stored_and_counted_exactly_once_after_crash(
    spark, places, tmp_path, monkeypatch, crash
):
    paths = places("target", "quarantine", "tally", "state")

    def ingest(*lines):
        await_queries(
            start_feed_ingest(
                spark,
                lines=append_parquet_file(tmp_path / "lines", lines, EXPORT_LINES),
                **paths,
            )
        )

    first_batch = [(1, "a", VALID_LINE), (2, "a", MALFORMED_LINE)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_after(patch, *crash)
        ingest(*first_batch)
    ingest(*first_batch, (3, "a", VALID_LINE))

    assert collect_sorted_rows(
        SnapshotTable(spark, paths["tally"], FILE_COUNTS_LAYOUT).read()
    ) == [("a", "bad_shape", 1), ("a", "ok", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(paths["target"]).select("line_id")
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        spark.read.parquet(paths["quarantine"]).select("line_id")
    ) == [(2,)]


def test_ingest_rejects_counts_table_from_another_stream(spark, places, tmp_path):
    paths = places("lines", "target", "quarantine", "tally", "state")
    append_parquet_file(tmp_path / "lines", [(1, "a", VALID_LINE)], EXPORT_LINES)
    counts_table = SnapshotTable(spark, paths["tally"], FILE_COUNTS_LAYOUT)
    for _ in range(2):
        counts_table.commit(counts_table.read())
    with pytest.raises(StreamingQueryException, match="has 2 batches"):
        await_queries(start_feed_ingest(spark, **paths))


def test_export_files_are_ingested_on_arrival(spark, places, tmp_path):
    paths = places("lines", "target", "quarantine", "tally", "state")
    (tmp_path / "lines").mkdir()
    query = start_feed_ingest(
        spark, **paths, text_files=True, every=timedelta(seconds=1)
    )
    try:
        for file_name in ("a.tsv", "b.tsv"):
            (tmp_path / file_name).write_text(f"{VALID_LINE}\n{VALID_LINE}\n")
            (tmp_path / file_name).rename(tmp_path / "lines" / file_name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        SnapshotTable(spark, paths["tally"], FILE_COUNTS_LAYOUT).read()
    ) == [("a.tsv", "ok", 2), ("b.tsv", "ok", 2)]


@pytest.mark.parametrize("text_files", [False, True], ids=["parquet", "text"])
def test_file_with_month_old_mtime_is_counted_once(spark, places, tmp_path, text_files):
    paths = places("lines", "target", "quarantine", "tally", "state")
    input_path = tmp_path / "lines"
    input_path.mkdir()
    for age_days in (0, 30):
        existing_files = set(input_path.iterdir())
        if text_files:
            (input_path / f"aged-{age_days}").write_text(VALID_LINE)
        else:
            append_parquet_file(
                input_path, [(age_days, f"aged-{age_days}", VALID_LINE)], EXPORT_LINES
            )
        for file in set(input_path.iterdir()) - existing_files:
            os.utime(file, (0, time.time() - age_days * 86_400))
        await_queries(start_feed_ingest(spark, **paths, text_files=text_files))
    await_queries(start_feed_ingest(spark, **paths, text_files=text_files))
    assert collect_sorted_rows(
        SnapshotTable(spark, paths["tally"], FILE_COUNTS_LAYOUT).read()
    ) == [("aged-0", "ok", 1), ("aged-30", "ok", 1)]


@pytest.mark.parametrize(
    ("job", "column"),
    [(summaries.start_day_totals, "user_id"), (start_series, "ingested_at")],
)
def test_source_missing_required_column_is_rejected(
    spark, places, tmp_path, job, column
):
    incomplete_schema = StructType(
        [field for field in FEED_LOG if field.name != column]
    )
    feed_path = append_parquet_file(tmp_path / "feed", [view(START)], incomplete_schema)
    with pytest.raises(SchemaError, match=f"column {column} is missing"):
        job(
            spark,
            feed=feed_path,
            **({"messages": feed_path} if job is start_series else {}),
            **places("target", "state"),
        )


def test_stream_fails_when_new_file_lacks_required_column(spark, places, tmp_path):
    def build_schema(*receiver_columns):
        return StructType(
            [
                MESSAGE_LOG["time"],
                *(StructField(name, LongType()) for name in receiver_columns),
            ]
        )

    def run_and_collect_receiver_ids():
        await_queries(
            start_points_writer(stream_df, paths["target"], paths["state"], every=None)
        )
        return collect_sorted_rows(
            spark.read.parquet(paths["target"]).select("receiver_id")
        )

    paths = places("target", "state")
    input_path = tmp_path / "messages"
    stream_df = stream_messages(
        spark,
        append_parquet_file(input_path, [(START, None)], build_schema("receiver_id")),
        ["time", "receiver_id"],
    )
    append_parquet_file(input_path, [(START, 2)], build_schema("reciever_id"))
    assert run_and_collect_receiver_ids() == [(2,), (None,)]
    append_parquet_file(input_path, [(START,)], build_schema())
    with pytest.raises(
        StreamingQueryException, match="column receiver_id is missing from file:"
    ):
        run_and_collect_receiver_ids()


@pytest.mark.parametrize(
    "name", ["start_new_users", "start_experiment_summary", "start_service_audience"]
)
def test_single_event_batch_updates_only_one_user(
    spark, deliver, places, monkeypatch, name
):
    batch_row_counts = []

    def checkpoint_and_count(df):
        df = checkpoint(df)
        batch_row_counts.append(df.count())
        return df

    monkeypatch.setattr("feedgauge.streaming.queries.checkpoint", checkpoint_and_count)
    for user_ids in (range(200), [7]):
        log_paths = deliver([view(START, user_id) for user_id in user_ids])
        extra_kwargs = {
            "start_experiment_summary": {"days": ALL_DAYS},
            "start_service_audience": log_paths,
        }.get(name, {})
        query = getattr(summaries, name)(
            spark,
            **{"feed": log_paths["feed"], **extra_kwargs},
            **places("target", "state"),
        )
        await_queries(query)
    assert batch_row_counts == [200, 1]
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_day_totals_apply_event_filter(spark, deliver, places):
    paths = places("target", "state")
    feed_path = deliver([view(START, 1), view(START, 2, os="Android")])["feed"]
    await_queries(
        summaries.start_day_totals(
            spark, feed=feed_path, **paths, only=EventFilter(os="iOS")
        )
    )
    assert collect_sorted_rows(
        SnapshotTable(spark, paths["target"], summaries.DAY_TOTALS_LAYOUT)
        .read()
        .select("users")
    ) == [(1,), (1,)]


def test_late_event_updates_dashboard_comparisons(
    spark, build, deliver, places, monkeypatch
):
    filters_df = build.table(
        [(1, None, None, "iOS", START.date(), None, None)], SAVED_FILTERS
    )
    job_kwargs = {
        **places("output", "state"),
        "filters": filters_df,
        "feed": deliver([view(START)])["feed"],
    }
    await_queries(start_today_dashboard(spark, **job_kwargs))
    deliver(
        [
            view(START, 2, source=None),
            view(START, 3, os=None),
            view(START - 7 * DAY, ingested_at=START),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_after(patch, SnapshotTable, "commit")
        await_queries(start_today_dashboard(spark, **job_kwargs))

    await_queries(start_today_dashboard(spark, **job_kwargs))

    metrics_df = SnapshotTable(
        spark, f"{job_kwargs['output']}/figures", METRICS_LAYOUT
    ).read()
    assert collect_sorted_rows(
        metrics_df.select("grain", "users", "week_ago_events")
    ) == [("day", 2, 1), ("quarter_hour", 2, 1)]
    sources_df = SnapshotTable(
        spark, f"{job_kwargs['output']}/sources", SOURCES_LAYOUT
    ).read()
    assert collect_sorted_rows(sources_df) == [
        (1, START.date(), "organic", 1),
        (1, START.date(), None, 1),
    ]


def test_event_matching_no_filter_advances_dashboard_event_time(
    spark, build, deliver, places
):
    filters_df = build.table([(63, None, None, "iOS", None, None, None)], SAVED_FILTERS)
    feed_path = deliver([view(START), view(START + DAY, os="Android")])["feed"]
    job_kwargs = {**places("output", "state"), "filters": filters_df, "feed": feed_path}

    await_queries(start_today_dashboard(spark, **job_kwargs))

    daily_metrics_df = (
        SnapshotTable(spark, f"{job_kwargs['output']}/figures", METRICS_LAYOUT)
        .read()
        .filter("grain = 'day'")
    )
    assert collect_sorted_rows(
        daily_metrics_df.select("filter_id", "events", "yesterday_events")
    ) == [(63, 0, 1), (63, 1, 0)]


@pytest.mark.parametrize("open_id", [2, 200], ids=["one set", "two sets"])
def test_dashboard_accumulates_source_counts_per_filter_across_batches(
    spark, build, deliver, places, open_id
):
    filters_df = build.table(
        [(1, None, None, "iOS", None, None, None), (open_id, *[None] * 6)],
        SAVED_FILTERS,
    )
    job_kwargs = {**places("output", "state"), "filters": filters_df}
    for events in [view(START), view(START, os="Android")], [
        view(START),
        view(START, os=None, source="ads"),
    ]:
        await_queries(
            start_today_dashboard(spark, feed=deliver(events)["feed"], **job_kwargs)
        )

    sources_df = (
        SnapshotTable(spark, f"{job_kwargs['output']}/sources", SOURCES_LAYOUT)
        .read()
        .drop("day")
    )
    assert collect_sorted_rows(sources_df) == [
        (1, "organic", 2),
        (open_id, "ads", 1),
        (open_id, "organic", 3),
    ]


def test_dashboard_state_stores_each_id_once_across_matching_filters(
    spark, build, deliver, places, tmp_path
):
    user_count, filter_ids = 5000, range(40)
    filters_df = build.table(
        [(filter_id, *[None] * 6) for filter_id in filter_ids], SAVED_FILTERS
    )
    feed_path = deliver([view(START, user_id) for user_id in range(user_count)])["feed"]

    await_queries(
        start_today_dashboard(
            spark, feed=feed_path, filters=filters_df, **places("output", "state")
        )
    )

    metrics_df = SnapshotTable(
        spark, f"{tmp_path}/output/figures", METRICS_LAYOUT
    ).read()
    assert collect_sorted_rows(metrics_df.select("events", "users", "posts")) == [
        (user_count, user_count, 1)
    ] * 2 * len(filter_ids)
    assert (
        sum(
            file.stat().st_size
            for file in (tmp_path / "state").rglob("*")
            if file.is_file()
        )
        < 32 * user_count
    )


def test_dashboard_recovers_from_crash_after_partition_overwrite(
    spark, build, deliver, places, monkeypatch
):
    filters_df = build.table(
        [(1, *[None] * 6), (2, None, None, "Android", None, None, None)], SAVED_FILTERS
    )
    job_kwargs = {**places("output", "state"), "filters": filters_df}

    def run_dashboard(*events):
        await_queries(
            start_today_dashboard(spark, feed=deliver(events)["feed"], **job_kwargs)
        )

    run_dashboard(view(START - DAY, 9), view(START, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_after(patch, Table, "replace_partitions")
        run_dashboard(view(START, 1, os="Android"), view(START, 2, source="ads"))
    run_dashboard(view(START + QUARTER_HOUR, 2))

    metrics_df = (
        SnapshotTable(spark, f"{job_kwargs['output']}/figures", METRICS_LAYOUT)
        .read()
        .filter("filter_id = 1")
    )
    assert collect_sorted_rows(
        metrics_df.select("grain", "events", "users", "yesterday_events")
    ) == [
        ("day", 1, 1, 0),
        ("day", 4, 2, 1),
        ("quarter_hour", 1, 1, 0),
        ("quarter_hour", 1, 1, 0),
        ("quarter_hour", 3, 2, 1),
    ]

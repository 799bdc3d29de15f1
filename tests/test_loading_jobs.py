import zlib
from collections import defaultdict
from datetime import date, datetime

import pytest

from feedgauge.functions.dates import DateRange, epoch_microseconds
from feedgauge.jobs.archive import archive_logs
from feedgauge.jobs.ingest import ingest_feed, ingest_messages
from feedgauge.jobs.profiles import apply_delivery, upsert_profiles
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.plans import loading
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.loading_sql import MESSAGE_LINE_OUTCOMES, USER_TABLE
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import Table
from feedgauge.sources.logs import read_feed
from tests.builders import at, message, view
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

# Synthetic export lines.
VALID_LINE = "2023-06-30 10:00:00\t5\t6\tview\t1\t30\tAland\tAton\tiOS\tads\t2"
NEXT_DAY_LINE = VALID_LINE.replace("06-30", "07-01")
MALFORMED_LINE = "cut off"


def test_ingest_loads_text_files_once_and_partitions_by_date(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    job_args = {
        "lines": str(export_dir),
        "target": f"{tmp_path}/feed",
        "quarantine": f"{tmp_path}/bad",
        "text_files": True,
    }
    (export_dir / "a.tsv").write_text(
        "\n".join([VALID_LINE, VALID_LINE, MALFORMED_LINE])
    )
    ingest_feed(spark, **job_args)
    (export_dir / "b.tsv").write_text("\n".join([VALID_LINE, NEXT_DAY_LINE]))

    outcomes_df = ingest_feed(spark, **job_args)

    assert collect_sorted_rows(outcomes_df.groupBy("status").count()) == [
        ("bad_shape", 1),
        ("ok", 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(job_args["quarantine"]).drop("line_id")
    ) == [("a.tsv", MALFORMED_LINE, "bad_shape")]
    assert sorted(path.name for path in (tmp_path / "feed").glob("event_date=*")) == [
        "event_date=2023-06-30",
        "event_date=2023-07-01",
    ]
    assert (
        filter_by_date_range(
            read_feed(spark, job_args["target"]), DateRange.before(date(2023, 7, 1))
        ).count()
        == 3
    )


def test_overlapping_loads_do_not_duplicate_lines(spark, odd_dir, tmp_path):
    lines_df = spark.read.parquet(f"{odd_dir}/message_lines.parquet")
    targets = {"target": f"{tmp_path}/messages", "quarantine": f"{tmp_path}/bad"}
    ingest_messages(spark, lines=lines_df.filter("line_id < 30"), **targets)
    assert_matches_sql(
        ingest_messages(spark, lines=lines_df, **targets),
        MESSAGE_LINE_OUTCOMES,
        odd_dir,
    )


def test_late_event_does_not_overwrite_newer_profile(spark, build, tmp_path):
    def apply_batch(batch_number, feed=(), messages=()):
        logs = {"feed": build.feed(feed), "messages": build.messages(messages)}
        return collect_sorted_rows(
            apply_delivery(spark, **logs, target=str(tmp_path), number=batch_number)
        )

    apply_batch(1, feed=[view("2023-06-20", 1, city=None)])
    merged_rows = apply_batch(2, messages=[message("2023-06-10", 1, 2, city="Old")])

    assert merged_rows == [
        (
            1,
            at("2023-06-10"),
            at("2023-06-20"),
            1,
            1,
            0,
            20,
            "Aland",
            None,
            "iOS",
            "organic",
        )
    ]
    assert (
        apply_batch(2, messages=[message("2023-06-10", 1, 2, city="Old")])
        == merged_rows
    )
    with pytest.raises(ValueError, match="Delivery 3 must be applied"):
        apply_batch(4)


def test_profile_upsert_resumes_from_last_batch(spark, odd_dir, tmp_path):
    job_args = {**Dataset(spark, odd_dir).logs(), "target": str(tmp_path)}
    upsert_profiles(spark, **job_args, cutoffs=[at("2023-06-22")])
    assert_matches_sql(
        upsert_profiles(spark, **job_args, cutoffs=[at("2023-06-22"), None]),
        USER_TABLE,
        odd_dir,
    )


def test_profile_upsert_resumes_after_open_ended_batch(spark, build, tmp_path):
    events = [view("2023-06-01"), view("2023-06-20"), view("2023-06-21")]
    cutoff = at("2023-06-10")

    def upsert_and_get_counts(*new_events, cutoffs=(cutoff, None)):
        events.extend(new_events)
        logs = {"feed": build.feed(events), "messages": build.messages()}
        users_df = upsert_profiles(spark, **logs, target=str(tmp_path), cutoffs=cutoffs)
        return collect_sorted_rows(users_df.select("user_id", "feed_events"))

    assert upsert_and_get_counts() == upsert_and_get_counts() == [(1, 3)]
    assert upsert_and_get_counts(view("2023-06-22", 2)) == [(1, 3), (2, 1)]
    assert upsert_and_get_counts(
        view("2023-06-23"), view("2023-06-25"), cutoffs=[at("2023-06-24")]
    ) == [(1, 4), (2, 1)]
    assert upsert_and_get_counts(view("2023-06-02", 2)) == [(1, 5), (2, 2)]
    for cutoffs in (
        [cutoff, None, at("2023-07-01")],
        [at("2023-07-01"), cutoff],
        [at("2023-06-11"), None],
    ):
        with pytest.raises(ValueError, match="must ascend|already holds later"):
            upsert_and_get_counts(cutoffs=cutoffs)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_archive_matches_source_logs(spark, request, tmp_path, tables):
    def serialize_value(value):
        return (
            "\\N"
            if value is None
            else str(
                epoch_microseconds(value) if isinstance(value, datetime) else value
            )
        )

    data_dir = request.getfixturevalue(tables)
    partitions = defaultdict(list)
    stats_df = loading.event_log_archive(spark, data_dir, output=str(tmp_path))
    for service, read_log in (("feed", Dataset.feed), ("messenger", Dataset.messages)):
        rows = collect_sorted_rows(read_log(Dataset(spark, data_dir)))
        assert (
            collect_sorted_rows(
                read_log(Dataset(spark, str(tmp_path))).drop("event_date")
            )
            == rows
        )
        for row in rows:
            partitions[service, row[0].date()].append(
                (row[-1], zlib.crc32("\t".join(map(serialize_value, row)).encode()))
            )
    assert_same_rows(
        stats_df,
        [
            (*key, len(entries), max(entries)[0], sum(crc for _, crc in entries))
            for key, entries in partitions.items()
        ],
    )


def test_archive_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, build, tmp_path, monkeypatch
):
    events = [view("2023-06-01"), view("2023-06-02"), view("2023-06-02")]
    targets = {"feed_target": f"{tmp_path}/feed", "message_target": "archived_messages"}

    def archive_and_verify(*new_events):
        events.extend(new_events)
        archive_logs(
            spark,
            feed=build.feed(events),
            messages=build.messages([message("2023-06-01")]),
            **targets,
        )
        assert_same_rows(
            spark.read.parquet(targets["feed_target"]).drop("event_date"),
            build.feed(events),
        )

    def clear_partition_and_fail(table, df):
        original_replace(table, df.limit(0), covering=[date(2023, 6, 2)])
        raise RuntimeError("made to fail")

    archive_and_verify()
    original_replace = Table.replace_partitions
    first_day_files = list(tmp_path.glob("feed/*06-01/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(Table, "replace_partitions", clear_partition_and_fail)
        archive_and_verify(view("2023-06-02", 2, ingested_at="2023-07-01"))
    spark.sql("DROP TABLE archived_messages")
    archive_and_verify(view("2023-06-02"))

    assert list(tmp_path.glob("feed/*06-01/*.parquet")) == first_day_files
    assert (
        len(list(tmp_path.glob("feed/*06-02/*.parquet")))
        == spark.table("archived_messages").count()
        == 1
    )


def test_archive_reads_new_events_twice_and_snapshots_only_existing_rows(
    spark, build, tmp_path, monkeypatch
):
    events = [view("2023-06-01"), view("2023-06-02")]
    snapshot_counts = []
    original_commit = SnapshotTable.commit
    job_args = {
        "messages": build.messages(),
        "feed_target": f"{tmp_path}/feed",
        "message_target": f"{tmp_path}/messages",
    }

    def commit_and_count(table, rows, note):
        original_commit(table, rows, note)
        snapshot_counts.append(table.read().count())

    monkeypatch.setattr(SnapshotTable, "commit", commit_and_count)
    feed_df, rows_read = build.counting(build.feed(events))
    archive_logs(spark, feed=feed_df, **job_args)
    assert rows_read.value == 2 * len(events) and sum(snapshot_counts) == 0

    events += [
        view(day, ingested_at="2023-06-04")
        for day in ("2023-06-02", "2023-06-03", "2023-06-03")
    ]
    archive_logs(spark, feed=build.feed(events), **job_args)
    assert sum(snapshot_counts) == 1


@pytest.mark.parametrize(
    "target", ["{folder}/feed", "feed_stopped_{number}"], ids=["folder", "catalog"]
)
@pytest.mark.parametrize("stopped", [0, 1], ids=["first", "later"])
def test_archive_retry_after_post_write_failure_adds_no_duplicates(
    spark, build, tmp_path, monkeypatch, target, stopped
):
    null_user_event = view(
        "2023-06-02", None, action=None, os=None, city="", ingested_at="2023-06-04"
    )
    batches = [
        [view("2023-06-01"), *[view("2023-06-02")] * 2],
        [null_user_event, null_user_event, view("2023-06-03")],
    ]
    targets = {
        "feed_target": target.format(folder=tmp_path, number=stopped),
        "message_target": f"{tmp_path}/messages",
    }
    events = []
    original_replace = Table.replace_partitions

    def write_and_fail(table, df):
        original_replace(table, df)
        raise RuntimeError("made to fail")

    for batch_index, batch in enumerate(batches):
        events += batch
        job_args = {"feed": build.feed(events), "messages": build.messages(), **targets}
        if batch_index == stopped:
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="made to fail"
            ):
                patch.setattr(Table, "replace_partitions", write_and_fail)
                archive_logs(spark, **job_args)
        archive_logs(spark, **job_args)
        assert_same_rows(
            read_feed(spark, targets["feed_target"]).drop("event_date"),
            job_args["feed"],
        )

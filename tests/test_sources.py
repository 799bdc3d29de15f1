from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedgauge.functions.dates import DateRange
from feedgauge.operators.selection import EventFilter, both_logs, filter_by_date_range
from feedgauge.sources import exports
from feedgauge.sources.logs import read_feed, read_messages
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.sql import run_sql
from tests.builders import at, message, view
from tests.compare import assert_same_rows, collect_sorted_rows


def test_schema_error_reports_all_mismatches(spark, build):
    invalid_df = (
        build.feed()
        .drop("action")
        .withColumn("user_id", F.lit("7"))
        .withColumn("age", F.lit(1.5))
    )
    with pytest.raises(SchemaError) as exc_info:
        read_feed(spark, invalid_df)
    assert str(exc_info.value) == (
        "The feed log does not fit its schema: column user_id is string, not bigint; "
        "column action is missing; column age is double, not int."
    )


def test_other_integer_widths_and_extra_columns_are_accepted(spark, build):
    feed_df = build.feed([view("2023-06-30 10:00")])
    variant_df = feed_df.withColumns(
        {
            "user_id": F.col("user_id").cast("decimal(20, 0)"),
            "age": F.col("age").cast("byte"),
            "note": F.lit(""),
        }
    )
    conformed_df = read_feed(spark, variant_df.withColumnRenamed("os", "OS"))
    assert conformed_df.dtypes == feed_df.dtypes
    assert_same_rows(conformed_df, feed_df)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_timestamp_ntz_is_read_as_utc(spark, build, tmp_path, zone):
    feed_df = build.feed([view("2023-06-30 23:50")])
    feed_df.withColumn("time", F.col("time").cast("timestamp_ntz")).write.parquet(
        f"{tmp_path}/feed"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(read_feed(session, f"{tmp_path}/feed"), feed_df)


def test_read_messages_accepts_both_receiver_id_spellings(spark, build):
    messages_df = build.messages(
        [message("2023-06-30", 1, 2), message("2023-06-30", 1, None)]
    )
    assert_same_rows(
        read_messages(
            spark, messages_df.withColumnRenamed("receiver_id", "reciever_id")
        ),
        messages_df,
    )
    coalesced_df = read_messages(spark, messages_df.withColumn("reciever_id", F.lit(9)))
    assert collect_sorted_rows(coalesced_df.select("receiver_id")) == [(2,), (9,)]


def test_read_feed_accepts_catalog_table(spark, build):
    feed_df = build.feed([view("2023-06-30")])
    feed_df.write.saveAsTable("catalogued_feed")
    assert_same_rows(read_feed(spark, "catalogued_feed"), feed_df)


def test_date_filter_keeps_both_logs_when_only_one_is_date_partitioned(build):
    feed_df = build.feed([view("2023-06-30")]).withColumn(
        "event_date", F.lit(date(2023, 6, 30))
    )
    events_df = both_logs(feed_df, build.messages([message("2023-06-30")]))
    assert (
        filter_by_date_range(events_df, DateRange.before(date(2023, 7, 1))).count() == 2
    )


def test_event_filter_requires_all_predicates_to_match(build):
    mismatches = [
        {"country": "aland"},
        {"country": None},
        {"gender": 1},
        {"os": "ios"},
        {"post_id": 2},
    ]
    feed_df = build.feed(
        [
            view("2023-06-30", 1),
            view("2023-07-01", 2),
            *[view("2023-06-30", 3, **m) for m in mismatches],
        ]
    )
    event_filter = EventFilter(
        ["Aland", "Bland"],
        gender=0,
        os="iOS",
        post_id=1,
        days=DateRange(last=date(2023, 6, 30)),
    )
    assert collect_sorted_rows(event_filter.apply(feed_df).select("user_id")) == [(1,)]
    assert EventFilter().apply(feed_df).count() == 7


def test_bound_parameters_prevent_sql_injection(spark, build):
    # A synthetic SQL injection payload, also used as the source value of one row.
    payload = "ads' OR '1' = '1"
    feed_df = build.feed(
        [view("2023-06-30", 1, source="ads"), view("2023-06-30", 2, source=payload)]
    )
    result_df = run_sql(
        spark,
        feed=feed_df,
        messages=build.messages(),
        statement="SELECT user_id, date(time) FROM feed_actions WHERE source = :source AND time >= :since",
        parameters={"source": payload, "since": datetime(2023, 6, 30)},
    )
    assert collect_sorted_rows(result_df) == [(2, date(2023, 6, 30))]


def test_feed_line_status_reports_first_failed_validation(build):
    # Synthetic lines: each invalid one fails the named check and all subsequent checks.
    lines = {
        "bad_shape": "noon\t\\N\tx\tshare",
        "bad_time": "noon\t\\N\tx\tshare\t\t\t\t\t\t\t",
        "bad_number": "2023-06-30 10:00:00\t\\N\tx\tshare\t\t\t\t\t\t\t",
        "no_user": "2023-06-30 10:00:00\t\\N\t6\tshare\t\t\t\t\t\t\t",
        "bad_action": "2023-06-30 10:00:00\t5\t6\tshare\t\t\t\t\t\t\t",
        "ok": '2023-06-30 10:00:00\t5\t\\N\tlike\t-1\t\t "A"\t\t\t\t',
    }
    parsed_df = exports.parse_feed_lines(build.lines(lines.values())).drop(
        "file_name", "line"
    )
    *rejected, accepted = sorted(collect_sorted_rows(parsed_df))
    assert rejected == [
        (line_id, status, *[None] * 11)
        for line_id, status in enumerate(list(lines)[:-1])
    ]
    assert accepted == (
        5,
        "ok",
        at("2023-06-30 10:00"),
        5,
        None,
        "like",
        -1,
        None,
        ' "A"',
        *[None] * 4,
    )


def test_message_line_status_reports_first_failed_validation(build):
    # Synthetic lines. Several attempt JSON injection into the parser's wrapper object.
    valid_line = '{"time": "2023-06-30 10:00:00", "user_id": "5", "reciever_id": 6, "guard": "unknown"}'
    injections = [
        f"{valid_line},null]}}",
        f"{valid_line},null]}} junk",
        f'null],"items":[{valid_line}',
        f'null],"items":[{{}},{valid_line}',
    ]
    lines = {
        "bad_shape": [
            None,
            "",
            "null",
            f"[{valid_line}]",
            f"{valid_line},{valid_line}",
            f'{valid_line},{{}}],"rest":[1',
            *injections,
        ],
        "bad_time": ['{"time": "noon", "user_id": "x"}', "{}"],
        "bad_number": ['{"time": "2023-06-30 10:00:00", "age": 1.5}'],
        "no_user": ['{"time": "2023-06-30 10:00:00"}'],
        "no_receiver": [
            '{"time": "2023-06-30 10:00:00", "user_id": 5, "receiver_id": null}'
        ],
        "ok": [valid_line, f" {valid_line} "],
    }
    parsed_df = exports.parse_message_lines(build.lines(sum(lines.values(), [])))
    assert_same_rows(
        parsed_df.select("status", "line"),
        [(status, line) for status in lines for line in lines[status]],
    )


def test_duplicate_text_lines_get_unique_deterministic_ids(spark, tmp_path):
    (tmp_path / "first.tsv").write_text("same\n" * 25_001 + "other\n")
    (tmp_path / "second.tsv").write_text("same\n")
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    lines = collect_sorted_rows(exports.read_text_lines(spark, str(tmp_path)))
    assert len({line_id for line_id, _, _ in lines}) == len(lines) == 25_003
    assert (
        collect_sorted_rows(
            exports.read_text_lines(small_partition_session, str(tmp_path))
        )
        == lines
    )

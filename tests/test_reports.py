from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.jobs.reports import publish_kpi_report, replay_kpi_reports
from feedgauge.plans import kpis
from feedgauge.plans.kpis_sql import KPI_CHANGES, KPI_TREND
from feedgauge.sinks.outbox import read_outbox
from feedgauge.sources.schemas import JOB_RUNS, SchemaError
from tests.builders import at, like, view
from tests.compare import assert_matches_sql, collect_sorted_rows

EXPECTED_REPORT = """Feed report for 2023-06-30

DAU: 2 (+100.00% on the day before, n/a on the week before)
Views: 3 (-25.00% on the day before, n/a on the week before)
Likes: 1 (+0.00% on the day before, n/a on the week before)
CTR: 0.33 (+8.33% on the day before, n/a on the week before)
Likes per user: 0.50 (-50.00% on the day before, n/a on the week before)
Likes per post: 1.00 (+0.00% on the day before, n/a on the week before)"""


@pytest.fixture
def targets(tmp_path):
    return {
        "outbox": f"{tmp_path}/outbox",
        "charts": f"{tmp_path}/charts",
        "as_of": date(2023, 7, 1),
    }


def test_retry_leaves_published_report_unchanged(spark, build, targets):
    events = [
        *[view("2023-06-29")] * 4,
        like("2023-06-29"),
        *[view("2023-06-30")] * 3,
        like("2023-06-30", 2),
    ]
    publish_kpi_report(spark, feed=build.feed(events), **targets)
    chart_rows = collect_sorted_rows(spark.read.parquet(targets["charts"]))

    publish_kpi_report(
        spark, feed=build.feed([*events, view("2023-06-30", 3)]), **targets
    )

    assert collect_sorted_rows(
        read_outbox(spark, targets["outbox"]).select("dedup_key", "text")
    ) == [("2023-06-30", EXPECTED_REPORT)]
    assert collect_sorted_rows(spark.read.parquet(targets["charts"])) == chart_rows


def test_schema_mismatch_publishes_nothing(spark, build, targets, tmp_path):
    with pytest.raises(SchemaError, match="post_id"):
        publish_kpi_report(spark, feed=build.feed().drop("post_id"), **targets)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_report_contains_daily_kpis_and_charts(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    lines_df = kpis.daily_kpi_report(spark, data_dir, output=str(tmp_path))
    assert_matches_sql(
        lines_df.drop("line_no", "line"),
        f"FROM ({KPI_CHANGES}) WHERE day = '2023-06-30'",
        data_dir,
    )
    charts_df = spark.read.parquet(f"{tmp_path}/report_charts")
    assert_matches_sql(
        charts_df.select("day", "day_label", "metric", "value"), KPI_TREND, data_dir
    )
    assert (
        read_outbox(spark, f"{tmp_path}/outbox").first().text
        == kpis.kpi_report(spark, data_dir).first().text
    )


def test_report_has_six_lines_for_day_without_events(spark, empty_dir):
    lines = kpis.daily_kpi_report(spark, empty_dir).orderBy("line_no").collect()
    assert [(row.line_no, row.value) for row in lines] == [
        (line_no, None) for line_no in range(1, 7)
    ]
    assert lines[3].line == "CTR: n/a (n/a on the day before, n/a on the week before)"


def test_resumed_replay_preserves_published_reports(spark, build, tmp_path):
    runs = [
        (1, "kpi_report", at("2023-06-30 11:00")),
        (2, "kpi_report", at("2023-07-01 11:00")),
    ]
    events = [view("2023-06-29"), view("2023-06-29", 2)]
    outbox = str(tmp_path)

    for run_count in (1, 2):
        inputs = {
            "feed": build.feed(events[:run_count]),
            "job_runs": build.table(runs[:run_count], JOB_RUNS),
        }
        reports_df = replay_kpi_reports(spark, **inputs, outbox=outbox)

    assert collect_sorted_rows(
        reports_df.select("run_id", "views", "missed_views")
    ) == [(1, 1, 1), (2, 0, 0)]
    assert read_outbox(spark, outbox).count() == 2


def test_report_supports_approximate_distinct_counts(spark, build, targets):
    feed_df = build.feed([view("2023-06-30")]).withColumn(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    dau = (
        publish_kpi_report(spark, feed=feed_df, **targets, approximate=True)
        .filter("metric = 'dau'")
        .first()
        .value
    )
    assert dau == pytest.approx(100_000, rel=0.03) and dau != 100_000

"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.functions.dates import DateRange, utc_day
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from feedgauge.operators.selection import filter_by_date_range
from feedgauge.plans import (
    anomalies,
    dashboards,
    experiments,
    kpis,
    loading,
    retention,
    slices,
)
from feedgauge.sources.logs import read_feed
from tests.builders import view


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final physical plan."""

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return re.sub(
            r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*",
            "",
            capsys.readouterr().out,
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield execute_and_explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (kpis.daily_kpis, {"time", "user_id", "post_id", "action"}),
        (experiments.user_ctr, {"time", "user_id", "action", "exp_group"}),
        (anomalies.iqr_anomalies, {"time", "user_id", "action", "receiver_id"}),
        (dashboards.intraday_comparison, {"time"}),
        (loading.sql_extract, {"time", "user_id", "os", "source"}),
    ],
)
def test_scans_push_down_time_filters_and_prune_columns(
    spark, small_dir, final_plan, plan, columns
):
    scans = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>",
        final_plan(plan(spark, small_dir)),
    )
    assert {
        name for _, schema in scans for name in re.findall(r"(\w+):", schema)
    } == columns
    assert all(
        "GreaterThanOrEqual(time" in filters and "LessThan(time" in filters
        for filters, _ in scans
    )


def test_date_filter_prunes_log_partitions(spark, build, tmp_path, final_plan):
    events_df = build.feed([view("2023-06-29"), view("2023-06-30")]).withColumn(
        "event_date", utc_day()
    )
    events_df.write.partitionBy("event_date").parquet(f"{tmp_path}/feed")
    yesterday_df = filter_by_date_range(
        read_feed(spark, f"{tmp_path}/feed"), DateRange.before(date(2023, 7, 1))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-06-30[^]]*<= 2023-06-30",
        final_plan(yesterday_df),
    )


@pytest.mark.parametrize(
    ("plan", "scans"),
    [
        (experiments.linearized_likes, 1),
        (experiments.linearized_test, 1),
        (experiments.smoothed_ctr_test, 1),
        (experiments.group_summary, 1),
        (experiments.mann_whitney, 1),
        (experiments.bucket_tests, 1),
        (dashboards.demographics, 1),
        (dashboards.typical_user_day, 2),
        (kpis.kpi_comparison, 1),
        (retention.retention_gap_by_cohort, 1),
        (retention.audience_churn, 1),
        (slices.message_user_day, 1),
        (anomalies.detector_sweep, 2),
    ],
)
def test_plan_scans_each_log_once_without_cross_joins_or_python_udfs(
    spark, small_dir, final_plan, plan, scans
):
    plan_text = final_plan(plan(spark, small_dir))
    assert plan_text.count("FileScan") == scans
    assert not re.search("NestedLoopJoin|CartesianProduct|EvalPython", plan_text)


def test_saved_filters_are_applied_without_shuffling_feed(spark, small_dir, final_plan):
    plan_above_scan, scan = final_plan(
        dashboards.filter_events(spark, small_dir)
    ).split("feed_actions.parquet")
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", scan)[1])
    assert set(columns) == {
        "time",
        "user_id",
        "post_id",
        "action",
        "gender",
        "country",
        "os",
    }
    assert "Exchange" not in plan_above_scan.rpartition("partial_bit_or")[2]


@pytest.mark.parametrize("plan", [dashboards.top_posts, experiments.group_sample])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, final_plan, plan):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(plan(spark, small_dir)))


@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, final_plan, limit, strategy
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8000, numPartitions=8).withColumn(
        "key", (F.col("id") < 10).cast("long")
    )
    joined_df = lookup_join(skewed_df, session.range(3).toDF("key"), ["key"])
    assert strategy in final_plan(joined_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3

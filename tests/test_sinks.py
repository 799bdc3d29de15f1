from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from feedgauge.sinks.outbox import Outbox, read_outbox
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout, open_table
from feedgauge.sources.schemas import SchemaError
from tests.builders import at
from tests.compare import collect_sorted_rows

LAYOUT = TableLayout(
    "day date, name string, amount bigint", key=("name",), partition_by="day"
)
MON, TUE, WED = (date(2023, 6, day) for day in (26, 27, 28))


@pytest.fixture(params=["folder", "catalog"])
def target(request, tmp_path):
    return f"{tmp_path}/table" if request.param == "folder" else f"table_{uuid4().hex}"


def with_failing_column(df):
    return df.withColumn("amount", F.raise_error(F.lit("made to fail")).cast("long"))


def test_replace_partitions_preserves_other_partitions(spark, build, target):
    table = open_table(spark, target, LAYOUT)
    assert table.read().dtypes == [
        ("day", "date"),
        ("name", "string"),
        ("amount", "bigint"),
    ]
    table.append(
        build.table([(MON, "a", 1), (TUE, "b", 2), (WED, "c", 3)], LAYOUT.columns)
    )

    reordered_df = build.table([(9, "new", TUE)], "amount int, name string, day date")
    open_table(spark, target, LAYOUT).replace_partitions(
        reordered_df, covering=[TUE, WED]
    )

    assert collect_sorted_rows(table.read()) == [(MON, "a", 1), (TUE, "new", 9)]
    assert table.partitions() == {MON, TUE}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_failed_partition_overwrite_leaves_table_unchanged(spark, build, target):
    table = open_table(spark, target, LAYOUT)
    df = build.table([(MON, "a", 1)], LAYOUT.columns)
    table.append(df)
    with pytest.raises(Exception, match="made to fail"):
        table.replace_partitions(with_failing_column(table.read()))
    assert collect_sorted_rows(table.read()) == [(MON, "a", 1)]


def test_append_missing_inserts_only_new_keys(spark, build, target):
    table = open_table(spark, target, LAYOUT)
    table.append_missing(build.table([(MON, "a", 1)], LAYOUT.columns))
    table.append_missing(build.table([(MON, "a", 7), (MON, "b", 2)], LAYOUT.columns))
    assert collect_sorted_rows(table.read()) == [(MON, "a", 1), (MON, "b", 2)]


def test_open_table_rejects_schema_mismatch(spark, build, target):
    open_table(spark, target, TableLayout("colour string")).append(
        build.table([("red",)], "colour string")
    )
    with pytest.raises(SchemaError, match="column day is missing"):
        open_table(spark, target, LAYOUT)


def test_open_table_rejects_partitioning_mismatch(spark, build, target):
    open_table(spark, target, TableLayout(LAYOUT.columns)).append(
        build.table([(MON, "a", 1)], LAYOUT.columns)
    )
    with pytest.raises(SchemaError, match="must be partitioned by day"):
        open_table(spark, target, LAYOUT)


def test_orphaned_files_from_killed_append_are_not_committed(spark, build, target):
    table = open_table(spark, target, LAYOUT)
    table.append(build.table([(MON, "a", 1)], LAYOUT.columns))
    table_path = table.read().inputFiles()[0].partition("/day=")[0]
    df = build.table([(MON, "b", 2)], LAYOUT.columns)
    # Write to the staging directory that holds a completed task's output until job commit.
    df.write.partitionBy("day").parquet(
        f"{table_path}/_temporary/0/task_202306260000_0001_m_000000"
    )

    table.append_missing(df)

    assert collect_sorted_rows(table.read()) == [(MON, "a", 1), (MON, "b", 2)]


def test_snapshot_table_reads_latest_committed_version(spark, build, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), LAYOUT)
    assert (table.version(), table.read().count()) == (0, 0)
    for _ in range(4):
        table.commit(table.read().union(build.table([(MON, "a", 1)], LAYOUT.columns)))
    with pytest.raises(Exception, match="made to fail"):
        table.commit(with_failing_column(table.read()))
    assert (table.version(), table.read().count()) == (4, 4)
    assert len(list(tmp_path.iterdir())) == 3


def test_outbox_deduplicates_by_kind_and_key(spark, build, tmp_path):
    outbox_path = str(tmp_path)

    def publish(kind, text, value):
        schema = "dedup_key string, event_time timestamp, text string, figure double"
        Outbox(spark, outbox_path, kind).publish(
            build.table([("key", at("2023-07-01"), text, value)], schema)
        )

    publish("alert", "first", 1 / 3)
    publish("alert", "second", 2.0)
    publish("report", "third", 3.0)
    assert collect_sorted_rows(
        read_outbox(spark, outbox_path).select("kind", "text")
    ) == [("alert", "first"), ("report", "third")]
    assert collect_sorted_rows(
        Outbox(spark, outbox_path, "alert").details("figure double")
    ) == [(1 / 3,)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2

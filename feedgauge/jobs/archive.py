"""Maintain archives of the feed and message logs, partitioned by event date."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from feedgauge.functions.dates import utc_day
from feedgauge.jobs.arrivals import Mark, read_new_events
from feedgauge.operators.selection import both_logs
from feedgauge.runtime import run_concurrently
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout, Table, open_table
from feedgauge.sources.logs import EVENT_DATE, Source, read_feed, read_messages
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG, conform_to_schema

logger = logging.getLogger(__name__)


def archive_logs(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    feed_target: str,
    message_target: str,
) -> DataFrame:
    """Archive the events ingested since the last run, and return a fingerprint for each archived day.

    Any other job can read an archive in place of a log and benefit from partition pruning. Partitions with new events
    are fully rewritten to keep file counts low; the rest are untouched. Affected partitions are backed up first, so if
    a run is interrupted at any point, the next run rolls it back and reloads the same events from the log.
    """
    logs = (
        conform_to_schema(read_feed(spark, feed), FEED_LOG, "feed log"),
        conform_to_schema(read_messages(spark, messages), MESSAGE_LOG, "message log"),
    )
    tables = open_table(
        spark, feed_target, _build_archive_layout(FEED_LOG)
    ), open_table(spark, message_target, _build_archive_layout(MESSAGE_LOG))
    run_concurrently(
        spark,
        *(partial(_archive_new_events, log, table) for log, table in zip(logs, tables)),
    )
    fingerprints_df = both_logs(
        *(compute_daily_fingerprints(table.read()) for table in tables)
    )
    return fingerprints_df.select("service", *fingerprints_df.drop("service").columns)


def compute_daily_fingerprints(log: DataFrame) -> DataFrame:
    """Compute each day's row count, latest ingestion time and checksum, for reconciling a log with its archive.

    The checksum sums the CRC-32 of each row as tab-separated text, with times in microseconds and ``\\N`` for null.
    """

    def serialize_field(field: StructField) -> Column:
        value = (
            F.unix_micros(field.name)
            if isinstance(field.dataType, TimestampType)
            else F.col(field.name)
        )
        return F.ifnull(value.cast("string"), F.lit("\\N"))

    serialized_row = F.concat_ws(
        "\t", *map(serialize_field, log.drop(EVENT_DATE).schema)
    )
    return log.groupBy(
        EVENT_DATE if EVENT_DATE in log.columns else utc_day().alias(EVENT_DATE)
    ).agg(
        F.count("*").alias("row_count"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.sum(F.crc32(serialized_row)).alias("checksum"),
    )


def _archive_new_events(log: DataFrame, table: Table) -> None:
    staging_table = SnapshotTable(
        table.spark, f"{table.state_folder()}/staged", table.layout
    )
    _roll_back_partitions(staging_table, table)
    events_df = log.withColumn(EVENT_DATE, utc_day())
    watermark = Mark.noted(staging_table.note(), "log")
    batch = read_new_events(events_df, watermark, with_days=True)
    # Without a valid watermark, a full row-level diff is the only way to find rows missing from the archive.
    is_incremental = batch.complete and (
        table.read().select(EVENT_DATE).first() is None
    ) == (watermark.latest is None)
    new_df = batch.events if is_incremental else events_df.exceptAll(table.read())
    days = (
        batch.days
        if is_incremental
        else [day for (day, _) in new_df.groupBy(EVENT_DATE).count().collect()]
    )
    if days:
        staging_table.commit(
            table.read(days),
            {"log": watermark, "pending": True, "days": [str(day) for day in days]},
        )
        table.replace_partitions(staging_table.read().union(new_df))
    if days or not is_incremental:
        staging_table.commit(table.layout.no_rows(table.spark), {"log": batch.mark})
    table.show_columns()
    logger.info("Added events to %d days of %s.", len(days), table.location)


def _roll_back_partitions(staging_table: SnapshotTable, table: Table) -> None:
    """Restore the partitions that an interrupted run was rewriting to their state at the saved watermark."""
    if (metadata := staging_table.note()).get("pending"):
        table.replace_partitions(
            staging_table.read(),
            covering=[date.fromisoformat(day) for day in metadata.get("days", ())],
        )
        staging_table.commit(
            table.layout.no_rows(table.spark), {"log": metadata["log"]}
        )


def _build_archive_layout(schema: StructType) -> TableLayout:
    columns_ddl = "".join(
        f"{field.name} {field.dataType.simpleString()}, " for field in schema
    )
    return TableLayout(
        f"{columns_ddl}{EVENT_DATE} date", partition_by=EVENT_DATE, is_large=True
    )

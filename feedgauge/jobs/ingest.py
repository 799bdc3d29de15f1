"""Load text exports into typed event tables, quarantining lines that fail schema validation."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.dates import utc_day
from feedgauge.runtime import cached, run_concurrently
from feedgauge.sinks.tables import TableLayout, open_table
from feedgauge.sources.exports import (
    ACCEPTED,
    parse_feed_lines,
    parse_message_lines,
    read_lines,
    read_text_lines,
)
from feedgauge.sources.logs import EVENT_DATE, Source
from feedgauge.sources.schemas import FEED_EVENT, MESSAGE_EVENT

logger = logging.getLogger(__name__)

_LINE_KEY = ("line_id", "file_name")

QUARANTINE = TableLayout(
    "line_id bigint, file_name string, line string, reason string",
    key=_LINE_KEY,
    is_large=True,
)


@dataclass(frozen=True)
class ExportFormat:
    """The event schema and line parser for one log's exports."""

    event: StructType
    parse: Callable[[DataFrame], DataFrame]

    @property
    def layout(self) -> TableLayout:
        """The layout of the accepted events table, which downstream jobs can read as a log."""
        return TableLayout(
            f"{self.event.toDDL()}, ingested_at timestamp, line_id bigint, file_name string, {EVENT_DATE} date",
            key=_LINE_KEY,
            partition_by=EVENT_DATE,
            is_large=True,
        )


FEED_EXPORT = ExportFormat(FEED_EVENT, parse_feed_lines)
MESSAGE_EXPORT = ExportFormat(MESSAGE_EVENT, parse_message_lines)


class LineLoader:
    """Writes each export line exactly once to either the event table or the quarantine table.

    Load state is derived from these two tables alone, so it cannot get out of sync with them.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_format: ExportFormat,
        target: str,
        quarantine: str,
    ):
        self.spark = spark
        self.export = export_format
        self.events = open_table(spark, target, export_format.layout)
        self.quarantine = open_table(spark, quarantine, QUARANTINE)

    def load(
        self,
        lines: DataFrame,
        before_storing: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append new lines. If given, `before_storing` is called with their key and ``status`` before the write."""
        # Only the quarantine table needs the raw text.
        columns = {
            EVENT_DATE: utc_day(),
            "line": F.when(F.col("status") != ACCEPTED, F.col("line")),
        }
        with cached(self.export.parse(lines.distinct()).withColumns(columns)) as parsed:
            accepted, rejected = self._new_lines(parsed)
            if before_storing:
                before_storing(
                    accepted.unionByName(rejected).select(*_LINE_KEY, "status")
                )
            run_concurrently(
                self.spark,
                lambda: self.events.append(
                    accepted.withColumn("ingested_at", F.current_timestamp())
                ),
                lambda: self.quarantine.append(
                    rejected.withColumnRenamed("status", "reason")
                ),
            )

    def outcomes(self) -> DataFrame:
        """Return the ``line_id`` and ``status`` of every loaded line, with event columns for accepted lines."""
        accepted = self.events.read().select(
            "line_id", F.lit(ACCEPTED).alias("status"), *self.export.event.names
        )
        rejected = self.quarantine.read().select(
            "line_id", F.col("reason").alias("status")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _new_lines(self, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the accepted and rejected lines that have not been loaded yet.

        A duplicate line has the same date and file name as the original, so most of both tables can be pruned.
        """
        is_accepted = F.col("status") == ACCEPTED
        accepted_count, rejected_count, event_dates, min_file_name, max_file_name = (
            parsed.agg(
                F.count_if(is_accepted),
                F.count_if(~is_accepted),
                F.collect_set(EVENT_DATE),
                F.min("file_name"),
                F.max("file_name"),
            ).first()
        )
        logger.info(
            "Read %d good lines and %d broken ones.", accepted_count, rejected_count
        )
        in_file_range = F.col("file_name").between(min_file_name, max_file_name)
        return (
            self.events.missing(
                parsed.filter(is_accepted), partitions=event_dates, where=in_file_range
            ),
            self.quarantine.missing(parsed.filter(~is_accepted), where=in_file_range),
        )


def ingest_feed(
    spark: SparkSession,
    *,
    lines: Source,
    target: str,
    quarantine: str,
    text_files: bool = False,
) -> DataFrame:
    """Load tab-separated feed exports, and return the status of every line loaded so far.

    `lines` is a table of export lines or, if `text_files` is set, a directory of raw export files.
    """
    return _ingest(spark, FEED_EXPORT, lines, target, quarantine, text_files)


def ingest_messages(
    spark: SparkSession,
    *,
    lines: Source,
    target: str,
    quarantine: str,
    text_files: bool = False,
) -> DataFrame:
    """Load JSON message exports, and return the status of every line loaded so far.

    `lines` is a table of export lines or, if `text_files` is set, a directory of raw export files.
    """
    return _ingest(spark, MESSAGE_EXPORT, lines, target, quarantine, text_files)


def _ingest(
    spark: SparkSession,
    export_format: ExportFormat,
    lines: Source,
    target: str,
    quarantine: str,
    text_files: bool,
) -> DataFrame:
    raw_lines = (
        read_text_lines(spark, lines) if text_files else read_lines(spark, lines)
    )
    loader = LineLoader(spark, export_format, target, quarantine)
    loader.load(raw_lines)
    return loader.outcomes()

"""Read event logs incrementally, using a watermark on ingestion time rather than event time."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import as_utc, utc_day


class Mark(NamedTuple):
    """A job's watermark: the `latest` ingestion time processed, in microseconds, and the count of `rows` up to it."""

    latest: int | None = None
    rows: int = 0

    @classmethod
    def noted(cls, metadata: Mapping, log_name: str) -> "Mark":
        """Load the watermark for `log_name` from snapshot `metadata`, defaulting to the start of the log."""
        return cls(*metadata.get(log_name, ()))

    def beyond(self, log: DataFrame, inclusive: bool = False) -> DataFrame:
        """Return events ingested after the watermark. The filter is pushed down, so older row groups are skipped."""
        if self.latest is None:
            return log
        return log.filter(
            F.col("ingested_at") > F.timestamp_micros(F.lit(self.latest - inclusive))
        )


class IncrementalBatch(NamedTuple):
    """The `events` ingested after a watermark, with the updated watermark in `mark`.

    `complete` is false if the batch may be missing new events: rows appeared behind the previous watermark (e.g. after
    an archive restore or a clock jump), or the log has no ingestion times. The job must then scan the full log.
    `days`, if requested, lists the UTC dates of all events after the previous watermark, even those past the cutoff.
    """

    events: DataFrame
    mark: Mark
    complete: bool
    days: list[date] | None = None


def read_new_events(
    log: DataFrame,
    watermark: Mark,
    before: datetime | None = None,
    with_days: bool = False,
) -> IncrementalBatch:
    """Return the events ingested after `watermark`, with `before` as an optional exclusive cutoff.

    Older events are only counted, which needs just the Parquet footers. Old events may be purged from the log, but rows
    inserted behind the watermark are detected only if they outnumber the rows purged since the last run.
    """
    if "ingested_at" not in log.columns:
        return IncrementalBatch(log, Mark(), complete=False)
    new_df = watermark.beyond(log)
    ingested_at = F.col("ingested_at")
    in_batch = F.lit(True) if before is None else ingested_at < as_utc(before)
    max_ingested_at = F.unix_micros(F.max(F.when(in_batch, ingested_at)))
    grouped = new_df.groupBy([utc_day().alias("day")] if with_days else [])
    stats = grouped.agg(
        F.count("*").alias("rows"),
        F.count_if(in_batch).alias("due"),
        max_ingested_at.alias("last"),
    ).collect()
    old_row_count = (
        0 if watermark.latest is None else log.count() - sum(row.rows for row in stats)
    )
    latest_micros = max(
        (row.last for row in stats if row.last is not None), default=watermark.latest
    )
    new_watermark = Mark(latest_micros, old_row_count + sum(row.due for row in stats))
    days = [row.day for row in stats] if with_days else None
    return IncrementalBatch(
        new_df.filter(in_batch), new_watermark, old_row_count <= watermark.rows, days
    )

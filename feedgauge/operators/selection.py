"""Filter events by time, user and dashboard filter, using predicates that can be pushed down to the scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import ALL_DAYS, DAY, DateRange, as_utc
from feedgauge.sources.logs import EVENT_DATE
from feedgauge.sources.schemas import FEED, MESSENGER

_ONE_MICROSECOND = timedelta(microseconds=1)


def in_time_range(
    log: DataFrame, start: datetime | None, end: datetime | None
) -> Column:
    """Build a predicate for events in `log` from `start` (inclusive) to `end` (exclusive).

    The bounds are compared directly with the ``time`` column, so row groups outside the range are skipped.
    Partitions are also pruned if the log is partitioned by date.
    """
    has_event_date = EVENT_DATE in log.columns
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("time") >= as_utc(start)
        if has_event_date:
            condition &= F.col(EVENT_DATE) >= as_utc(start).date()
    if end is not None:
        condition &= F.col("time") < as_utc(end)
        if has_event_date:
            condition &= F.col(EVENT_DATE) <= (as_utc(end) - _ONE_MICROSECOND).date()
    return condition


def in_date_range(log: DataFrame, date_range: DateRange) -> Column:
    """Build a predicate for events in `log` within a UTC date range."""
    start = None if date_range.first is None else as_utc(date_range.first)
    end = None if date_range.last in (None, date.max) else as_utc(date_range.last + DAY)
    return in_time_range(log, start, end)


def filter_by_date_range(log: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the events within a UTC date range."""
    return log.filter(in_date_range(log, date_range))


def filter_between_exclusive(
    log: DataFrame, after: datetime, before: datetime
) -> DataFrame:
    """Return the events strictly between two timestamps."""
    return log.filter(in_time_range(log, as_utc(after) + _ONE_MICROSECOND, before))


def filter_by_ingestion_time(
    log: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return the events ingested from `since` (inclusive) to `before` (exclusive)."""
    if since is not None:
        log = log.filter(F.col("ingested_at") >= as_utc(since))
    if before is not None:
        log = log.filter(F.col("ingested_at") < as_utc(before))
    return log


def filter_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events ingested at or before `as_of`."""
    return filter_by_ingestion_time(log, before=as_utc(as_of) + _ONE_MICROSECOND)


def filter_known_users(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return df.filter(F.col("user_id").isNotNull())


def both_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the two logs and add a ``service`` column. Columns specific to the other service are null."""
    if EVENT_DATE not in feed.columns or EVENT_DATE not in messages.columns:
        feed = feed.drop(EVENT_DATE)
        messages = messages.drop(EVENT_DATE)
    return feed.withColumn("service", F.lit(FEED)).unionByName(
        messages.withColumn("service", F.lit(MESSENGER)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class EventFilter:
    """Dashboard filter settings. An unset field matches all events."""

    countries: Sequence[str] = ()
    gender: int | None = None
    os: str | None = None
    post_id: int | None = None
    days: DateRange = ALL_DAYS

    def columns(self) -> list[str]:
        """Return the columns needed to evaluate the filter."""
        values = {
            "country": self.countries or None,
            "gender": self.gender,
            "os": self.os,
            "post_id": self.post_id,
        }
        return ["time", *(name for name, value in values.items() if value is not None)]

    def apply(self, log: DataFrame) -> DataFrame:
        """Return the events that satisfy every condition. Strings must match exactly."""
        if self.countries:
            log = log.filter(F.col("country").isin(*self.countries))
        for column, value in {
            "gender": self.gender,
            "os": self.os,
            "post_id": self.post_id,
        }.items():
            if value is not None:
                log = log.filter(F.col(column) == value)
        return filter_by_date_range(log, self.days)


NO_FILTER = EventFilter()

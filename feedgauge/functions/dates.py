"""Helpers for UTC dates, time intervals and calendar periods.

All calculations use epoch arithmetic, so results are independent of the session time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)

CALENDAR_GRAINS = ("day", "week", "month", "total")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def before(cls, day: date, num_days: int = 1) -> "DateRange":
        """Return the range of `num_days` days immediately before `day`."""
        return cls(day - num_days * DAY, day - DAY)

    def dates(self) -> list[date]:
        """Return every date in the range in ascending order."""
        if self.first is None or self.last is None:
            raise ValueError(f"Both ends of the date range are needed, got {self}.")
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]


ALL_DAYS = DateRange()


def group_consecutive_days(
    days: Collection[date], max_days: int | None = None
) -> list[DateRange]:
    """Group `days` into contiguous date ranges, optionally capped at `max_days` days each."""
    ranges: list[DateRange] = []
    for day in sorted(days):
        if (
            ranges
            and day - ranges[-1].last == DAY
            and (day - ranges[-1].first).days != max_days
        ):
            ranges[-1] = DateRange(ranges[-1].first, day)
        else:
            ranges.append(DateRange(day, day))
    return ranges


def as_utc(value: date | datetime) -> datetime:
    """Convert `value` to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def epoch_microseconds(timestamp: datetime) -> int:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    return (as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)


def floor_time(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a datetime down to an `interval` boundary."""
    return _EPOCH + (as_utc(timestamp) - _EPOCH) // interval * interval


def to_seconds(interval: timedelta) -> int:
    """The length of an interval in whole seconds."""
    if interval <= timedelta(0) or interval.microseconds:
        raise ValueError(
            f"An interval must be a positive number of whole seconds, got {interval}."
        )
    return int(interval.total_seconds())


def interval_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / to_seconds(interval))


def interval_start_from_number(number: Column, interval: timedelta) -> Column:
    """Convert an `interval_number` to the interval's start timestamp."""
    return F.timestamp_seconds(number.cast("long") * to_seconds(interval))


def interval_start(
    timestamp: Column | str = "time", interval: timedelta = QUARTER_HOUR
) -> Column:
    """Round a timestamp column down to an `interval` boundary."""
    return interval_start_from_number(interval_number(timestamp, interval), interval)


def utc_day(timestamp: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_number(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return interval_start_from_number(F.unix_date(day), DAY)


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as ``HH:mm`` in UTC."""
    minutes = F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(to_seconds(DAY))) / 60)
    return F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)


def format_datetime_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    return F.concat_ws(
        " ", utc_day(timestamp).cast("string"), format_time_of_day(timestamp)
    )


def period_start(day: Column, grain: str) -> Column:
    """Truncate `day` to the given grain. Weeks start on Monday, and the ``total`` grain returns null."""
    match grain:
        case "day":
            return day
        case "week" | "month":
            return F.trunc(day, grain)
        case "total":
            return F.lit(None).cast("date")
    raise ValueError(f"Unknown grain {grain!r}; choose from {CALENDAR_GRAINS}.")

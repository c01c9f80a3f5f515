"""UTC time arithmetic based on epoch seconds, so results do not depend on the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_timestamp,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
POLL_SECONDS = 10 * MINUTE
WINDOW_SECONDS = 30 * MINUTE

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"

TimestampLike = datetime | str


def now() -> datetime:
    return datetime.now(UTC)


def as_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO-8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(moment: TimestampLike) -> Column:
    """Return ``moment`` as a literal timestamp column."""
    return lit(as_utc(moment).isoformat()).cast("timestamp")


@dataclass(frozen=True)
class Interval:
    """The half-open range ``[start, end)`` in epoch seconds. Adjacent intervals do not overlap."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"interval ends before it starts: {self}")

    @classmethod
    def between(cls, start: TimestampLike, end: TimestampLike) -> "Interval":
        return cls(int(as_utc(start).timestamp()), int(as_utc(end).timestamp()))

    @property
    def is_whole_windows(self) -> bool:
        return self.start % WINDOW_SECONDS == 0 and self.end % WINDOW_SECONDS == 0

    def bounds(self) -> tuple[Column, Column]:
        return timestamp_seconds(lit(self.start)), timestamp_seconds(lit(self.end))

    def contains(self, time: Column) -> Column:
        start, end = self.bounds()
        return (time >= start) & (time < end)


def period_number(time: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the number of complete periods between the epoch and ``time``. Consecutive periods differ by one."""
    return floor(unix_seconds(time) / seconds)


def period_time(period_index: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Convert a period number to the period's start timestamp."""
    return timestamp_seconds(period_index * seconds)


def period_start(time: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Truncate ``time`` to the start of its period, by default its UTC half-hour window."""
    return period_time(period_number(time, seconds), seconds)


def add_seconds(time: Column, seconds: int) -> Column:
    """Add elapsed seconds to ``time``. The result is not affected by daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating each timestamp to whole epoch seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def month_key(time: Column | str) -> Column:
    """Return the UTC month as a yyyyMM integer, such as 202607."""
    date = utc_date(time)
    return year(date) * 100 + month(date)


def solar_hour(time: Column | str, longitude: Column) -> Column:
    """Return the local solar hour (0 to 23), adding one hour to UTC for every 15 degrees east."""
    return pmod(
        period_number(time, HOUR) + floor((longitude + 7.5) / 15), lit(24)
    ).cast("int")


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 string such as ``2026-07-01T08:05:09+00:00`` into a timestamp."""
    return to_timestamp(text, ISO_FORMAT)

"""Date and time helpers that are independent of the Spark session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
DAY = timedelta(days=1)

CHART_BUCKET_WIDTHS = (
    *(timedelta(minutes=minutes) for minutes in (1, 5, 10, 30)),
    *(timedelta(hours=hours) for hours in (1, 3, 6, 12)),
    *(timedelta(days=days) for days in (1, 7)),
)
MAX_CHART_BUCKETS = 200


@dataclass(frozen=True)
class Period:
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("The ends of a period need a time zone.")
        if self.end < self.start:
            raise ValueError("A period cannot end before it starts.")

    @classmethod
    def trailing(cls, end: datetime, days: int = 90) -> "Period":
        """Create a period covering the given number of days up to ``end``."""
        return cls(end - timedelta(days=days), end)

    def contains(self, instant: Column) -> Column:
        """Build a range filter that supports predicate pushdown. Null timestamps never match."""
        return instant.between(F.lit(self.start), F.lit(self.end))

    def buckets(self, width: timedelta) -> range:
        """Return the indices of buckets overlapping the period (see :func:`get_bucket_index`)."""
        return range((self.start - EPOCH) // width, (self.end - EPOCH) // width + 1)

    def chart_width(self) -> timedelta:
        """Return the smallest standard width that fits ``MAX_CHART_BUCKETS``, else the largest."""
        valid_widths = (
            w for w in CHART_BUCKET_WIDTHS if len(self.buckets(w)) <= MAX_CHART_BUCKETS
        )
        return next(valid_widths, CHART_BUCKET_WIDTHS[-1])


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to floating point."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_millis = (datetime.min.replace(tzinfo=UTC) - EPOCH) // MILLISECOND
    max_millis = (datetime.max.replace(tzinfo=UTC) - EPOCH) // MILLISECOND
    return F.timestamp_millis(F.when(millis.between(min_millis, max_millis), millis))


def get_bucket_index(instant: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), width // MICROSECOND)


def get_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(bucket_index * (width // MICROSECOND))


def utc_day(instant: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(get_bucket_index(instant, DAY).cast("int"))


def utc_week(instant: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_day(instant), "week")


def utc_minute_label(instant: Column) -> Column:
    """Format the timestamp in UTC to the minute, e.g. ``2024-02-01 12:00``."""
    hour = F.pmod(get_bucket_index(instant, timedelta(hours=1)), F.lit(24))
    minute = F.pmod(get_bucket_index(instant, timedelta(minutes=1)), F.lit(60))
    return F.format_string(
        "%s %02d:%02d", utc_day(instant).cast("string"), hour, minute
    )

"""Arithmetic on timestamp_ntz values that is independent of the session time zone."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TimestampLike = datetime | str


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def clock_ticks(interval: timedelta) -> Iterator[datetime]:
    """Yield the current time indefinitely, sleeping until ``interval`` has elapsed since the previous tick."""
    while True:
        yield (now := utc_now())
        sleep(max(0.0, (now + interval - utc_now()).total_seconds()))


def parse_time(moment: TimestampLike) -> datetime:
    """Parse a 'YYYY-MM-DD HH:MM:SS' string or pass through a naive datetime; otherwise raise ValueError."""
    if isinstance(moment, str):
        return datetime.strptime(moment, TIME_FORMAT)
    if not isinstance(moment, datetime) or moment.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {moment!r}")
    return moment


def time_literal(moment: TimestampLike) -> Column:
    """Return ``moment`` as a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ '{parse_time(moment).isoformat(' ')}'")


def in_lookback_window(
    time_col: str, end: TimestampLike, lookback: timedelta
) -> Column:
    """Check whether a timestamp is in the half-open window [end - lookback, end); supports predicate pushdown."""
    end = parse_time(end)
    return (F.col(time_col) >= time_literal(end - lookback)) & (
        F.col(time_col) < time_literal(end)
    )


def interval_micros(interval: Column) -> Column:
    """Convert a timestamp difference to an exact number of microseconds."""
    return (interval.cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def interval_hours(interval: Column) -> Column:
    """Convert a timestamp difference to fractional hours."""
    return interval.cast("decimal(18, 6)").cast("double") / 3600


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return a timestamp's bucket index, which is non-decreasing in time; ``width`` must be whole seconds."""
    seconds = (timestamp - time_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / int(width.total_seconds()))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket, such as the start of the hour."""
    return time_literal(datetime.min) + F.lit(width) * time_bucket_index(
        timestamp, width
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS'. Unlike date_format, this ignores daylight saving."""
    return F.substring_index(timestamp.cast("string"), ".", 1)

"""TIMESTAMP_NTZ arithmetic that does not depend on the session time zone.

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_millis`` first convert a TIMESTAMP_NTZ value
using the session time zone. Subtraction does not, so everything here is built on it.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from quayline.functions.columns import floor_divide, truncating_divide

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A time of day is represented as an interval from midnight, which any session can store in Parquet.
TIME_OF_DAY = "interval hour to second"


def timestamp_literal(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is treated as midnight on that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Build an interval literal from a non-negative duration."""
    return F.expr(f"INTERVAL '{duration // SECOND}.{duration.microseconds:06}' SECOND")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return truncating_divide(end - start, interval(unit))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``. Period 0 starts at the epoch."""
    return floor_divide(
        elapsed(timestamp_literal(EPOCH), timestamp, MICROSECOND),
        duration // MICROSECOND,
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_literal(EPOCH) + interval(duration) * period_index


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return period_start(F.unix_micros(instant), MICROSECOND)


def as_instant(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a timezone-aware timestamp."""
    return F.timestamp_micros(elapsed(timestamp_literal(EPOCH), timestamp, MICROSECOND))


def to_timestamp_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a date or a timestamp, with or without a time zone, to a TIMESTAMP_NTZ in UTC."""
    return (
        to_utc_ntz(value)
        if isinstance(data_type, TimestampType)
        else value.cast("timestamp_ntz")
    )


def time_of_day(timestamp: Column) -> Column:
    """Return the interval since midnight for a TIMESTAMP_NTZ value."""
    return (timestamp - timestamp.cast("date").cast("timestamp_ntz")).cast(TIME_OF_DAY)

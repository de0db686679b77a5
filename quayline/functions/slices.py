"""Time slices of a fixed number of minutes that restart at midnight.

Spark's ``window`` is aligned to the Unix epoch, so a width that does not evenly divide the day
would drift across midnight. Here the last slice of each day is truncated instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.errors import ConfigError
from quayline.functions.columns import floor_divide, truncating_divide

MINUTES_PER_DAY = 1440


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def slice_id(timestamp: Column, minutes: int) -> Column:
    """Return the id of the slice containing ``timestamp``: its start in minutes since the epoch."""
    if minutes < 1:
        raise ConfigError(f"a slice must be at least 1 minute wide, not {minutes}")
    midnight = F.unix_date(timestamp.cast("date")).cast("bigint") * MINUTES_PER_DAY
    return (
        midnight + truncating_divide(minute_of_day(timestamp), F.lit(minutes)) * minutes
    )


def slice_label(start_minute: Column, end_minute: Column) -> Column:
    """Format two minutes of the day as ``HHMM-HHMM``. The end of the day is ``2400``."""

    def format_hhmm(minute: Column) -> Column:
        return F.lpad(
            (truncating_divide(minute, F.lit(60)) * 100 + minute % 60).cast("string"),
            4,
            "0",
        )

    return F.concat(format_hhmm(start_minute), F.lit("-"), format_hhmm(end_minute))


def slice_columns(id_column: Column, minutes: int) -> dict[str, Column]:
    """Derive the ``slice_date`` and ``slice_label`` columns from a slice id."""
    start_minute = F.pmod(id_column, F.lit(MINUTES_PER_DAY))
    return {
        "slice_date": F.date_from_unix_date(
            floor_divide(id_column, MINUTES_PER_DAY).cast("int")
        ),
        "slice_label": slice_label(
            start_minute, F.least(start_minute + minutes, F.lit(MINUTES_PER_DAY))
        ),
    }

"""Watermarks and extraction ranges for incremental loads.

A watermark here is a batch cursor: the key or timestamp up to which the target is loaded.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.errors import ConfigError
from quayline.frames import LookupTable
from quayline.functions.columns import named, zero_if_null, truncating_divide
from quayline.functions.times import DAY, MICROSECOND, interval, timestamp_literal

Position = int | datetime
Distance = int | timedelta

ITERATION = "iteration"

# How far past the current time a run reads, for source servers whose local time is ahead of UTC.
CLOCK_ALLOWANCE = DAY

_MAX_KEY = 2**63 - 1


def literal(value: Position | Distance) -> Column:
    """Convert an integer, naive datetime or timedelta to a Spark literal."""
    if isinstance(value, datetime):
        return timestamp_literal(value)
    return (
        interval(value) if isinstance(value, timedelta) else F.lit(value).cast("bigint")
    )


def high_watermark(
    target_df: DataFrame, column: str, default: Position | None
) -> Position | None:
    """Return the column's maximum, or ``default`` if it is null. A maximum of 0 is preserved."""
    max_value = target_df.agg(F.max(named(column))).first()[0]
    return default if max_value is None else max_value


def _check_chunking(size: int, offset: int) -> None:
    if size <= 0:
        raise ConfigError(f"the chunk size must be positive, not {size}")
    if offset < 0:
        raise ConfigError(f"the watermark offset must not be negative, but is {offset}")


@dataclass(frozen=True)
class Increment:
    """The key or time range ``(start, end]``, split into zero-indexed chunks of ``size``.

    Excluding ``start`` prevents a run that resumes at the target's high watermark from extracting
    that row again. With ``include_start`` the range and its chunks are ``[start, end)``.
    ``origin`` is where chunk 0 begins if this is a subrange of a longer increment.
    """

    start: Position
    end: Position
    size: Distance
    include_start: bool = False
    origin: Position | None = None

    def __post_init__(self) -> None:
        if self.size < self._tick:
            raise ConfigError(f"the chunk size must be positive, not {self.size}")

    @classmethod
    def after(
        cls, start: Position, size: int, offset: int, clock: datetime
    ) -> "Increment":
        """Create an increment that extends ``offset`` keys or days past a watermark.

        Key chunks are always full-sized, so the last may exceed that upper bound. Time chunks
        are truncated at it, and an upper bound in the future becomes ``clock`` plus one day.
        """
        _check_chunking(size, offset)
        if isinstance(start, datetime):
            is_future = offset * DAY > clock - start
            end = clock + CLOCK_ALLOWANCE if is_future else start + offset * DAY
            return cls(start, end, size * DAY)
        chunk_count = -(-offset // size)
        return cls(start, min(start + chunk_count * size, _MAX_KEY), size)

    def pieces(self, length: Distance) -> Iterator["Increment"]:
        """Yield consecutive subranges of at most ``length``, preserving the chunk indices."""
        if length < self._tick:
            raise ConfigError(f"a piece must have a positive length, not {length}")
        lower = self.start
        while lower < self.end:
            upper = lower + min(length, self.end - lower)
            yield replace(self, start=lower, end=upper, origin=self._origin)
            lower = upper

    def chunks(self) -> Iterator[tuple[int, "Increment"]]:
        """Yield each chunk's index and range, clipped to this increment."""
        lower = self.start
        while lower < self.end:
            chunk_index, offset_in_chunk = divmod(lower - self._origin, self.size)
            upper = lower + min(self.size - offset_in_chunk, self.end - lower)
            yield chunk_index, replace(
                self, start=lower, end=upper, origin=self._origin
            )
            lower = upper

    def take(self, source: DataFrame, column: str) -> DataFrame:
        """Filter the source to this increment and add the chunk index as ``iteration``.

        Uses one scan with one pushed-down range filter, regardless of the number of chunks.
        """
        value = named(column)
        start = literal(self.start)
        end = literal(self.end)
        distance = value - literal(self._origin)
        if self.include_start:
            in_range = (value >= start) & (value < end)
        else:
            in_range = (value > start) & (value <= end)
            distance = distance - literal(self._tick)
        chunk_index = truncating_divide(distance, literal(self.size)).cast("int")
        return source.filter(in_range).select("*", chunk_index.alias(ITERATION))

    @property
    def _origin(self) -> Position:
        return self.start if self.origin is None else self.origin

    @property
    def _tick(self) -> Distance:
        return MICROSECOND if isinstance(self.start, datetime) else 1


class SourceIncrements:
    """Per-source time increments for sources that share one table, such as tenants.

    Follows the rules of ``Increment.after``, but keeps the bounds in a DataFrame and extracts
    all sources in a single scan.
    """

    def __init__(
        self,
        watermarks_df: DataFrame,
        source: str,
        size: int,
        offset: int,
        clock: datetime,
    ) -> None:
        """``watermarks_df`` has one row per source: the column named by ``source``, and ``start``."""
        _check_chunking(size, offset)
        self._source = source
        self._size = interval(size * DAY)
        requested_end = F.col("start") + interval(offset * DAY)
        end = F.when(
            requested_end > timestamp_literal(clock),
            timestamp_literal(clock + CLOCK_ALLOWANCE),
        ).otherwise(requested_end)
        self._bounds = LookupTable(
            watermarks_df.select(source, "start", end).toDF(source, "_start", "_end")
        )

    @property
    def sources(self) -> DataFrame:
        return self._bounds.rows.select(self._source)

    def take(self, df: DataFrame, column: str) -> DataFrame:
        """Filter each source to its own increment and add the chunk index as ``iteration``."""
        value = named(column)
        min_start = self._bounds.rows.agg(F.min("_start")).first()[0]
        recent_df = df.filter(value > timestamp_literal(min_start or datetime.max))
        return (
            self._bounds.join(recent_df, self._source)
            .filter((value > F.col("_start")) & (value <= F.col("_end")))
            .select(*map(named, df.columns), self._chunk_of(value).alias(ITERATION))
        )

    def chunks(self) -> DataFrame:
        """Return one row per source and chunk, with the chunk's bounds."""
        chunk_indices = F.explode(F.sequence(F.lit(0), self._chunk_of(F.col("_end"))))
        lower = F.col("_start") + self._size * F.col(ITERATION)
        return (
            self._bounds.rows.filter(F.col("_start") < F.col("_end"))
            .withColumn(ITERATION, chunk_indices)
            .select(
                self._source,
                ITERATION,
                lower.alias("lower_watermark"),
                F.least(lower + self._size, "_end").alias("upper_watermark"),
            )
        )

    def _chunk_of(self, timestamp: Column) -> Column:
        return truncating_divide(
            timestamp - F.col("_start") - interval(MICROSECOND), self._size
        ).cast("int")


def get_source_watermarks(
    df: DataFrame, target_df: DataFrame, source: str, column: str, default: Position
) -> DataFrame:
    """Return the watermark, as ``start``, of every source present in ``df``."""
    watermarks_df = target_df.groupBy(source).agg(F.max(column).alias("start"))
    return (
        df.select(source)
        .distinct()
        .join(watermarks_df, source, "left")
        .withColumn("start", F.coalesce("start", literal(default)))
    )


def compute_backlog(
    df: DataFrame,
    target_df: DataFrame,
    source: str,
    key: str,
    time_column: str,
    defaults: Mapping[str, Position],
) -> DataFrame:
    """Return each source's key and time watermarks, and the pending row count for each."""
    watermarks = LookupTable(
        target_df.groupBy(F.struct(source).alias("_source")).agg(
            F.max(key).alias("key_watermark"),
            F.max(time_column).alias("time_watermark"),
        )
    )
    key_watermark = F.coalesce("key_watermark", literal(defaults[key]))
    time_watermark = F.coalesce("time_watermark", literal(defaults[time_column]))
    # Wrap the join key in a struct to make the join null-safe.
    pending_df = (
        watermarks.join(df.withColumn("_source", F.struct(source)), "_source", "left")
        .groupBy("_source")
        .agg(
            F.count_if(F.col(key) > key_watermark).alias("pending_by_key"),
            F.count_if(F.col(time_column) > time_watermark).alias("pending_by_time"),
            F.count_if(F.col(time_column).isNull()).alias("undated_rows"),
        )
    )
    return watermarks.rows.join(pending_df, "_source", "full").select(
        F.col("_source")[source].alias(source),
        key_watermark.alias("key_watermark"),
        time_watermark.alias("time_watermark"),
        *(zero_if_null(name).alias(name) for name in pending_df.columns[1:]),
    )

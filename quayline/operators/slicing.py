"""Filter documents by their date fields and partition them into time slices and batches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.errors import ConfigError
from quayline.frames import literal_rows, shuffle_partitions
from quayline.functions.columns import all_of, any_of, truncating_divide
from quayline.functions.slices import (
    MINUTES_PER_DAY,
    minute_of_day,
    slice_columns,
    slice_id,
    slice_label,
)
from quayline.functions.times import DAY, timestamp_literal
from quayline.operators.timelines import Timeline

SLICE_COLUMNS = ["slice_date", "slice_label"]

# Default maximum number of documents per landed file.
BATCH_SIZE = 100_000


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ConfigError(
                f"the end date {self.end} is not after the start date {self.start}"
            )

    @classmethod
    def resolve(
        cls,
        today: date,
        start: date | None = None,
        end: date | None = None,
        trailing_days: int | None = None,
    ) -> "DateRange":
        """Build a range from ``trailing_days`` (including today) if set, else from explicit dates.

        If ``end`` is omitted, the range runs through today.
        """
        tomorrow = today + DAY
        if trailing_days is not None:
            if trailing_days < 1:
                raise ConfigError(
                    f"a trailing window needs at least 1 day, not {trailing_days}"
                )
            return cls(tomorrow - trailing_days * DAY, tomorrow)
        if start is None:
            raise ConfigError("give a start date or a number of trailing days")
        return cls(start, end or tomorrow)

    def holds(self, timestamp: Column) -> Column:
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )


def check_batch_size(batch_size: int) -> None:
    """Raise ``ConfigError`` if the batch size is less than 1."""
    if batch_size < 1:
        raise ConfigError(f"the batch size must be at least 1, not {batch_size}")


def batch_size_for(document_count: int, batches: int) -> int:
    """Return the batch size that yields about ``batches`` batches, capped at ``BATCH_SIZE``."""
    return min(max(-(-document_count // batches), 1), BATCH_SIZE)


def is_selected(
    times: Sequence[Column], date_range: DateRange, filters: Iterable[Column | str] = ()
) -> Column:
    """Build a predicate that is true if any timestamp is in the range and all filters match.

    Filters are columns or Spark SQL strings. The range checks are plain comparisons joined by
    OR, so they can be pushed down to Parquet and database connectors.
    """
    if not times:
        raise ConfigError("name at least one date field")
    conditions = (F.expr(cond) if isinstance(cond, str) else cond for cond in filters)
    return any_of(map(date_range.holds, times)) & all_of(conditions)


def explode_into_slices(
    df: DataFrame,
    times: Sequence[Column],
    minutes: int,
    date_range: DateRange | None = None,
    keep: Column | bool = False,
) -> DataFrame:
    """Explode each document into one row per distinct slice of its timestamps. Supports streaming.

    Adds ``slice_date`` and ``slice_label``. Timestamps that are null or outside ``date_range``
    are ignored. Rows with no timestamp are retained once, with a null slice, if ``keep`` is true.
    """
    if date_range:
        times = [F.when(date_range.holds(ts), ts) for ts in times]
    slice_ids = F.array_distinct(F.array(*(slice_id(ts, minutes) for ts in times)))
    return (
        df.withColumn("_slice", F.explode(slice_ids))
        .filter(F.col("_slice").isNotNull() | keep)
        .withColumns(slice_columns(F.col("_slice"), minutes))
        .drop("_slice")
    )


def assign_batch_numbers(
    sliced_df: DataFrame, identity: str, batch_size: int
) -> DataFrame:
    """Add a zero-based ``batch_number`` such that only a slice's last batch can be partial.

    A skewed slice may hold a third of the collection, so it is not numbered in one task. Rows
    are bucketed by a hash of ``identity``, and row numbers are offset by earlier buckets' counts.
    """
    check_batch_size(batch_size)
    num_buckets = shuffle_partitions(sliced_df.sparkSession) * 4
    timeline = Timeline(
        SLICE_COLUMNS, [identity], F.pmod(F.xxhash64(identity), F.lit(num_buckets))
    )
    batch_number = truncating_divide(F.col("_position") - 1, F.lit(batch_size)).cast(
        "int"
    )
    return (
        timeline.scan(sliced_df, totals={"_position": F.lit(1)})
        .withColumn("batch_number", batch_number)
        .drop("_position")
    )


def plan_balanced_slices(
    df: DataFrame, timestamp: Column, batch_size: int
) -> DataFrame:
    """Plan slices by bisecting each day until every slice fits in a batch or is one minute wide.

    Documents are counted per minute once. Every day has the same candidate slices, so all
    levels are aggregated from those counts together, without a pass per level.
    """
    check_batch_size(batch_size)
    candidates_df = literal_rows(
        df.sparkSession,
        _generate_candidate_slices(0, MINUTES_PER_DAY),
        "lower int, upper int, parent string",
    ).withColumn("minute", F.explode(F.sequence("lower", F.col("upper") - 1)))
    is_oversized = F.col("document_count") > batch_size
    parent_count = F.sum("document_count").over(
        Window.partitionBy("slice_date", "parent")
    )
    return (
        df.filter(timestamp.isNotNull())
        .groupBy(
            timestamp.cast("date").alias("slice_date"),
            minute_of_day(timestamp).alias("minute"),
        )
        .count()
        .join(F.broadcast(candidates_df), "minute")
        .groupBy("slice_date", "lower", "upper", "parent")
        .agg(F.sum("count").alias("document_count"))
        .withColumn(
            "is_reached", F.col("parent").isNull() | (parent_count > batch_size)
        )
        .filter(
            F.col("is_reached")
            & (~is_oversized | (F.col("upper") - F.col("lower") == 1))
        )
        .select(
            "slice_date",
            slice_label(F.col("lower"), F.col("upper")).alias("slice_label"),
            "document_count",
            is_oversized.alias("oversized"),
        )
    )


def _generate_candidate_slices(
    lower: int, upper: int, parent: str | None = None
) -> Iterator[tuple]:
    """Yield every slice from recursive bisection with its parent's label (2,879 for a day)."""
    yield lower, upper, parent
    if upper - lower > 1:
        mid = (lower + upper) // 2
        yield from _generate_candidate_slices(lower, mid, f"{lower}-{upper}")
        yield from _generate_candidate_slices(mid, upper, f"{lower}-{upper}")

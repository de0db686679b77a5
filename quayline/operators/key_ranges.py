"""Find gaps in an integer key space, and key ranges that need to be re-extracted."""

from collections.abc import Sequence
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import floor_divide
from quayline.operators.comparison import join_source_and_target, row_differs
from quayline.operators.timelines import Timeline
from quayline.operators.versions import get_current_rows

# Ranges start 2**32 keys wide, and each split produces 2**4 subranges.
_MAX_RANGE_BITS = 32
_SPLIT_BITS = 4

# All narrower ranges are computed within a single task per block of this width.
_LOCAL_BITS = 20


def find_key_gaps(df: DataFrame, key: str, factor: int, reach: int) -> DataFrame:
    """Find gaps between consecutive unique keys that exceed ``factor`` times the average gap.

    ``stalls_run`` flags gaps wider than ``reach``: a run that resumes before one extracts no
    rows, so its watermark never advances. ``rows_beyond`` counts the rows it would never load.

    To avoid sorting the keys, they are grouped into buckets no wider than the smallest reportable
    gap. Such a gap can then only lie between one bucket's maximum key and the next one's minimum.
    """
    min_key, max_key, key_count = df.agg(F.min(key), F.max(key), F.count(key)).first()
    gap_threshold = (
        factor * (max_key - min_key) // (key_count - 1) if key_count > 1 else 0
    )
    buckets_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(
            floor_divide(F.col(key), min(gap_threshold + 1, 2**62)).alias("bucket")
        )
        .agg(
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
            F.count("*").alias("keys"),
        )
    )
    timeline = Timeline(
        [], ["bucket"], floor_divide(F.col("bucket"), isqrt(key_count) + 1)
    )
    gap = F.col("following.least").cast("decimal(19,0)") - F.col("greatest").cast(
        "decimal(19,0)"
    )
    return (
        timeline.scan(
            buckets_df, following=["least"], totals={"keys_so_far": F.col("keys")}
        )
        .filter(gap > F.lit(Decimal(gap_threshold)))
        .select(
            F.col("greatest").alias("last_key"),
            F.col("following.least").alias("next_key"),
            gap.alias("gap"),
            (gap > reach).alias("stalls_run"),
            (key_count - F.col("keys_so_far")).alias("rows_beyond"),
        )
    )


def mismatch_ranges(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_keys: int,
) -> DataFrame:
    """Return small key ranges that cover every key on which source and target differ.

    A range with a mismatch is split into 16 while it has more than ``max_keys`` keys and some
    of them match. No iteration is needed: if a range meets the split condition, so does its
    parent, so a range is final if and only if its parent is split and it is not.
    """
    joined_df = join_source_and_target(
        source_df, get_current_rows(target_df, key, columns), key, columns
    )
    keys_df = joined_df.select(
        F.col(key).alias("range_start"),
        F.lit(1).alias("key_count"),
        row_differs().cast("int").alias("differing_keys"),
    )
    partitioned_df = _partition_by_block(keys_df, _LOCAL_BITS)
    # Use the same columns as the narrow ranges so both branches reuse one join and shuffle.
    block_totals_df = partitioned_df.groupBy("block").agg(
        F.min("range_start").alias("range_start"), *_count_aggregates()
    )
    narrow_ranges_df = _select_final_ranges(
        partitioned_df, range(0, _LOCAL_BITS, _SPLIT_BITS), max_keys
    )
    wide_bits = range(_LOCAL_BITS, _MAX_RANGE_BITS + 1, _SPLIT_BITS)
    wide_ranges_df = _select_final_ranges(
        _partition_by_block(block_totals_df, _MAX_RANGE_BITS), wide_bits, max_keys
    )
    return narrow_ranges_df.unionByName(wide_ranges_df)


def _start_of_range(width: Column) -> Column:
    return F.col("range_start").bitwiseAND(-width)


def _partition_by_block(ranges_df: DataFrame, bits: int) -> DataFrame:
    """Repartition by blocks of width ``2**bits``. Keys are unique, so this bounds rows per block."""
    return ranges_df.withColumn("block", _start_of_range(F.lit(2**bits))).repartition(
        "block"
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("key_count", "differing_keys")]


def _select_final_ranges(
    partitioned_df: DataFrame, bit_widths: Sequence[int], max_keys: int
) -> DataFrame:
    """Return the final ranges of the given widths. All steps are block-local, so none shuffles."""

    def should_split(key_count: Column, mismatch_count: Column) -> Column:
        return (key_count > max_keys) & (mismatch_count < key_count)

    width = F.col("range_width")
    key_count = F.col("key_count")
    mismatch_count = F.col("differing_keys")
    candidate_widths = [
        2**n
        for n in bit_widths
        if n == _MAX_RANGE_BITS or 2 ** (n + _SPLIT_BITS) > max_keys
    ]
    exploded_df = partitioned_df.withColumn(
        "range_width", F.explode(F.lit(candidate_widths).cast("array<bigint>"))
    )
    parent_window = Window.partitionBy(
        "block", "range_width", _start_of_range(width * 2**_SPLIT_BITS)
    )
    is_parent_split = should_split(
        F.sum(key_count).over(parent_window), F.sum(mismatch_count).over(parent_window)
    )
    return (
        exploded_df.groupBy(
            "block", "range_width", _start_of_range(width).alias("range_start")
        )
        .agg(*_count_aggregates())
        .withColumn("is_reached", (width == 2**_MAX_RANGE_BITS) | is_parent_split)
        .filter(
            F.col("is_reached")
            & (mismatch_count > 0)
            & ~should_split(key_count, mismatch_count)
        )
        .select("range_start", "range_width", "key_count", "differing_keys")
    )

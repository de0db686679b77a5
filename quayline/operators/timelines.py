"""Window functions that handle skewed keys.

A window sends all rows of a key to one task. Here a large timeline is split into blocks that are
scanned in parallel, and only one summary row per block is sorted across the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import MaterializedFrame, add_row_index
from quayline.functions.columns import zero_if_null, truncating_divide
from quayline.operators.sketches import estimate_frequent_values

# A skewed key must reach both this fraction of all rows and this row count, so few keys qualify.
HEAVY_SHARE = 0.001
HEAVY_ROWS = 1000
# Rows per block, increased if there would otherwise be more than MAX_BLOCKS blocks.
BLOCK_ROWS = 10_000
MAX_BLOCKS = 10_000

_BLOCK = "_block"
_POSITION = "_place_in_order"
_TIE = "_tie"


@dataclass(frozen=True)
class Timeline:
    """A window specification partitioned by non-null ``keys`` and sorted by ``order``.

    ``block`` must be non-null and non-decreasing in sort order. Without it, each key is a single
    window partition. Blocks only affect how the work is distributed, never the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    def scan(
        self,
        df: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add lag values, lead values and running totals to each row.

        The ``previous`` and ``following`` structs hold the given columns of the adjacent rows,
        and are null at key boundaries. Each running total includes the current row.
        """
        totals = {name: zero_if_null(value) for name, value in (totals or {}).items()}
        partition_cols = list(self.keys)
        if self.block is not None:
            df = df.withColumn(_BLOCK, self.block)
            partition_cols = [*partition_cols, _BLOCK]

        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols = {
            name: F.sum(value).over(running_window) for name, value in totals.items()
        }
        if previous:
            window_cols["previous"] = F.lag(F.struct(*previous)).over(window)
        if following:
            window_cols["following"] = F.lead(F.struct(*following)).over(window)
        windowed_df = df.withColumns(window_cols)
        if self.block is None:
            return windowed_df

        carryover = F.col("_carried")
        merged_cols = {name: F.coalesce(name, carryover[name]) for name in window_cols}
        merged_cols |= {
            name: F.col(name) + zero_if_null(carryover[name]) for name in totals
        }
        return (
            windowed_df.join(
                self._carried(df, previous, following, totals), partition_cols
            )
            .withColumns(merged_cols)
            .drop(_BLOCK, "_carried")
        )

    def _carried(
        self,
        df: DataFrame,
        previous: Sequence[str],
        following: Sequence[str],
        totals: Mapping[str, Column],
    ) -> DataFrame:
        """Compute each block's running total offsets and the boundary rows of adjacent blocks."""
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        sort_key = F.struct(*self.order)
        carryover_cols = [
            F.sum(F.sum(value)).over(preceding_blocks).alias(name)
            for name, value in totals.items()
        ]
        if previous:
            last_row = F.max_by(F.struct(*previous), sort_key)
            carryover_cols.append(F.lag(last_row).over(block_window).alias("previous"))
        if following:
            first_row = F.min_by(F.struct(*following), sort_key)
            carryover_cols.append(
                F.lead(first_row).over(block_window).alias("following")
            )
        return df.groupBy(*self.keys, _BLOCK).agg(
            F.struct(*carryover_cols).alias("_carried")
        )


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Find the key values that are too frequent for one task, in a single pass."""
    skewed_df = estimate_frequent_values(df, [key], HEAVY_SHARE).filter(
        F.col("estimated_rows") >= HEAVY_ROWS
    )
    typed_keys_df = skewed_df.select(F.col("key_value").cast(df.schema[key].dataType))
    return [value for (value,) in typed_keys_df.take(int(2 / HEAVY_SHARE))]


def apply_over_timelines(
    step: Callable[[Timeline, DataFrame], DataFrame],
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    skewed_keys: Sequence,
) -> DataFrame:
    """Apply the per-key transformation ``step``, using a separate timeline for skewed keys.

    Non-skewed keys use plain windows and need a single shuffle. The ``skewed_keys`` are split
    into equal-sized blocks by row index, so even a burst of rows with the same timestamp is
    distributed evenly. ``step`` receives the same rows either way.
    """
    is_skewed = F.col(key).isin(skewed_keys)
    non_skewed_df = step(Timeline([key], order_cols), df.filter(~is_skewed))
    if not skewed_keys:
        return non_skewed_df
    skewed = MaterializedFrame(
        df.filter(is_skewed).withColumn(_TIE, F.monotonically_increasing_id())
    )
    indexed_df = add_row_index(skewed.rows, [key], [*order_cols, _TIE], _POSITION).drop(
        _TIE
    )
    block_size = max(BLOCK_ROWS, skewed.row_count // MAX_BLOCKS)
    block_timeline = Timeline(
        [key], [_POSITION], truncating_divide(F.col(_POSITION), F.lit(block_size))
    )
    return non_skewed_df.unionByName(step(block_timeline, indexed_df).drop(_POSITION))

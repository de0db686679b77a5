"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import create_empty_df
from quayline.functions.columns import named

# Every scan task sends a sketch to the merge task. Capping the number of scan tasks keeps
# that merge small regardless of the number of input files.
SCAN_TASKS = 8192

# The maximum count error is 3.5 / TRACKED_VALUES of the total row count.
TRACKED_VALUES = 4096

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# The rank error is below 0.05 percent.
KLL_SIZE = 8192
PERCENTILE_ACCURACY = 2000


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find non-null values that occur in roughly ``share`` of all rows or more, in a single pass.

    Returns ``key_column``, ``key_value`` as a string and ``estimated_rows``. Counts are never
    underestimated, so there are no false negatives.
    """

    def top_k_candidates(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", named(name), F.lit(int(2 / share)), F.lit(TRACKED_VALUES)
        )
        return F.transform(
            top_k,
            lambda entry: F.struct(
                F.lit(name).alias("key_column"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("estimated_rows"),
            ),
        )

    return (
        df.coalesce(SCAN_TASKS)
        .agg(
            F.count("*").alias("all_rows"),
            F.concat(*map(top_k_candidates, columns)).alias("found"),
        )
        .select("all_rows", F.inline("found"))
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") / F.col("all_rows") >= share)
        .drop("all_rows")
    )


def estimate_distinct_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Return row counts and approximate distinct counts per group and period.

    ``distinct_cols`` maps output names to input columns. Group totals are reported under the
    period ``all`` and computed by merging the per-period sketches, so the data is read once.
    """
    sketches = (
        F.hll_sketch_agg(c, HLL_PRECISION).alias(name)
        for name, c in distinct_cols.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    )
    return (
        df.coalesce(SCAN_TASKS)
        .groupBy(*group_cols, period_col)
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn(period_col, F.explode(F.array(period_col, F.lit("all"))))
        .groupBy(*group_cols, period_col)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the count, maximum and approximate quantiles of non-null values per group."""
    quantiles = F.percentile_approx(
        value_col, list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .coalesce(SCAN_TASKS)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.max(value_col).alias(f"max_{value_col}"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def estimate_chunk_bounds(df: DataFrame, key: str, chunks: int) -> DataFrame:
    """Split an integer key into ``(lower_bound, upper_bound]`` ranges with similar row counts.

    One pass over the key estimates the bounds and a second counts the rows exactly. Neither
    sorts. The KLL sketch preserves 64-bit keys, whereas ``percentile_approx`` loses precision.
    """
    keys_df = df.select(named(key).alias("key")).filter(F.col("key").isNotNull())
    ranks = F.lit([i / chunks for i in range(1, chunks + 1)])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("key", KLL_SIZE), ranks
    )
    max_key, estimated_bounds = (
        keys_df.coalesce(SCAN_TASKS)
        .agg(F.max("key"), F.when(F.count("*") > 0, quantiles))
        .first()
    )
    if max_key is None:
        schema = (
            "iteration int, lower_bound bigint, upper_bound bigint, row_count bigint"
        )
        return create_empty_df(df.sparkSession, schema)
    upper_bounds = sorted({*estimated_bounds[:-1], max_key})
    bounds_array = F.lit(upper_bounds).cast("array<bigint>")
    return (
        keys_df.groupBy(_bisect_left(upper_bounds, F.col("key")).alias("iteration"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "iteration",
            F.get(bounds_array, F.col("iteration") - 1).alias("lower_bound"),
            F.get(bounds_array, F.col("iteration")).alias("upper_bound"),
            "row_count",
        )
    )


def _bisect_left(bounds: Sequence[int], value: Column, offset: int = 0) -> Column:
    """Build a binary search expression for the index of the first bound >= ``value``."""
    if len(bounds) == 1:
        return F.lit(offset)
    mid = len(bounds) // 2
    left_index = _bisect_left(bounds[:mid], value, offset)
    right_index = _bisect_left(bounds[mid:], value, offset + mid)
    return F.when(value <= bounds[mid - 1], left_index).otherwise(right_index)

"""Deduplication and version history for append-only tables with multiple rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import named
from quayline.model import LINEAGE_COLUMNS
from quayline.operators.timelines import (
    Timeline,
    apply_over_timelines,
    find_skewed_keys,
)

# Columns that sort the rows of a key in extraction order.
LOAD_ORDER = ("job_run_at", "job_id")


def newest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``, with nulls sorting lowest.

    ``aggregates`` adds or replaces columns with aggregates over all rows of the key. Aggregating
    instead of ranking reduces a skewed key to one row per task before the shuffle.
    """
    aggregates = aggregates or {}
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(
        F.struct(*map(named, value_cols)), F.struct(*map(named, order_cols))
    )
    return (
        df.groupBy(*map(named, keys))
        .agg(
            latest_row.alias("_winner"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select("*", "_winner.*")
        .select(*map(named, dict.fromkeys([*df.columns, *aggregates])))
    )


def get_current_rows(
    target_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest loaded row per key, pruning the rest before the shuffle."""
    required_cols = dict.fromkeys([key, *columns, *LOAD_ORDER])
    current_df = newest(target_df.select(*map(named, required_cols)), [key], LOAD_ORDER)
    return current_df.select(*map(named, dict.fromkeys([key, *columns])))


def without_copies(
    target_df: DataFrame, extra_lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on non-lineage columns, keeping the earliest row and a ``copies`` count."""
    data_cols = [
        named(name)
        for name in target_df.columns
        if name not in (*LINEAGE_COLUMNS, *extra_lineage_cols)
    ]
    earliest_lineage = F.min(F.struct(*LOAD_ORDER, "run_id", *extra_lineage_cols))
    return (
        target_df.groupBy(*data_cols)
        .agg(earliest_lineage.alias("_earliest"), F.count("*").alias("copies"))
        .select("*", "_earliest.*")
        .select(*map(named, target_df.columns), "copies")
    )


def build_version_history(
    target_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per tracked change, valid from load to next change."""
    is_change = ~F.col("previous").eqNullSafe(F.struct(*tracked_cols))

    def build_versions(timeline: Timeline, df: DataFrame) -> DataFrame:
        changes_df = timeline.scan(df, previous=tracked_cols).filter(is_change)
        return timeline.scan(
            changes_df, following=["job_run_at"], totals={"number": F.lit(1)}
        )

    projected_df = target_df.select(key, *tracked_cols, *LINEAGE_COLUMNS)
    versions_df = apply_over_timelines(
        build_versions, projected_df, key, LOAD_ORDER, find_skewed_keys(target_df, key)
    )
    return versions_df.select(
        key,
        F.col("number").cast("int").alias("version_number"),
        *tracked_cols,
        "run_id",
        F.col("job_run_at").alias("valid_from"),
        F.col("following.job_run_at").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )

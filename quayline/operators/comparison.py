"""Row-level reconciliation of a source table with its warehouse copy.

The source has one row per key. An append-only target is first deduplicated by key and pruned to
the columns that the comparison needs, so none of the joins here is affected by key skew.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import LookupTable, union_all
from quayline.functions.columns import floor_divide, money_sum, named, zero_if_null
from quayline.functions.times import (
    HOUR,
    MICROSECOND,
    interval,
    timestamp_literal,
    period_number,
    period_start,
)
from quayline.operators.increments import high_watermark
from quayline.operators.shaping import nullify_lossy_values
from quayline.operators.versions import LOAD_ORDER, get_current_rows, newest

SOURCE, TARGET = "source", "target"


def join_source_and_target(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Join two tables on ``key`` into ``source`` and ``target`` structs, null where unmatched."""

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(key, F.struct(*map(named, columns)).alias(side))

    return pack_columns(source_df, SOURCE).join(
        pack_columns(target_df, TARGET), key, how
    )


def row_differs() -> Column:
    """Return whether a ``join_source_and_target`` row is unmatched or differs (null-safe)."""
    return ~F.col(SOURCE).eqNullSafe(F.col(TARGET))


def _column_differs(column: str) -> Column:
    return ~F.col(SOURCE)[column].eqNullSafe(F.col(TARGET)[column])


def _differing_column_names(columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *(F.when(_column_differs(name), name) for name in columns))


def _non_key_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name != key]


def find_unmatched_keys(
    source_df: DataFrame, target_df: DataFrame, key: str, output_columns: Sequence[str]
) -> DataFrame:
    """Return the keys that exist on only one side, along with their ``output_columns``.

    ``verdict`` is ``deleted`` if the key is absent from the source, ``missed`` if it is below the
    target's watermark (so no incremental run will load it), and ``pending`` otherwise.
    """
    latest_df = newest(
        target_df.select(key, F.struct(*output_columns).alias(TARGET), *LOAD_ORDER),
        [key],
        LOAD_ORDER,
        {"target_rows": F.count("*")},
    )
    verdict = (
        F.when(F.col(SOURCE).isNull(), "deleted")
        .when(F.col(key) < target_df.agg(F.max(key)).scalar(), "missed")
        .otherwise("pending")
    )
    return (
        source_df.select(key, F.struct(*output_columns).alias(SOURCE))
        .join(latest_df, key, "full")
        .filter(F.col(SOURCE).isNull() | F.col(TARGET).isNull())
        .select(
            key,
            verdict.alias("verdict"),
            zero_if_null("target_rows").alias("target_rows"),
            *(F.coalesce(SOURCE, TARGET)[name].alias(name) for name in output_columns),
        )
    )


def find_value_differences(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    changed_at: str,
    default_watermark: datetime,
) -> DataFrame:
    """Return matched keys whose values differ, with the differing columns and the likely cause.

    A ``pending`` change will be loaded by the next run. A ``missed_update`` is at or before the
    watermark, and a ``silent_change`` did not update ``changed_at``; no incremental run will load
    either of those.
    """
    columns = _non_key_columns(source_df, key)
    current_df = get_current_rows(target_df, key, columns)
    joined_df = join_source_and_target(
        nullify_lossy_values(source_df, columns),
        nullify_lossy_values(current_df, columns),
        key,
        columns,
        "inner",
    )
    watermark = F.coalesce(
        target_df.agg(F.max(changed_at)).scalar(), timestamp_literal(default_watermark)
    )
    cause = (
        F.when(F.col(SOURCE)[changed_at] > watermark, "pending")
        .when(_column_differs(changed_at), "missed_update")
        .otherwise("silent_change")
    )
    return joined_df.filter(row_differs()).select(
        key,
        _differing_column_names(columns).alias("differing_columns"),
        cause.alias("cause"),
    )


def diff_snapshots(new_df: DataFrame, old_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, with old and new values."""
    columns = _non_key_columns(new_df, key)
    joined_df = join_source_and_target(
        nullify_lossy_values(new_df, columns),
        nullify_lossy_values(old_df, columns),
        key,
        columns,
    )
    change_type = (
        F.when(F.col(TARGET).isNull(), "insert")
        .when(F.col(SOURCE).isNull(), "delete")
        .otherwise("update")
    )
    return joined_df.filter(row_differs()).select(
        key,
        change_type.alias("change_type"),
        F.when(change_type == "update", _differing_column_names(columns)).alias(
            "changed_columns"
        ),
        F.col(TARGET).alias("old_values"),
        F.col(SOURCE).alias("new_values"),
    )


def compute_control_totals(
    source_df: DataFrame,
    current_df: DataFrame,
    group_by: Sequence[Column | str],
    amount: str,
) -> DataFrame:
    """Return row counts and monetary totals per group for both sides, and whether they balance.

    The sides are unioned rather than joined, which needs one shuffle and matches null group keys.
    """
    combined_df = union_all(
        df.select(*group_by, amount, F.lit(is_source).alias("is_source"))
        for df, is_source in ((source_df, True), (current_df, False))
    )
    sides = {"src": F.col("is_source"), "tgt": ~F.col("is_source")}
    difference = F.col("src_amount") - F.col("tgt_amount")
    return (
        combined_df.groupBy(*combined_df.columns[: len(group_by)])
        .agg(
            *(
                F.count_if(condition).alias(f"{side}_rows")
                for side, condition in sides.items()
            ),
            *(
                zero_if_null(money_sum(F.when(condition, F.col(amount)))).alias(
                    f"{side}_amount"
                )
                for side, condition in sides.items()
            ),
        )
        .withColumn("amount_difference", difference)
        .withColumn(
            "balanced", (F.col("src_rows") == F.col("tgt_rows")) & (difference == 0)
        )
    )


def chunk_checksums(
    source_df: DataFrame, target_df: DataFrame, key: str, width: int
) -> DataFrame:
    """Return source and target content checksums per key chunk, and whether they match.

    Rows are hashed map-side. Regardless of table width, the source then shuffles one row per
    chunk and task, and the target shuffles only keys, lineage columns and hashes.
    """
    hash_columns = ["lane_0", "lane_1"]

    def add_row_hashes(df: DataFrame) -> DataFrame:
        values = [named(name) for name in source_df.columns]
        # xxhash64 skips nulls, so without null flags (x, null) and (null, x) would collide.
        hash_inputs = [*values, *(value.isNull() for value in values)]
        hashes = {name: F.xxhash64(F.lit(name), *hash_inputs) for name in hash_columns}
        return nullify_lossy_values(df, source_df.columns).withColumns(hashes)

    def aggregate_checksums(df: DataFrame, side: str) -> DataFrame:
        sums = (F.sum(F.col(name).cast("decimal(28,0)")) for name in hash_columns)
        return df.groupBy(
            (floor_divide(F.col(key), width) * width).alias("chunk_start")
        ).agg(
            F.count("*").alias(f"{side}_rows"),
            F.md5(F.concat_ws(":", F.count("*"), *sums)).alias(f"{side}_checksum"),
        )

    return (
        aggregate_checksums(add_row_hashes(source_df), "src")
        .join(
            aggregate_checksums(
                get_current_rows(add_row_hashes(target_df), key, hash_columns), "tgt"
            ),
            "chunk_start",
            "full",
        )
        .fillna(
            {
                "src_rows": 0,
                "tgt_rows": 0,
                "src_checksum": "empty",
                "tgt_checksum": "empty",
            }
        )
        .select("chunk_start", "src_rows", "tgt_rows", "src_checksum", "tgt_checksum")
        .withColumn("in_sync", F.col("src_checksum") == F.col("tgt_checksum"))
    )


def compare_key_sample(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    group_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the fraction of sampled keys missing or different in the target, per source group.

    The sample is the 1/16 of keys whose MD5 starts with 0. Any database can compute this, so each
    side can be sampled independently and still select the same keys.
    """
    is_sampled = F.md5(F.col(key).cast("string")).startswith("0")
    current_df = get_current_rows(target_df.filter(is_sampled), key, columns)
    is_missing = F.col(TARGET).isNull()
    return (
        source_df.filter(is_sampled)
        .select(key, group_by, F.struct(*columns).alias(SOURCE))
        .join(current_df.select(key, F.struct(*columns).alias(TARGET)), key, "left")
        .groupBy(group_by)
        .agg(
            F.count("*").alias("sampled_rows"),
            F.count_if(is_missing).alias("missing_rows"),
            F.count_if(~is_missing & row_differs()).alias("differing_rows"),
            (F.count_if(row_differs()) / F.count("*")).alias("mismatch_share"),
        )
    )


def backfill_windows(
    source_df: DataFrame, target_df: DataFrame, key: str, changed_at: str
) -> DataFrame:
    """Return the ``(window_start, window_end]`` intervals with missed changes up to the watermark.

    Consecutive hours are merged. The global sort this needs handles only one row per hour.
    """
    watermark = high_watermark(target_df, changed_at, None)
    is_behind_watermark = (
        F.lit(False)
        if watermark is None
        else F.col(changed_at) <= timestamp_literal(watermark)
    )
    loaded_df = target_df.groupBy(key).agg(
        F.struct(F.max(changed_at).alias("time")).alias("loaded")
    )
    is_missed = F.coalesce(F.col("loaded.time") < F.col(changed_at), F.lit(True))
    hourly_df = (
        source_df.filter(is_behind_watermark)
        .join(loaded_df, key, "left")
        .filter(is_missed)
        .groupBy(
            period_number(F.col(changed_at) - interval(MICROSECOND), HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("missed"),
            F.count_if(F.col("loaded").isNull()).alias("absent"),
        )
    )
    return (
        hourly_df.withColumn(
            "window", F.col("hour") - F.row_number().over(Window.orderBy("hour"))
        )
        .groupBy("window")
        .agg(
            period_start(F.min("hour"), HOUR).alias("window_start"),
            period_start(F.max("hour") + 1, HOUR).alias("window_end"),
            F.sum("missed").alias("missed_rows"),
            F.sum("absent").alias("absent_rows"),
        )
        .drop("window")
    )


def find_orphan_references(
    child_dfs: Mapping[str, DataFrame],
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
) -> DataFrame:
    """Return foreign keys that are missing from the target's parent table, with the cause.

    ``child_dfs`` maps each output count column name to a DataFrame of ``key``, ``child_id`` and
    ``created_at``. Orphans are identified from the distinct keys first, so only orphaned child
    rows are shuffled for counting.
    """
    foreign_keys_df = (
        union_all(df.select(key) for df in child_dfs.values()).dropna().distinct()
    )
    orphan_keys = LookupTable(foreign_keys_df.join(target_df, key, "left_anti"))
    references_df = union_all(
        orphan_keys.join(df, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count_distinct("child_id").alias("children"),
            F.min("created_at").alias("first"),
        )
        .withColumn("kind", F.lit(name))
        for name, df in child_dfs.items()
    )
    counts = (
        zero_if_null(F.sum(F.when(F.col("kind") == name, F.col("children")))).alias(
            name
        )
        for name in child_dfs
    )
    in_source_df = orphan_keys.join(source_df, key, "left_semi").select(
        key, F.lit(True).alias("is_known")
    )
    cause = F.when(F.col("is_known"), "not_loaded_yet").otherwise("unknown_at_source")
    return (
        references_df.groupBy(key)
        .agg(*counts, F.min("first").alias("first_seen_at"))
        .join(in_source_df, key, "left")
        .withColumn("cause", cause)
        .drop("is_known")
    )

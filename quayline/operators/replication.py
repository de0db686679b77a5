"""Measure replication lag between the sources and the warehouse.

Each source reading is matched to the earliest target reading whose ``log_datetime`` *and*
``max_datetime`` are at least its own. Two inequalities rule out an as-of join, and a range join
would pair every reading of a table with every other. Instead, target readings are grouped into
buckets of 1, 2, 4, ... readings, so that "all later readings" is always a union of a few complete
buckets. Within a bucket the log time condition already holds, so a single sort by
``max_datetime`` resolves all of its source readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import LookupTable
from quayline.functions.times import MINUTE, elapsed
from quayline.operators.timelines import (
    Timeline,
    apply_over_timelines,
    find_skewed_keys,
)

_READING_COLUMNS = ("table_id", "job_id", "log_datetime", "max_datetime")


def compute_replication_delays(log_df: DataFrame, target_server: str) -> DataFrame:
    """For each source reading, find when the target was first observed to have caught up."""
    readings = (
        log_df.filter(F.col("max_datetime").isNotNull())
        .select(
            *_READING_COLUMNS,
            (F.col("environment") == target_server).alias("is_target")
        )
        .distinct()
    )
    skewed_keys = find_skewed_keys(log_df, "table_id")
    return (
        apply_over_timelines(
            _find_catch_up_candidates,
            readings,
            "table_id",
            ["log_datetime", "is_target"],
            skewed_keys,
        )
        .groupBy(*_READING_COLUMNS)
        .agg(F.min("caught_up_at").alias("caught_up_at"))
        .withColumn(
            "delay_minutes",
            elapsed(F.col("log_datetime"), F.col("caught_up_at"), MINUTE),
        )
        .withColumnsRenamed(
            {
                "job_id": "source_job_id",
                "log_datetime": "source_logged_at",
                "max_datetime": "source_max_datetime",
            }
        )
    )


def _find_catch_up_candidates(timeline: Timeline, readings: DataFrame) -> DataFrame:
    """Find candidates block by block for skewed tables, and in a single block for the rest."""
    if timeline.block is None:
        return _match_within_blocks(readings.withColumn("block", F.lit(0)))
    block_readings_df = readings.withColumn("block", timeline.block)
    return _match_within_blocks(
        block_readings_df.unionByName(_forward_to_catch_up_block(block_readings_df))
    )


def _forward_to_catch_up_block(readings: DataFrame) -> DataFrame:
    """Reassign each source reading to the first later block with a matching target reading.

    The collected array stays small: it has one element per block, and the block count is bounded.
    """
    target_blocks = LookupTable(
        readings.filter("is_target")
        .groupBy("table_id", "block")
        .agg(F.max("max_datetime").alias("newest"))
        .groupBy("table_id")
        .agg(F.collect_list(F.struct("block", "newest")).alias("blocks"))
    )

    def is_catch_up_block(candidate: Column) -> Column:
        return (candidate["block"] > F.col("block")) & (
            candidate["newest"] >= F.col("max_datetime")
        )

    return (
        target_blocks.join(readings.filter(~F.col("is_target")), "table_id")
        .withColumn(
            "block", F.array_min(F.filter("blocks", is_catch_up_block))["block"]
        )
        .filter(F.col("block").isNotNull())
        .drop("blocks")
    )


def _match_within_blocks(readings: DataFrame) -> DataFrame:
    """Return source readings with ``caught_up_at`` candidates from the same table and block.

    Target readings are indexed latest first, and a source reading can match those with an index
    below its ``later`` value. One index is below another if, at the highest bit where they differ,
    it has 0 and the other 1. So target readings are bucketed on each 0 bit and source readings on
    each 1 bit, keyed by the bit position and the higher bits.
    """
    is_target = F.col("is_target")
    block_window = Window.partitionBy("table_id", "block")
    log_time_window = block_window.orderBy(F.desc("log_datetime"), is_target.desc())
    preceding_window = log_time_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = log_time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = readings.withColumns(
        {
            "later": F.count_if(is_target).over(preceding_window),
            "bits": F.length(F.bin(F.count_if(is_target).over(full_window))),
        }
    )
    upper_bits = F.call_function("shiftright", F.col("later"), F.col("bit"))
    bucket_window = (
        Window.partitionBy("table_id", "block", "bit", F.shiftright(upper_bits, 1))
        .orderBy(F.desc("max_datetime"), is_target.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_last = (F.col("later") == 0) & (F.col("bit") == 0)
    earliest_target_time = F.min(F.when(is_target, F.col("log_datetime"))).over(
        bucket_window
    )
    return (
        indexed_df.withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
        .filter(((upper_bits % 2 == 0) == is_target) | is_last)
        .withColumn("caught_up_at", F.when(~is_last, earliest_target_time))
        .filter(~is_target)
    )

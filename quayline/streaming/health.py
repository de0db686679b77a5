"""Health checks over a stream of readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayline.frames import LookupTable, MaterializedFrame, shuffle_partitions
from quayline.functions.times import interval, period_number
from quayline.operators.health import READING_ORDER
from quayline.operators.health_trends import find_staleness_changes, with_staleness
from quayline.operators.versions import newest
from quayline.sources.lake import Lake
from quayline.sources.warehouse import Transaction
from quayline.streaming.revisions import AffectedKeys, TimeIndexedTable
from quayline.streaming.sinks import commit_batches

PAIRS_TABLE = "reading_pairs"
TRANSITIONS_TABLE = "alarm_transitions"
TARGETS_PER_BUCKET = 64


def pair_readings(
    log: DataFrame,
    lake: Lake,
    target_server: str,
    within: timedelta,
    table: str = PAIRS_TABLE,
) -> DataStreamWriter:
    """Join each target reading to its run's source readings logged up to ``within`` earlier.

    An unmatched target reading is written immediately with null source columns. That row is
    replaced by the matched pairs if a source reading arrives later.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        input_table = TimeIndexedTable(txn, f"{table}_input", "log_datetime")
        affected_runs = AffectedKeys(
            input_table.add(batch_df, label),
            ["table_id", "run_id"],
            F.col("log_datetime"),
        )
        pairs_df = reading_pairs(
            input_table.rows_of(affected_runs, within).distinct(), within
        )
        TimeIndexedTable(txn, table, "target_logged_at").revise(
            affected_runs, pairs_df, label
        )

    is_target = (F.col("environment") == target_server).alias("is_target")
    readings_df = log.select("table_id", "run_id", *READING_ORDER, "total", is_target)
    return commit_batches(readings_df, lake, table, process_batch)


def reading_pairs(readings_df: DataFrame, within: timedelta) -> DataFrame:
    """Left join target readings to their table and run's source readings up to ``within`` earlier.

    Including the period in the join key avoids comparing readings that are far apart in time.
    Skewed periods are salted to spread the join across tasks: targets are hashed into buckets,
    and sources are replicated to every bucket.
    """
    join_keys = ["table_id", "run_id", "period"]
    period = period_number(F.col("log_datetime"), within)
    target_df = readings_df.filter("is_target").withColumn("period", period)
    current_and_next_period = F.explode(F.array(period, period + 1))
    source_df = readings_df.filter("NOT is_target").withColumn(
        "period", current_and_next_period
    )
    bucket_counts_df = target_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / TARGETS_PER_BUCKET).alias("shares")
    )
    skewed_keys = LookupTable(bucket_counts_df.filter("shares > 1"))
    num_buckets = F.coalesce("shares", F.lit(1))
    num_partitions = shuffle_partitions(readings_df.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = skewed_keys.join(df, join_keys, "left").withColumn("share", salt)
        # A small input can produce many pairs, so prevent AQE from coalescing these partitions.
        return (
            salted_df.repartition(num_partitions, *join_keys, "share")
            if skewed_keys.row_count
            else salted_df
        )

    target_df = add_salt(target_df, F.pmod(F.xxhash64("job_id"), num_buckets)).alias(
        "t"
    )
    source_df = add_salt(
        source_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).alias("s")
    key_conditions = [
        F.col(f"t.{key}") == F.col(f"s.{key}") for key in (*join_keys, "share")
    ]
    time_diff = F.col("t.log_datetime") - F.col("s.log_datetime")
    is_in_window = time_diff.between(interval(timedelta()), interval(within))
    return target_df.join(source_df, [*key_conditions, is_in_window], "left").select(
        "t.table_id",
        F.col("t.job_id").alias("target_job_id"),
        F.col("s.job_id").alias("source_job_id"),
        "t.run_id",
        F.col("t.total").alias("tgt_row_count"),
        F.col("s.total").alias("src_row_count"),
        (F.col("s.total") - F.col("t.total")).alias("row_difference"),
        F.col("t.log_datetime").alias("target_logged_at"),
    )


def notify_staleness(
    log: DataFrame,
    catalog: DataFrame,
    lake: Lake,
    target_server: str,
    table: str = TRANSITIONS_TABLE,
) -> DataStreamWriter:
    """Record a transition whenever a table becomes stale (``raised``) or recovers (``cleared``).

    Each table's state comes from its latest stored transition, so it persists across restarts.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        input_table = TimeIndexedTable(txn, f"{table}_input", "log_datetime")
        affected_tables = AffectedKeys(
            input_table.add(batch_df, label), ["table_id"], F.col("log_datetime")
        )
        replay_df = input_table.rows_of(affected_tables)
        if table in txn.table_names:
            history_df = affected_tables.among(txn.table(table).read()).filter(
                "log_datetime < since"
            )
            prior_state_df = newest(
                history_df.drop("since"), ["table_id"], READING_ORDER
            )
            prior_state_df = prior_state_df.withColumn(
                "is_stale", F.col("transition") == "raised"
            )
            replay_df = replay_df.unionByName(prior_state_df.drop("transition"))
        transition = F.when(F.col("is_stale"), "raised").otherwise("cleared")
        changes_df = find_staleness_changes(
            MaterializedFrame(replay_df).rows
        ).withColumn("transition", transition)
        TimeIndexedTable(txn, table, "log_datetime").revise(
            affected_tables, changes_df.drop("is_stale"), label
        )

    staleness_df = with_staleness(log, catalog, target_server)
    readings_df = staleness_df.select(
        "table_id", "job_id", "log_datetime", "lag_minutes", "is_stale"
    )
    return commit_batches(readings_df, lake, table, process_batch)

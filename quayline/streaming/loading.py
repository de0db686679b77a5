"""Streaming ingestion of landed records, as an alternative to one batch load per run.

Each function returns a writer. Start it with any trigger, or pass it to ``run_available_now``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayline.frames import LookupTable
from quayline.functions.times import interval, period_number
from quayline.jobs.load import load_valid_records, stage_validated_records
from quayline.jobs.merge import KeyedTable, merge_landed
from quayline.jobs.stage import DEAD_LETTER_TABLE, route_records
from quayline.model import Entity, Run
from quayline.operators.shaping import validate_records
from quayline.session import run_concurrently
from quayline.sources.lake import Lake
from quayline.sources.warehouse import Transaction
from quayline.streaming.revisions import AffectedKeys, TimeIndexedTable
from quayline.streaming.sinks import commit_batches

SESSIONS_TABLE = "landing_sessions"


def stream_landed_runs(lake: Lake, entity: Entity) -> DataStreamWriter:
    """Load each run of an entity once its extraction completes, quarantining invalid records.

    Files from aborted jobs are never read. A run that lands again replaces its previous load, so
    a retried batch or a lost checkpoint does not create duplicates.
    """

    def load_runs(run_ids_df: DataFrame, _: int) -> None:
        runs = (Run(run_id) for (run_id,) in run_ids_df.distinct().toLocalIterator())
        run_concurrently(lambda run: load_valid_records(lake, entity, run), runs)

    checkpoint = lake.checkpoint(f"{entity.target} from {entity.server}")
    writer = lake.landing.arrivals(entity).writeStream.foreachBatch(load_runs)
    return writer.option("checkpointLocation", checkpoint)


def append_landed(
    landed: DataFrame, lake: Lake, entity: Entity, keep: Sequence[str] = ()
) -> DataStreamWriter:
    """Append valid records to the entity's target table and invalid ones to its quarantine."""

    def append_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        valid_parts, invalid_parts = stage_validated_records(
            txn.warehouse, batch_df, label
        )
        txn.put(entity.target, valid_parts)
        txn.put(entity.quarantine, invalid_parts)

    return commit_batches(
        validate_records(landed, entity, keep), lake, entity.target, append_batch
    )


def upsert_landed(
    landed: DataFrame,
    lake: Lake,
    entity: Entity,
    table: KeyedTable,
    keep: Sequence[str] = (),
) -> DataStreamWriter:
    """Upsert each batch's valid records into a keyed table. Records may arrive out of order."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        merge_landed(txn, table, entity, batch_df, label, keep)

    return commit_batches(landed, lake, table.name, upsert_batch)


def route_staged(
    staged: DataFrame, lake: Lake, entities: Sequence[str]
) -> DataStreamWriter:
    """Route each record in a shared stage to its entity's raw table or the dead-letter table."""

    def route_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        route_records(txn, batch_df, entities, label)

    return commit_batches(staged, lake, DEAD_LETTER_TABLE, route_batch)


def track_sessions(
    staged: DataFrame, lake: Lake, quiet: timedelta, table: str = SESSIONS_TABLE
) -> DataStreamWriter:
    """Maintain a table of arrival sessions per entity. A gap longer than ``quiet`` ends a session.

    A late record can bridge two sessions, in which case the merged session replaces both.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        period = period_number(F.col("landed_at"), quiet).alias("period")
        arrivals_df = batch_df.groupBy("entity", period, "file_path").agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count("*").alias("record_count"),
        )
        input_table = TimeIndexedTable(txn, f"{table}_input", "first_landed_at")
        sessions_table = TimeIndexedTable(txn, table, "last_landed_at")
        start_time = F.col("first_landed_at")
        arrivals_df = input_table.add(arrivals_df, label).select("entity", start_time)
        affected_entities = AffectedKeys(arrivals_df, ["entity"], start_time)
        if table in txn.table_names:
            reopened_df = sessions_table.rows_of(affected_entities, quiet).select(
                "entity", start_time
            )
            affected_entities = AffectedKeys(
                arrivals_df.union(reopened_df), ["entity"], start_time
            )
        sessions_table.revise(
            affected_entities,
            _sessionize_arrivals(input_table.rows_of(affected_entities), quiet),
            label,
        )

    return commit_batches(
        staged.select("entity", "file_path", "landed_at"), lake, table, process_batch
    )


def _sessionize_arrivals(arrivals_df: DataFrame, quiet: timedelta) -> DataFrame:
    """Aggregate each entity's arrivals into sessions separated by gaps longer than ``quiet``.

    A period is too short to contain a session gap, so only the periods need to be sorted.
    """
    bounds = (
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    entity_window = Window.partitionBy("entity").orderBy("period")
    gap = F.col("first_landed_at") - F.lag("last_landed_at").over(entity_window)
    period_sessions_df = (
        arrivals_df.groupBy("entity", "period")
        .agg(*bounds)
        .withColumn("follows_gap", gap > interval(quiet))
        .select(
            "entity",
            "period",
            F.count_if("follows_gap").over(entity_window).alias("session"),
        )
    )
    return (
        LookupTable(period_sessions_df)
        .join(arrivals_df, ["entity", "period"])
        .groupBy("entity", "session")
        .agg(
            *bounds,
            F.sum("record_count").alias("record_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .drop("session")
    )

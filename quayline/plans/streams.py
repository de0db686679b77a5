"""Plans that run the ledger's streaming jobs against its stored tables.

Each plan replays a table in several batches, restarting the stream between them, and returns
the stream's output table.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import read_configs
from quayline.frames import union_all
from quayline.functions.columns import money_sum
from quayline.jobs.extract import extract
from quayline.jobs.merge import KeyedTable
from quayline.jobs.stage import DEAD_LETTER_TABLE, raw_table
from quayline.plans.ledger import AS_OF, PAYMENTS, RUN, TARGET_SERVER, landed_payments
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake
from quayline.streaming import documents, health, loading
from quayline.streaming.replay import replay
from quayline.streaming.sinks import run_available_now


def append_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append each landed payments file exactly once as it arrives."""
    lake = lake or Lake.scratch(spark)
    job = partial(loading.append_landed, lake=lake, entity=PAYMENTS, keep=["record_id"])
    landed_df = landed_payments(Dataset(spark, data_dir))
    replay(landed_df, job, lake.inbox(PAYMENTS.target), split_by="job_id")
    return lake.warehouse.read(PAYMENTS.target)


def followed_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract prior-year payments, then the rest, streaming each run into the warehouse."""
    lake = lake or Lake.scratch(spark)
    payments_df = Dataset(spark, data_dir)["src_payments"]
    is_historical = (F.year("created_at") < AS_OF.year).eqNullSafe(True)
    for run_id, condition in (
        ("backfill-1", is_historical),
        (RUN.run_id, ~is_historical),
    ):
        extract(
            lake, PAYMENTS, replace(RUN, run_id=run_id), payments_df.filter(condition)
        )
        run_available_now(loading.stream_landed_runs(lake, PAYMENTS))
    return lake.warehouse.read(PAYMENTS.target)


def newest_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest state of each payment with a running count of its records."""
    lake = lake or Lake.scratch(spark)
    order_columns = ("modified_at", "record_id")
    sum_columns = ("records_seen",)
    table = KeyedTable("payments_newest", ["payment_id"], order_columns, sum_columns)
    job = partial(
        loading.upsert_landed,
        lake=lake,
        entity=PAYMENTS,
        table=table,
        keep=["record_id"],
    )
    landed_df = landed_payments(Dataset(spark, data_dir))
    replay(landed_df, job, lake.inbox(table.name), split_by="job_id")
    return lake.warehouse.read(table.name).select(
        "payment_id",
        "record_id",
        "status",
        "amount",
        "modified_at",
        "run_id",
        *sum_columns
    )


def distinct_tickets(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate fetched tickets by ID and content, emitting each version once."""
    lake = lake or Lake.scratch(spark)
    table = "ticket_states"
    job = partial(
        documents.drop_redelivered,
        lake=lake,
        table=table,
        identity="object_id",
        text="doc_json",
    )
    replay(
        Dataset(spark, data_dir)["ticket_docs"],
        job,
        lake.inbox(table),
        split_by="fetched_at",
    )
    return lake.warehouse.read(table).select("object_id", "doc_sha256", "fetched_at")


def routed_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route staged records to raw or dead-letter tables and count them by entity, run and route."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    entities = [config.name for config in read_configs(dataset["entity_configs"])]
    job = partial(loading.route_staged, lake=lake, entities=entities)
    replay(dataset["staged_records"], job, lake.inbox("stage"), split_by="file_path")

    tables = lake.warehouse.tables()
    columns = ("entity", "run_id", "landed_at")
    routed_dfs = [
        tables[DEAD_LETTER_TABLE]
        .read()
        .select(*columns, F.col("reason").alias("route"))
    ]
    for name in tables.keys() & map(raw_table, entities):
        routed_dfs.append(
            tables[name].read().select(*columns, F.lit("loaded").alias("route"))
        )
    return (
        union_all(routed_dfs)
        .groupBy("entity", "run_id", "route")
        .agg(
            F.count("*").alias("record_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def shipment_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate the count and value of shipments created or updated in each 50-minute slice."""
    lake = lake or Lake.scratch(spark)
    table = "shipment_slices"
    time_cols = [F.col("created_at"), F.col("updated_at")]
    aggs = {
        "document_count": F.count("*"),
        "declared_total": money_sum(F.col("declared_value")),
    }
    job = partial(
        documents.total_by_slice,
        lake=lake,
        table=table,
        times=time_cols,
        minutes=50,
        totals=aggs,
    )
    shipments_df = Dataset(spark, data_dir)["shipment_docs"]
    projected_df = shipments_df.select("object_id", *time_cols, "declared_value")
    replay(projected_df, job, lake.inbox(table), split_by="object_id")
    return lake.warehouse.read(table)


def paired_readings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join each target measurement to the source measurements from the preceding hour."""
    lake = lake or Lake.scratch(spark)
    lookback = timedelta(hours=1)
    job = partial(
        health.pair_readings, lake=lake, target_server=TARGET_SERVER, within=lookback
    )
    measurements_df = Dataset(spark, data_dir)["measurement_log"]
    replay(measurements_df, job, lake.inbox(health.PAIRS_TABLE), split_by="job_id")
    return lake.warehouse.read(health.PAIRS_TABLE).drop("target_logged_at")


def alarm_transitions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Record an alarm transition whenever a warehouse table becomes stale or recovers."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    catalog_df = dataset["check_catalog"]
    job = partial(
        health.notify_staleness,
        catalog=catalog_df,
        lake=lake,
        target_server=TARGET_SERVER,
    )
    replay(
        dataset["measurement_log"],
        job,
        lake.inbox(health.TRANSITIONS_TABLE),
        split_by="job_id",
    )
    return lake.warehouse.read(health.TRANSITIONS_TABLE)


def landing_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize each entity's file arrivals using a 30-minute inactivity gap."""
    lake = lake or Lake.scratch(spark)
    job = partial(loading.track_sessions, lake=lake, quiet=timedelta(minutes=30))
    arrivals_df = Dataset(spark, data_dir)["staged_records"].drop("payload")
    replay(arrivals_df, job, lake.inbox(loading.SESSIONS_TABLE), split_by="file_path")
    return lake.warehouse.read(loading.SESSIONS_TABLE)

"""Record job starts in the audit table and loaded totals in the row-count table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.functions.times import timestamp_literal
from quayline.model import Entity, Run
from quayline.sources.sql import SqlIdentifier
from quayline.sources.warehouse import PART_LABEL, Transaction, Warehouse

logger = logging.getLogger(__name__)

# Custom parameters that a caller can pass to a config's SQL. They default to empty strings.
CUSTOM_PARAMETER_DEFAULTS = {
    f"CONFIG_PARAMETER_{index:02}": "" for index in range(1, 6)
}


def build_sql_parameters(
    entity: Entity, run: Run, parameters: Mapping[str, str] | None = None
) -> dict:
    """Build the parameters available to every SQL statement in a job."""
    ids = {"RUN_ID": run.run_id, "JOB_ID": run.job_id}
    sql_identifiers = {
        key: SqlIdentifier(value) for key, value in entity.identity.items()
    }
    return {**CUSTOM_PARAMETER_DEFAULTS, **(parameters or {}), **sql_identifiers, **ids}


def write_audit_log(
    warehouse: Warehouse,
    entity: Entity,
    run: Run,
    parameters: Mapping[str, str] | None = None,
    databases: DataFrame | None = None,
) -> None:
    """Record that a job is about to extract an entity.

    For a job that covers several source databases, pass their names as a single-column DataFrame
    to write one audit row per database.
    """
    values = {**CUSTOM_PARAMETER_DEFAULTS, **(parameters or {}), **entity.identity}
    json_fields = {name: F.lit(value) for name, value in values.items()}
    sources_df = warehouse.spark.range(0, 1, numPartitions=1)
    if databases is not None:
        sources_df, json_fields["source_database"] = databases.toDF("name"), F.col(
            "name"
        )
    audit_df = sources_df.select(
        F.lit(run.job_id).alias("job_id"),
        F.lit(run.run_id).alias("run_id"),
        F.lit(entity.name).alias("entity"),
        F.lit(entity.server).alias("source_server"),
        F.to_json(
            F.struct(*(value.alias(name) for name, value in json_fields.items()))
        ).alias("data_json"),
        timestamp_literal(run.clock).alias("created_at"),
    )
    entry_key = entity.name, f"from-{entity.server}", run.run_id, run.job_id
    warehouse.append(entity.audit_table, audit_df, *entry_key)


def log_row_count(txn: Transaction, entity: Entity, run: Run, row_count: int) -> None:
    """Log one run's row count within a transaction, replacing any earlier entry for that run."""
    if row_count == 0:
        logger.warning("run %s loaded no rows of %s", run.run_id, entity.name)
    warehouse = txn.warehouse
    label = f"{entity.name}/{entity.server}/{run.run_id}"
    entry_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        F.lit(entity.name).alias("entity"),
        F.lit(run.run_id).alias("run_id"),
        F.lit(row_count).alias("total_rows_loaded"),
    )
    txn.put(
        entity.row_count_table,
        warehouse.stage(_add_job_metadata(entry_df, run, entity.server), label),
    )


def log_row_counts(
    txn: Transaction, table: str, totals: DataFrame, run: Run, server: str = ""
) -> None:
    """Upsert log entries from rows of ``entity``, ``run_id`` and ``total_rows_loaded``."""
    observation = Observation()
    num_partitions = totals.sparkSession.sparkContext.defaultParallelism
    entries_df = _add_job_metadata(totals, run, server).repartition(
        num_partitions, "entity", "run_id"
    )
    entries_df = entries_df.observe(
        observation, F.count_if(F.col("total_rows_loaded") == 0).alias("empty")
    )
    label = F.concat_ws("/", "entity", "source_server", "run_id")
    txn.put(table, txn.warehouse.stage(entries_df, label))
    if empty_run_count := observation.get["empty"]:
        logger.warning(
            "%d runs loaded no rows; the table %s has them all", empty_run_count, table
        )


def read_logged_totals(txn: Transaction, table: str, server: str = "") -> DataFrame:
    """Read the transaction owner's ``total_rows_loaded`` per entity and run for one server."""
    schema_ddl = (
        "entity string, source_server string, run_id string, total_rows_loaded bigint"
    )
    entries_df = txn.table(table, StructType.fromDDL(schema_ddl)).read()
    server_entries_df = entries_df.filter(F.col("source_server") == server)
    return server_entries_df.select("entity", "run_id", "total_rows_loaded")


def log_rollback(txn: Transaction, entity: Entity, run_id: str) -> None:
    """Mark a run's entries for all servers as ``rolled_back`` and set their row counts to zero.

    The entries stay in the table so that jobs loading all pending runs skip this run.
    """
    if entity.row_count_table in txn.table_names:
        parts = txn.table(entity.row_count_table)
        entries_df = parts.only(
            label for label in parts.labels if f"/{run_id}" in label
        ).labelled()
        matches_run = (F.col("entity") == entity.name) & (F.col("run_id") == run_id)
        was_rolled_back = (
            F.col("rolled_back")
            if "rolled_back" in entries_df.columns
            else F.lit(False)
        )
        row_count = F.when(matches_run, 0).otherwise(F.col("total_rows_loaded"))
        updates = {
            "total_rows_loaded": row_count,
            "rolled_back": matches_run | was_rolled_back,
        }
        staged_parts = txn.warehouse.stage(
            entries_df.withColumns(updates), F.col(PART_LABEL)
        )
        txn.put(entity.row_count_table, staged_parts)


def _add_job_metadata(totals: DataFrame, run: Run, server: str) -> DataFrame:
    return totals.select(
        "entity",
        F.lit(server).alias("source_server"),
        "run_id",
        F.col("total_rows_loaded").cast("bigint"),
        F.lit(run.job_id).alias("job_id"),
        timestamp_literal(run.clock).alias("loaded_at"),
        F.lit(False).alias("rolled_back"),
    )

"""Load landed rows into typed warehouse tables.

Each run is written as a separate part and committed together with its row count. Reloading a
run replaces that part, so retries are idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.errors import RowCountMismatchError
from quayline.frames import LookupTable, observe_row_count, literal_rows
from quayline.functions.columns import named
from quayline.jobs.logs import log_row_count, log_row_counts, read_logged_totals
from quayline.model import Entity, Run
from quayline.operators.shaping import (
    REJECT_REASON,
    REJECTED_RECORD,
    find_invalid_values,
    restore_types,
    validate_records,
)
from quayline.sources.lake import Lake
from quayline.sources.warehouse import DELETE_FLAG, Parts, Transaction, Warehouse

logger = logging.getLogger(__name__)


def load_run(lake: Lake, entity: Entity, run: Run, replace_table: bool = False) -> int:
    """Load one finished run atomically and return its row count.

    The load fails on a malformed value, or if the extracted, landed and staged row counts differ.
    With ``replace_table``, the run is a snapshot that overwrites everything except the rows
    loaded from other servers.
    """
    landed_run = lake.landing.run(entity, run.run_id)
    landed_df, get_landed_count = observe_row_count(landed_run.records())
    typed_df = _add_server_column(restore_types(landed_df, entity), entity)
    staged_parts = lake.warehouse.stage(typed_df, entity.run_label(run.run_id))
    loaded_count = staged_parts.read().count()
    if not landed_run.row_count == get_landed_count() == loaded_count:
        raise RowCountMismatchError(
            f"run {run.run_id} of {entity.name} extracted {landed_run.row_count} rows, "
            f"landed {get_landed_count()} and would load {loaded_count}"
        )
    with lake.warehouse.transaction(entity.target) as txn:
        if replace_table:
            _delete_server_rows(
                txn, entity, txn.table(entity.target, staged_parts.schema)
            )
        txn.put(entity.target, staged_parts)
        log_row_count(txn, entity, run, loaded_count)
    return loaded_count


def load_valid_records(lake: Lake, entity: Entity, run: Run) -> int:
    """Load one finished run, quarantine its invalid records, and return the loaded row count."""
    label = entity.run_label(run.run_id)
    validated_df = _add_server_column(
        validate_records(lake.landing.run(entity, run.run_id).records(), entity), entity
    )
    with lake.warehouse.transaction(entity.target) as txn:
        valid_parts, invalid_parts = stage_validated_records(
            lake.warehouse, validated_df, label
        )
        txn.put(entity.target, valid_parts, dropping=[label])
        txn.put(entity.quarantine, invalid_parts, dropping=[label])
        log_row_count(txn, entity, run, loaded_count := valid_parts.read().count())
    return loaded_count


def load_pending_runs(lake: Lake, entity: Entity, job: Run) -> dict[str, int]:
    """Load every finished run with no logged row count, and return the row counts by run id."""
    finished_df = literal_rows(
        lake.spark, zip(lake.landing.finished_runs(entity)), "run_id string"
    )
    pending_runs = (
        get_unlogged_runs(lake.warehouse, entity, finished_df)
        .orderBy("run_id")
        .toLocalIterator()
    )
    return {
        run_id: load_run(lake, entity, replace(job, run_id=run_id))
        for (run_id,) in pending_runs
    }


def get_prior_parts(warehouse: Warehouse, entity: Entity, run_id: str) -> Parts:
    """Return the target parts to resume from, excluding those of this run and of other servers."""
    target_parts = warehouse.table(entity.target, StructType())
    return target_parts.without(
        [*entity.other_servers(target_parts.labels), entity.run_label(run_id)]
    )


def read_server_rows(parts: Parts, entity: Entity) -> DataFrame:
    """Read the parts, filtering out rows from other servers, which imported parts may contain."""
    return parts.read().filter(_belongs_to_server(parts, entity))


def load_new_versions(
    lake: Lake,
    entity: Entity,
    run: Run,
    version_keys: Sequence[str],
    overlap_filter: Column,
) -> int:
    """Load a run's rows whose ``version_keys`` no other run has loaded from the same server.

    ``overlap_filter`` selects the target rows that could also be in this run. It prunes the
    target's files, so the cost scales with the size of the run rather than the table.
    """
    typed_df = _add_server_column(
        restore_types(lake.landing.run(entity, run.run_id).records(), entity), entity
    )
    label = entity.run_label(run.run_id)
    with lake.warehouse.transaction(entity.target) as txn:
        prior_parts = replace(
            get_prior_parts(lake.warehouse, entity, run.run_id), schema=typed_df.schema
        )
        existing_df = (
            read_server_rows(prior_parts, entity)
            .filter(overlap_filter)
            .select(*version_keys)
            .distinct()
        )
        new_df, get_row_count = observe_row_count(
            typed_df.join(existing_df, list(version_keys), "left_anti").select(
                *typed_df.columns
            )
        )
        txn.put(entity.target, lake.warehouse.stage(new_df, label))
        log_row_count(txn, entity, run, get_row_count())
    return get_row_count()


def stage_validated_records(
    warehouse: Warehouse, validated_df: DataFrame, label: str | Column
) -> tuple[Parts, Parts]:
    """Stage valid and invalid rows from ``validate_records`` in one pass to parse text only once."""
    route = F.when(F.col(REJECT_REASON).isNull(), "good").otherwise("bad")
    parts_by_route = warehouse.stage_routes(validated_df, route, label)
    quarantine_columns = [
        name
        for name in ("run_id", REJECT_REASON, REJECTED_RECORD)
        if name in validated_df.columns
    ]
    return parts_by_route["good"].drop(REJECT_REASON, REJECTED_RECORD), parts_by_route[
        "bad"
    ].select(*quarantine_columns)


def load_runs(
    warehouse: Warehouse,
    entity: Entity,
    run: Run,
    landed_df: DataFrame,
    all_or_nothing: bool = False,
    autocommit: bool = False,
) -> DataFrame:
    """Load the landed records of any number of runs in one pass, quarantining invalid records.

    With ``all_or_nothing``, a run with any invalid record is rejected entirely and no row count is
    logged. With ``autocommit``, rows and counts commit separately; ``get_unlogged_runs`` finds runs
    interrupted between the two commits. Returns ``good_records`` and ``bad_records`` per run.
    """
    landed_df = landed_df.hint("rebalance", "run_id") if entity.gather else landed_df
    with warehouse.transaction(entity.target, autocommit) as txn:
        validated_df = _add_server_column(validate_records(landed_df, entity), entity)
        valid_parts, invalid_parts = stage_validated_records(
            warehouse, validated_df, run_label_column(entity)
        )
        counts_df = _count_records_by_run(valid_parts, invalid_parts)
        rejected_labels = invalid_parts.labels if all_or_nothing else set()
        txn.put(entity.quarantine, invalid_parts, dropping=valid_parts.labels)
        txn.put(
            entity.target,
            valid_parts.without(rejected_labels),
            dropping=invalid_parts.labels - rejected_labels,
        )
        totals = (
            counts_df.filter("bad_records = 0") if all_or_nothing else counts_df
        ).withColumns(
            {"entity": F.lit(entity.name), "total_rows_loaded": F.col("good_records")}
        )
        log_row_counts(txn, entity.row_count_table, totals, run, entity.server)
    if rejected_labels:
        _log_rejected_runs(invalid_parts, entity)
    return counts_df


def quarantine_invalid_records(
    warehouse: Warehouse, entity: Entity, landed_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Quarantine invalid records and return their invalid values, without loading the target."""
    rejection_struct = F.struct("run_id", REJECT_REASON, REJECTED_RECORD)
    # Avoid a filter here: predicate pushdown would duplicate all the parsing expressions.
    rejections = F.when(F.col(REJECT_REASON).isNotNull(), F.array(rejection_struct))
    invalid_df = validate_records(landed_df, entity).select(F.inline(rejections))
    quarantined_df = warehouse.put(
        entity.quarantine, invalid_df, run_label_column(entity)
    ).read()
    return find_invalid_values(
        quarantined_df.select(f"{REJECTED_RECORD}.*"), entity, keep
    )


def get_unloaded_runs(
    warehouse: Warehouse, entity: Entity, landed_df: DataFrame
) -> DataFrame:
    """Return the landed records of runs that have no rows in the target."""
    target_parts = warehouse.table(entity.target, StructType())
    return (
        _exclude_existing_runs(target_parts.read(), landed_df)
        if target_parts.labels
        else landed_df
    )


def get_unlogged_runs(
    warehouse: Warehouse, entity: Entity, landed_df: DataFrame
) -> DataFrame:
    """Return the landed records of runs that have no logged row count."""
    with warehouse.transaction(entity.target) as txn:
        logged_df = read_logged_totals(txn, entity.row_count_table, entity.server)
    return _exclude_existing_runs(
        logged_df.filter(F.col("entity") == entity.name), landed_df
    )


def get_latest_jobs(landed_df: DataFrame) -> DataFrame:
    """Return each run's latest ``job_id`` and the count of ``superseded_records`` from other jobs.

    An interrupted job leaves partial output behind, and its retry lands the whole run again.
    """
    jobs_df = landed_df.groupBy("run_id", "job_id").agg(
        F.max("job_run_at").alias("started"), F.count("*").alias("records")
    )
    latest_job = F.max(F.struct("started", "job_id", "records"))
    return jobs_df.groupBy("run_id").agg(
        latest_job["job_id"].alias("job_id"),
        (F.sum("records") - latest_job["records"]).alias("superseded_records"),
    )


def drop_superseded_jobs(landed_df: DataFrame) -> DataFrame:
    """Keep only the records landed by each run's latest job."""
    latest_df = LookupTable(get_latest_jobs(landed_df)).join(
        landed_df, ["run_id", "job_id"], "left_semi"
    )
    return latest_df.select(*landed_df.columns)


def run_label_column(entity: Entity) -> Column:
    """Build a column that computes ``Entity.run_label`` from each row's ``run_id``."""
    return F.concat(F.lit(entity.run_label("")), "run_id")


def _belongs_to_server(parts: Parts, entity: Entity) -> Column:
    if entity.server_column not in parts.schema.names:
        return F.lit(True)
    return F.coalesce(named(entity.server_column) == entity.server, F.lit(True))


def _delete_server_rows(txn: Transaction, entity: Entity, target_parts: Parts) -> None:
    """Delete this server's rows from shared parts with a server column, and drop its other parts."""
    target_parts = target_parts.without(entity.other_servers(target_parts.labels))
    has_server_column = entity.server_column in target_parts.schema.names
    shared_labels = [
        label
        for label in target_parts.labels
        if has_server_column and not label.startswith(entity.run_label(""))
    ]
    txn.put(
        entity.target,
        target_parts.only([]),
        dropping=target_parts.without(shared_labels).labels,
    )
    is_server_row = _belongs_to_server(target_parts, entity)
    txn.delete(
        entity.target,
        target_parts.only(shared_labels),
        lambda df: df.withColumn(DELETE_FLAG, is_server_row),
    )


def _add_server_column(df: DataFrame, entity: Entity) -> DataFrame:
    column = entity.server_column
    return df.withColumn(column, F.lit(entity.server)) if column else df


def _exclude_existing_runs(table: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Exclude runs already in ``table``. The run id range filter skips the files of older runs."""
    min_run_id, max_run_id = landed_df.agg(F.min("run_id"), F.max("run_id")).first()
    existing_df = (
        table.select("run_id")
        .filter(F.col("run_id").between(min_run_id, max_run_id))
        .distinct()
    )
    return (
        LookupTable(existing_df)
        .join(landed_df, "run_id", "left_anti")
        .select(*map(named, landed_df.columns))
    )


def _count_records_by_run(valid_parts: Parts, invalid_parts: Parts) -> DataFrame:
    def read_with_flag(parts: Parts, is_valid: bool) -> DataFrame:
        return parts.read().select("run_id", F.lit(is_valid).alias("is_good"))

    return (
        read_with_flag(valid_parts, True)
        .unionByName(read_with_flag(invalid_parts, False))
        .groupBy("run_id")
        .agg(
            F.count_if("is_good").alias("good_records"),
            F.count_if(~F.col("is_good")).alias("bad_records"),
        )
    )


def _log_rejected_runs(invalid_parts: Parts, entity: Entity) -> None:
    invalid_values_df = find_invalid_values(
        invalid_parts.read().select(f"{REJECTED_RECORD}.*"), entity
    )
    examples_df = invalid_values_df.groupBy("run_id").agg(
        F.min(F.struct("column_name", "landed_value"))
    )
    for run_id, (column, value) in examples_df.take(len(invalid_parts.labels)):
        logger.error(
            "run %s of %s is refused: %s is %r", run_id, entity.name, column, value
        )

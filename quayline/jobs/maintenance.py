"""Table maintenance jobs: run rollback, deduplication and small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.errors import RowCountMismatchError
from quayline.frames import observe_row_count
from quayline.functions.times import week_start
from quayline.jobs.logs import log_rollback
from quayline.model import Entity
from quayline.operators.versions import without_copies
from quayline.sources.warehouse import DELETE_FLAG, PART_LABEL, Parts, Warehouse

# A few hundred megabytes of Parquet at a typical record size of a few hundred bytes.
ARCHIVE_FILE_ROWS = 4_000_000


def roll_back(warehouse: Warehouse, entity: Entity, run_id: str) -> DataFrame:
    """Delete a run's rows from an entity's table and return the deleted rows.

    The same transaction marks the run's row counts as rolled back. Only partitions containing the
    run are rewritten. A partition that holds only this run is dropped without moving any data.
    """
    table = entity.target
    in_run = F.col("run_id").eqNullSafe(run_id)
    with warehouse.transaction(warehouse.owner(table)) as txn:
        affected_parts = txn.delete(
            table, txn.table(table), lambda df: df.withColumn(DELETE_FLAG, in_run)
        )
        if affected_parts.labels:
            log_rollback(txn, entity, run_id)
    return affected_parts.read().filter(in_run)


def deduplicate_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Rewrite a table, dropping rows that duplicate an earlier row apart from lineage columns.

    Returns the retained rows, with the size of each duplicate group in ``copies``. Each row stays
    in its run's partition, so a retry of that run still overwrites it.
    """
    with warehouse.transaction(warehouse.owner(table)) as txn:
        deduped_df = without_copies(txn.table(table).labelled(), [PART_LABEL])
        staged_parts = warehouse.stage(
            deduped_df.hint("rebalance", PART_LABEL), F.col(PART_LABEL)
        )
        txn.replace(table, staged_parts.drop("copies"))
    return staged_parts.read()


def archive(
    warehouse: Warehouse,
    table: str,
    staged_df: DataFrame,
    rows_per_file: int = ARCHIVE_FILE_ROWS,
) -> None:
    """Compact staged records into an archive with a few large files per entity and week.

    Records whose ``record_id`` is already archived are not duplicated. Only weeks that receive
    records are rewritten, with large weeks split across tasks. Nothing is committed unless the
    output row count matches the input. Files target Spark's advisory partition size and are
    capped at ``rows_per_file`` records.
    """

    def stage_and_verify(df: DataFrame) -> Parts:
        rebalanced_df, expected_count = observe_row_count(
            df.hint("rebalance", "entity", "week_start")
        )
        parts = warehouse.stage(
            rebalanced_df, F.concat_ws("/", "entity", "week_start"), rows_per_file
        )
        if (actual_count := parts.read().count()) != expected_count():
            raise RowCountMismatchError(
                f"the archive would hold {actual_count} records instead of {expected_count()}"
            )
        return parts

    with warehouse.transaction(table) as txn:
        new_parts = stage_and_verify(
            staged_df.withColumn("week_start", week_start(F.col("landed_at")))
        )
        archived_parts = txn.table(table, new_parts.schema).only(new_parts.labels)
        txn.put(table, new_parts)
        if archived_parts.labels:
            incoming_df = new_parts.only(archived_parts.labels).read()
            retained_df = archived_parts.read().join(
                incoming_df, "record_id", "left_anti"
            )
            txn.put(table, stage_and_verify(incoming_df.unionByName(retained_df)))

"""Incremental loads from a staging area that holds JSON records for many entities.

Files from the same run can arrive days apart. Each load therefore logs the files it ingests in the
same transaction as their rows, and later loads skip files that are already in that log.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.errors import ColumnMismatchError
from quayline.frames import LookupTable, union_all
from quayline.functions.columns import named
from quayline.functions.json_text import record_as_variant
from quayline.jobs.load import stage_validated_records
from quayline.jobs.logs import log_row_counts, read_logged_totals
from quayline.model import Entity, Run
from quayline.operators.shaping import REJECT_REASON, REJECTED_RECORD
from quayline.operators.staged import validate_payloads
from quayline.session import run_concurrently
from quayline.sources.warehouse import Parts, Transaction, Warehouse

QUARANTINE_TABLE = "stage_quarantine"
LOADED_FILES_TABLE = "stage_files"
DEAD_LETTER_TABLE = "dead_letters"
COLUMN_MISMATCH_TABLE = "column_mismatches"

_RUN_KEY = ["entity", "run_id"]
_FILE_KEY = [*_RUN_KEY, "file_path"]
_METRIC_COLUMNS = ("rows_loaded", "rows_rejected", "null_values")


def require_matching_columns(warehouse: Warehouse, comparison_df: DataFrame) -> None:
    """Raise if the output of ``compare_file_columns`` has any verdict other than ``match``.

    All mismatches are persisted first. The error gives their count and all missing and extra columns.
    """
    mismatches_df = warehouse.replace(
        COLUMN_MISMATCH_TABLE, comparison_df.filter("verdict <> 'match'")
    ).read()

    def format_column_names(column: str) -> str:
        names_df = mismatches_df.select(
            F.explode(F.split(column, ",")).alias("name")
        ).filter("name <> ''")
        return ",".join(
            name for (name,) in names_df.distinct().orderBy("name").toLocalIterator()
        )

    if count := mismatches_df.count():
        raise ColumnMismatchError(
            f"{count} layouts of files do not match, with missing [{format_column_names('missing_columns')}] "
            f"and extra [{format_column_names('extra_columns')}]; the table {COLUMN_MISMATCH_TABLE} has them all"
        )


def load_entities(
    warehouse: Warehouse, entities: Sequence[Entity], run: Run, staged_df: DataFrame
) -> DataFrame:
    """Load each entity's valid records into its typed table and quarantine all other records.

    Staged data is first partitioned by entity, so it is scanned twice in total rather than once
    per entity. The entities are then loaded concurrently. Returns ``rows_loaded``,
    ``rows_rejected`` and ``null_values`` for every run to date.
    """
    label = uuid4().hex
    is_known_entity = F.col("entity").isin([entity.name for entity in entities])
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    with warehouse.transaction(LOADED_FILES_TABLE) as txn:
        new_df = _exclude_loaded_files(txn, LOADED_FILES_TABLE, staged_df)
        route = F.when(is_known_entity, F.col("entity")).otherwise("")
        parts_by_entity = warehouse.stage_routes(new_df, route, label)

        def validate_and_stage(entity: Entity) -> tuple[Parts, Parts]:
            validated_df = validate_payloads(
                parts_by_entity[entity.name].read(), entity
            )
            return stage_validated_records(
                warehouse, validated_df, f"{entity.name}/{label}"
            )

        staged_entities = [
            entity for entity in entities if entity.name in parts_by_entity
        ]
        rejected = [
            warehouse.stage(_reject_as_unlisted(parts_by_entity[""].read()), label)
        ]
        metric_dfs = []
        for entity, (valid_parts, invalid_parts) in zip(
            staged_entities, run_concurrently(validate_and_stage, staged_entities)
        ):
            txn.put(entity.target, valid_parts.drop("file_path"))
            rejected.append(invalid_parts)
            metric_dfs.append(_count_loaded(entity, valid_parts))
        for invalid_parts in rejected:
            txn.put(QUARANTINE_TABLE, invalid_parts)
            metric_dfs.append(_count_rejected(invalid_parts))

        file_metrics_df = union_all(metric_dfs).groupBy(*_FILE_KEY).agg(*sums)
        txn.put(LOADED_FILES_TABLE, warehouse.stage(file_metrics_df, label))
        report_df = txn.table(LOADED_FILES_TABLE).read().groupBy(*_RUN_KEY).agg(*sums)
        totals = report_df.withColumnRenamed("rows_loaded", "total_rows_loaded")
        count_table_cases = (
            F.when(F.col("entity") == e.name, e.row_count_table)
            for e in staged_entities
        )
        count_table = F.coalesce(*count_table_cases, F.lit(Entity.row_count_table))
        for table in {entity.row_count_table for entity in staged_entities} | {
            Entity.row_count_table
        }:
            _log_changed_totals(txn, table, totals.filter(count_table == table), run)
    return report_df


def load_raw(
    warehouse: Warehouse,
    table: str,
    run: Run,
    staged_df: DataFrame,
    audit_df: DataFrame,
) -> DataFrame:
    """Load parseable records into a semi-structured table and return counts per file and run to date.

    Runs of a staged entity that appear in ``audit_df`` but have no records are also reported, with
    a null ``file_path``.
    """
    label, file_log = uuid4().hex, f"{table}_files"
    with warehouse.transaction(table) as txn:
        parsed_df = _add_parsed_record(
            _exclude_loaded_files(txn, file_log, staged_df)
        ).drop("payload")
        route = F.when(F.col("record").isNull(), "unreadable").otherwise("loaded")
        parts_by_route = warehouse.stage_routes(parsed_df, route, label)
        txn.put(table, parts_by_route["loaded"])

        processed_df = union_all(
            parts_by_route[name].read().withColumn("is_loaded", F.lit(name == "loaded"))
            for name in ("loaded", "unreadable")
        )
        counts = (
            F.count("*").alias("rows_parsed"),
            F.count_if("is_loaded").alias("rows_loaded"),
        )
        txn.put(
            file_log,
            warehouse.stage(processed_df.groupBy(*_FILE_KEY).agg(*counts), label),
        )
        file_metrics_df = txn.table(file_log).read()
        staged_runs_df = file_metrics_df.groupBy(*_RUN_KEY).agg(
            F.sum("rows_loaded").alias("total_rows_loaded")
        )
        expected_runs_df = (
            audit_df.select(*_RUN_KEY)
            .distinct()
            .join(staged_runs_df, "entity", "left_semi")
        )
        totals = LookupTable(
            staged_runs_df.join(expected_runs_df, _RUN_KEY, "full").fillna(0)
        )
        _log_changed_totals(txn, Entity.row_count_table, totals.rows, run)
    empty_runs_df = totals.rows.join(staged_runs_df, _RUN_KEY, "left_anti")
    return (
        union_all(
            [totals.join(file_metrics_df, _RUN_KEY), empty_runs_df], fill_missing=True
        )
        .fillna(0)
        .withColumn("nothing_loaded", F.col("total_rows_loaded") == 0)
    )


def raw_table(entity: str) -> str:
    """Return the name of the table that ``route_records`` writes an entity's records to."""
    return f"raw_{entity}"


def route_records(
    txn: Transaction, staged_df: DataFrame, entities: Sequence[str], label: str
) -> None:
    """Route each record to its entity's raw table or the dead-letter table in a single pass."""
    reason = F.when(~F.col("entity").isin(list(entities)), "unknown_entity").when(
        F.col("record").isNull(), "unreadable"
    )
    is_dead_letter = F.col("reason").isNotNull()
    records_df = (
        _add_parsed_record(staged_df)
        .withColumn("reason", reason)
        .withColumn("payload", F.when(is_dead_letter, F.col("payload")))
        .withColumn("record", F.when(~is_dead_letter, F.col("record")))
    )
    table = F.when(is_dead_letter, DEAD_LETTER_TABLE).otherwise(
        F.concat(F.lit(raw_table("")), "entity")
    )
    parts_by_table = txn.warehouse.stage_routes(records_df, table, label)
    txn.put(DEAD_LETTER_TABLE, parts_by_table[DEAD_LETTER_TABLE].drop("record"))
    for name in map(raw_table, entities):
        if name in parts_by_table:
            txn.put(name, parts_by_table[name].drop("payload", "reason"))


def _add_parsed_record(staged_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into the variant column ``record``, which is null if parsing fails."""
    return staged_df.withColumn("record", record_as_variant(F.col("payload")))


def _exclude_loaded_files(
    txn: Transaction, file_log: str, staged_df: DataFrame
) -> DataFrame:
    if file_log not in txn.table_names:
        return staged_df
    new_df = LookupTable(txn.table(file_log).read().select(*_FILE_KEY)).join(
        staged_df, _FILE_KEY, "left_anti"
    )
    return new_df.select(*staged_df.columns)


def _log_changed_totals(
    txn: Transaction, table: str, totals: DataFrame, run: Run
) -> None:
    logged_df = read_logged_totals(txn, table)
    log_row_counts(
        txn, table, totals.join(logged_df, logged_df.columns, "left_anti"), run
    )


def _reject_as_unlisted(staged_df: DataFrame) -> DataFrame:
    reason = F.lit("no_column_list").alias(REJECT_REASON)
    return staged_df.select("run_id", reason, F.struct("*").alias(REJECTED_RECORD))


def _count_loaded(entity: Entity, valid_parts: Parts) -> DataFrame:
    data_columns = valid_parts.drop("run_id", "file_path").schema.names
    null_count = sum(named(name).isNull().cast("int") for name in data_columns)
    metrics_df = valid_parts.read().select(
        F.lit(entity.name), "run_id", "file_path", F.lit(1), F.lit(0), null_count
    )
    return metrics_df.toDF(*_FILE_KEY, *_METRIC_COLUMNS)


def _count_rejected(invalid_parts: Parts) -> DataFrame:
    file_key = (F.col(REJECTED_RECORD)[name] for name in _FILE_KEY)
    return (
        invalid_parts.read()
        .select(*file_key, F.lit(0), F.lit(1), F.lit(0))
        .toDF(*_FILE_KEY, *_METRIC_COLUMNS)
    )

"""Plans that reconcile the ledger warehouse with its source and repair discrepancies."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.jobs import maintenance, merge
from quayline.operators import comparison, key_ranges, lineage, profiles, versions
from quayline.plans.ledger import DEFAULT_TIME_WATERMARK, PAYMENTS, RUN
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake

_KEY = "payment_id"

# Lightweight checks compare only these columns, which are narrow and critical for accounting.
_CRITICAL_COLUMNS = ("account_id", "amount", "modified_at")


def _read_payment_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset["src_payments"], dataset["wh_payments"]


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments present in only the source or the target: pending, missed, or deleted at source."""
    return comparison.find_unmatched_keys(
        *_read_payment_tables(spark, data_dir), _KEY, ["tenant_db", "created_at"]
    )


def differing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with mismatched values and flag whether the next run will resolve them."""
    source_df, target_df = _read_payment_tables(spark, data_dir)
    return comparison.find_value_differences(
        source_df, target_df, _KEY, "modified_at", DEFAULT_TIME_WATERMARK
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts and amount totals per tenant and creation date."""
    source_df, target_df = _read_payment_tables(spark, data_dir)
    current_df = versions.get_current_rows(
        target_df, _KEY, ["tenant_db", "created_at", "amount"]
    )
    group_columns = [
        "tenant_db",
        F.col("created_at").cast("date").alias("created_date"),
    ]
    return comparison.compute_control_totals(
        source_df, current_df, group_columns, "amount"
    )


def chunk_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source and target checksums for each range of ten million payment keys."""
    return comparison.chunk_checksums(
        *_read_payment_tables(spark, data_dir), _KEY, width=10_000_000
    )


def mismatch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small key ranges that cover every mismatched payment and are cheap to re-extract."""
    source_df, target_df = _read_payment_tables(spark, data_dir)
    return key_ranges.mismatch_ranges(
        source_df, target_df, _KEY, _CRITICAL_COLUMNS, max_keys=64
    )


def spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's rate of missing or mismatched payments in a deterministic sample."""
    return comparison.compare_key_sample(
        *_read_payment_tables(spark, data_dir), _KEY, "tenant_db", _CRITICAL_COLUMNS
    )


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time windows that a backfill must cover to capture all missed changes."""
    return comparison.backfill_windows(
        *_read_payment_tables(spark, data_dir), _KEY, "modified_at"
    )


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payment column in the source and in the warehouse's current rows."""
    source_df, target_df = _read_payment_tables(spark, data_dir)
    current_df = versions.get_current_rows(target_df, _KEY, source_df.columns)
    return profiles.profile_columns({"source": source_df, "target": current_df})


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are referenced by payments or shipments but missing from the warehouse."""
    dataset = Dataset(spark, data_dir)
    child_dfs = {
        "payment_count": dataset["wh_payments"].withColumnRenamed(_KEY, "child_id"),
        "shipment_count": dataset["shipment_docs"].withColumnRenamed(
            "object_id", "child_id"
        ),
    }
    target_df = dataset["wh_accounts"]
    source_df = dataset["src_accounts"]
    return comparison.find_orphan_references(
        child_dfs, target_df, source_df, "account_id"
    )


def account_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Diff the source accounts against the loaded snapshot, then store and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    changes_df = comparison.diff_snapshots(
        dataset["src_accounts"], dataset["wh_accounts"], "account_id"
    )
    stored_df = warehouse.put("account_changes", changes_df, RUN.run_id).read()
    return stored_df.drop("old_values", "new_values")


def repair_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Synchronize a keyed table of the current payments with the source and return the table."""
    source_df, target_df = _read_payment_tables(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    table = merge.KeyedTable("payments_keyed", [_KEY])
    current_df = versions.get_current_rows(
        target_df, _KEY, [*source_df.columns, "run_id"]
    )
    table.fill(warehouse, merge.add_repair_columns(current_df))
    merge.repair_from_source(
        warehouse, table, source_df, replace(RUN, run_id="repair-1")
    )
    return warehouse.read(table.name)


def remove_double_loads(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rewrite the payments table without duplicates and return the remaining rows."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    warehouse.adopt(PAYMENTS.target, Dataset(spark, data_dir).path(PAYMENTS.target))
    return maintenance.deduplicate_table(warehouse, PAYMENTS.target)


def roll_back_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_id: str = "payments-20231219",
) -> DataFrame:
    """Roll back one run from the payments table and report the effect on each of its payments."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    warehouse.adopt(PAYMENTS.target, Dataset(spark, data_dir).path(PAYMENTS.target))
    removed_df = maintenance.roll_back(warehouse, PAYMENTS, run_id)
    remaining_df = warehouse.read(PAYMENTS.target)
    return lineage.compute_removal_effects(
        removed_df, remaining_df, _KEY, ["run_id", "status", "amount"]
    )


def payment_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store and return every payment version with its validity period (SCD Type 2)."""
    target_df = Dataset(spark, data_dir)["wh_payments"]
    history_df = versions.build_version_history(
        target_df, _KEY, ["account_id", "status", "amount"]
    )
    return (
        (lake or Lake.scratch(spark))
        .warehouse.replace("payment_history", history_df)
        .read()
    )


def payment_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of every payment extraction job from its audit row to the warehouse."""
    dataset = Dataset(spark, data_dir)
    audit_df = dataset["run_audit"].filter(F.col("entity") == PAYMENTS.name)
    return lineage.trace_jobs(
        audit_df, dataset["landed_payments"], dataset["wh_payments"], _KEY
    )

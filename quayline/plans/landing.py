"""Plans that write the ledger tables to the landing zone and validate the landed data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import read_configs
from quayline.frames import union_all
from quayline.functions.columns import zero_if_null
from quayline.functions.landed_text import column_list
from quayline.jobs.extract import extract, read_landed_run
from quayline.jobs.load import quarantine_invalid_records
from quayline.jobs.logs import write_audit_log
from quayline.jobs.stage import require_matching_columns
from quayline.model import LINEAGE_COLUMNS, Entity
from quayline.operators import shaping, staged
from quayline.operators.increments import ITERATION, Increment
from quayline.plans.ledger import ACCOUNTS, PAYMENTS, RUN, landed_payments
from quayline.session import run_concurrently
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake

# (table, ID column, text column) for each table that contains long text.
_LONG_TEXT_COLUMNS = (("documents", "doc_id", "text"), ("pages", "page_id", "html"))


def _land_table(
    dataset: Dataset, lake: Lake | None, table_name: str, file_type: str
) -> DataFrame:
    """Land a full table using a column list derived from its schema, and read it back."""
    source_df = dataset[table_name]
    entity = Entity(table_name, column_list(source_df.schema), file_type)
    return read_landed_run(
        extract(lake or Lake.scratch(dataset.spark), entity, RUN, source_df), entity
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land all customers as a single chunk and read them back with lineage columns."""
    return _land_table(Dataset(spark, data_dir), lake, "customer", "parquet")


def payments_as_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Round-trip all payments through CSV files."""
    landed_df = _land_table(Dataset(spark, data_dir), lake, "src_payments", "csv")
    return landed_df.drop(*LINEAGE_COLUMNS, ITERATION)


def events_as_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Round-trip all events through JSON files."""
    return _land_table(Dataset(spark, data_dir), lake, "events", "json").drop(
        *LINEAGE_COLUMNS, ITERATION
    )


def lines_as_parquet(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Round-trip all order lines through Parquet files that store every column as a string."""
    landed_df = _land_table(Dataset(spark, data_dir), lake, "lineitem", "parquet")
    return landed_df.drop(*LINEAGE_COLUMNS, ITERATION)


def long_text_as_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Round-trip documents and web pages through CSV and return each text's length and hash."""
    dataset, lake = Dataset(spark, data_dir), lake or Lake.scratch(spark)

    def land_and_hash_text(table_spec: tuple[str, str, str]) -> DataFrame:
        table_name, id_column, text_column = table_spec
        return _land_table(dataset, lake, table_name, "csv").select(
            F.lit(table_name).alias("source_table"),
            F.col(id_column).alias("row_id"),
            F.length(text_column).cast("bigint").alias("char_count"),
            F.sha2(text_column, 256).alias("text_sha256"),
        )

    return union_all(run_concurrently(land_and_hash_text, _LONG_TEXT_COLUMNS))


def payment_chunks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land all payments in 24 key-range chunks and return each chunk's row count and key range.

    Empty chunks have no partition directory and are omitted.
    """
    payments_df = Dataset(spark, data_dir)["src_payments"]
    min_key, max_key = payments_df.agg(
        *(zero_if_null(agg_fn("payment_id")) for agg_fn in (F.min, F.max))
    ).first()
    chunked_df = Increment(min_key - 1, max_key, (max_key - min_key) // 24 + 1).take(
        payments_df, "payment_id"
    )
    return (
        read_landed_run(
            extract(lake or Lake.scratch(spark), PAYMENTS, RUN, chunked_df), PAYMENTS
        )
        .groupBy("run_id", ITERATION)
        .agg(
            F.count("*").alias("row_count"),
            F.min("payment_id").alias("min_payment_id"),
            F.max("payment_id").alias("max_payment_id"),
        )
    )


def stamped_accounts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a job's audit row and return the accounts with lineage columns that reference it."""
    write_audit_log((lake or Lake.scratch(spark)).warehouse, ACCOUNTS, RUN)
    accounts_df = shaping.add_lineage(Dataset(spark, data_dir)["src_accounts"], RUN)
    return accounts_df.select(*ACCOUNTS.columns, *LINEAGE_COLUMNS)


def encoded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with every value encoded as a string in the landing format."""
    return shaping.encode(Dataset(spark, data_dir)["src_accounts"])


def decoded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every landed payment to its declared types and list any malformed columns."""
    landed_df = landed_payments(Dataset(spark, data_dir))
    validated_df = shaping.validate_records(
        landed_df, replace(PAYMENTS, key=None), keep=["record_id"]
    )
    return validated_df.drop(shaping.REJECTED_RECORD)


def malformed_values(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine invalid landed payments and return the values that failed validation."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    landed_df = landed_payments(Dataset(spark, data_dir))
    return quarantine_invalid_records(
        warehouse, PAYMENTS, landed_df, keep=["record_id"]
    )


def _read_column_lists(dataset: Dataset) -> staged.ColumnLists:
    configs = read_configs(dataset["entity_configs"])
    return {config.name: config.column_list for config in configs if config.column_list}


def staged_file_columns(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, strict: bool = False
) -> DataFrame:
    """Compare each staged file's columns with its entity config. If ``strict``, fail on a mismatch."""
    dataset = Dataset(spark, data_dir)
    comparison_df = staged.compare_file_columns(
        dataset["staged_records"], _read_column_lists(dataset)
    )
    if strict:
        require_matching_columns((lake or Lake.scratch(spark)).warehouse, comparison_df)
    return comparison_df


def staged_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per entity: each staged field's first and last occurrence and inferred type."""
    dataset = Dataset(spark, data_dir)
    return staged.detect_schema_drift(
        dataset["staged_records"], _read_column_lists(dataset)
    )

"""Plans that load the ledger warehouse. Targets are seeded from the matching dataset tables."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import EntityConfig, SqlStep, read_configs
from quayline.frames import LookupTable, literal_rows, union_all
from quayline.functions.columns import money_sum, zero_if_null
from quayline.functions.landed_text import column_list
from quayline.jobs import ingest, load, stage
from quayline.jobs.configured_extract import Extraction
from quayline.jobs.configured_load import load_entity
from quayline.jobs.extract import extract
from quayline.jobs.merge import KeyedTable, upsert
from quayline.jobs.sql_steps import persisted_result, transform
from quayline.model import Entity
from quayline.operators.versions import LOAD_ORDER
from quayline.plans.ledger import (
    ACCOUNTS,
    DEFAULT_KEY_WATERMARK,
    DEFAULT_TIME_WATERMARK,
    PAYMENTS,
    RUN,
    landed_payments,
)
from quayline.session import run_concurrently
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake
from quayline.sources.sql import SparkSql

KEY_CURSOR = ingest.Cursor(
    "payment_id", DEFAULT_KEY_WATERMARK, size=500_000_000, offset=6_000_000_000
)

# Aggregate by account before the join to avoid skew: a few accounts have most of the payments.
PAYMENT_SUMMARY_STEPS = (
    SqlStep(
        1,
        """SELECT newest.*
           FROM (SELECT max_by(struct(*), struct(job_run_at, job_id)) AS newest
                 FROM IDENTIFIER(:payments_table) GROUP BY payment_id)""",
        into="{current_table}",
        counted=True,
    ),
    SqlStep(
        2,
        """WITH by_account AS (
               SELECT account_id, trunc(CAST(created_at AS DATE), 'MONTH') AS created_month, status,
                      count(*) AS payments, sum(CAST(amount AS DECIMAL(28, 2))) AS amount
               FROM IDENTIFIER(:current_table) GROUP BY ALL)
           SELECT country, created_month, status,
                  sum(payments) AS payment_count, sum(amount) AS amount_total,
                  CAST(:total_rows_loaded AS BIGINT) AS total_rows_loaded, :RUN_ID AS run_id
           FROM by_account LEFT JOIN IDENTIFIER(:accounts_table) USING (account_id)
           GROUP BY country, created_month, status""",
        into="{summary_table}",
    ),
)

COUNTRY_TURNOVER_STEPS = (
    SqlStep(
        1,
        """CREATE TEMPORARY VIEW turnover AS
           SELECT account_id, count(*) AS payment_count,
                  sum(CAST(amount AS DECIMAL(28, 2))) AS amount_total
           FROM {payments_table:name} WHERE status = '{status}' GROUP BY account_id""",
    ),
    SqlStep(
        2,
        """SELECT account_id, holder_name, payment_count, amount_total
           FROM {accounts_table:name} JOIN turnover USING (account_id)
           WHERE country = '{country}'""",
    ),
)

# Standard delete-and-insert upsert: delete rows matching the incoming keys, then insert the run.
DELETE_AND_INSERT_CONFIG = {
    "source": {
        "extraction_type": "incremental",
        "output_file_type": "parquet",
        "chunk": {"size": 7, "max_source_watermark_offset": 35},
        "extraction_steps": [{"statement": """SELECT * FROM src_payments
                                WHERE modified_at > '{lower_watermark_value}'
                                  AND modified_at <= '{upper_watermark_value}'"""}],
    },
    "watermark_start": {
        "statement": "SELECT max(modified_at) FROM wh_payments",
        "type": "datetime",
        "default": str(DEFAULT_TIME_WATERMARK),
    },
    "target": {
        "target_table": "payments_upserted",
        "target_column_list": PAYMENTS.columns,
        "load_steps": [
            {
                "statement": """DELETE FROM {target_table} WHERE payment_id IN
                                (SELECT CAST(PAYMENT_ID AS BIGINT) FROM {landed_files})"""
            },
            {
                "statement": """INSERT INTO {target_table}
                                SELECT {variant_target_columns}, RUN_ID, JOB_ID,
                                       CAST(JOB_RUN_AT AS TIMESTAMP)
                                FROM {landed_files}""",
                "check_rows_loaded": True,
            },
        ],
    },
}


def _seed_lake(dataset: Dataset, lake: Lake | None, entity: Entity) -> Lake:
    lake = lake or Lake.scratch(dataset.spark)
    lake.warehouse.adopt(entity.target, dataset.path(entity.target))
    return lake


def append_landed_runs(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append the landed runs that have not been loaded yet and return the full payments table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _seed_lake(dataset, lake, PAYMENTS).warehouse
    new_runs_df = load.get_unloaded_runs(warehouse, PAYMENTS, landed_payments(dataset))
    load.load_runs(warehouse, PAYMENTS, RUN, new_runs_df)
    return warehouse.read(PAYMENTS.target)


def replace_accounts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land an accounts snapshot, overwrite the warehouse table with it, and return the table."""
    dataset = Dataset(spark, data_dir)
    entity = replace(ACCOUNTS, file_type="json")
    lake = _seed_lake(dataset, lake, entity)
    extract(lake, entity, RUN, dataset["src_accounts"])
    load.load_run(lake, entity, RUN, replace_table=True)
    return lake.warehouse.read(entity.target)


def first_order_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land all orders, run the initial load into a new table, and return the table."""
    orders_df = Dataset(spark, data_dir)["orders"]
    lake = lake or Lake.scratch(spark)
    entity = Entity("orders", column_list(orders_df.schema), key="o_orderkey")
    extract(lake, entity, RUN, orders_df)
    load.load_run(lake, entity, RUN)
    return lake.warehouse.read(entity.target)


def merge_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the landed payments into a table of each payment's latest version, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    order_columns = ("modified_at", *LOAD_ORDER, "record_id")
    table = KeyedTable("payments_latest", ["payment_id"], order_columns)
    table.fill(
        warehouse,
        dataset["wh_payments"].withColumn("record_id", F.lit(None).cast("bigint")),
    )
    upsert(
        warehouse, table, PAYMENTS, RUN, landed_payments(dataset), keep=["record_id"]
    )
    return warehouse.read(table.name).drop("record_id")


def upsert_by_steps(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replace all stored versions of the changed payments using SQL steps, in a single commit."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    config = EntityConfig(PAYMENTS.name, DELETE_AND_INSERT_CONFIG)
    engine = SparkSql(spark, dataset.views())
    target_table = config.target_entity().target
    lake.warehouse.adopt(target_table, dataset.path("wh_payments"))
    Extraction(config, RUN, PAYMENTS.server, engine, engine).land_in(lake)
    load_entity(lake, config, RUN, PAYMENTS.server, engine)
    return lake.warehouse.read(target_table)


def load_clean_runs(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load only the landed runs with no invalid records and report the outcome of every run."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    landed_df = landed_payments(Dataset(spark, data_dir))
    run_counts_df = load.load_runs(
        warehouse, PAYMENTS, RUN, landed_df, all_or_nothing=True
    )
    target_stats_df = (
        warehouse.read(PAYMENTS.target)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("rows"),
            money_sum(F.col("amount")).alias("amount_in_target"),
        )
    )
    logged_counts_df = warehouse.read(PAYMENTS.row_count_table).filter(
        F.col("entity") == PAYMENTS.name
    )
    return (
        run_counts_df.join(target_stats_df, "run_id", "left")
        .join(logged_counts_df, "run_id", "left")
        .select(
            "run_id",
            (F.col("good_records") + F.col("bad_records")).alias("landed_records"),
            "bad_records",
            (F.col("bad_records") == 0).alias("committed"),
            zero_if_null("rows").alias("rows_in_target"),
            "amount_in_target",
            F.col("total_rows_loaded").alias("logged_rows"),
        )
    )


def load_staged_entities(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load staged records into a typed table per configured entity and return row counts per run."""
    dataset = Dataset(spark, data_dir)
    configs = read_configs(dataset["entity_configs"])
    entities = [config.target_entity() for config in configs if config.column_list]
    warehouse = (lake or Lake.scratch(spark)).warehouse
    return stage.load_entities(warehouse, entities, RUN, dataset["staged_records"])


def load_raw_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load staged records into one semi-structured table and return row counts per file and run."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    return stage.load_raw(
        warehouse, "raw_records", RUN, dataset["staged_records"], dataset["run_audit"]
    )


def ingest_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract, land, load and verify the next payment increment. Return counts and amounts by status."""
    dataset = Dataset(spark, data_dir)
    lake = _seed_lake(dataset, lake, PAYMENTS)
    ingest.ingest(lake, PAYMENTS, RUN, dataset["src_payments"], KEY_CURSOR)
    is_new = F.col("run_id") == RUN.run_id
    return (
        lake.warehouse.read(PAYMENTS.target)
        .groupBy("status")
        .agg(
            F.count_if(~is_new).alias("rows_before"),
            F.count_if(is_new).alias("rows_loaded"),
            money_sum(F.when(is_new, F.col("amount"))).alias("amount_loaded"),
            F.max("payment_id").alias("max_payment_id"),
        )
    )


def consolidate_servers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest payments and accounts from all servers into shared targets and return per-server counts.

    The catalog maps each tenant to its source server. Payments resume from each server's own
    maximum key, and a server's accounts overwrite only the rows previously loaded from it.
    """
    dataset, lake = Dataset(spark, data_dir), lake or Lake.scratch(spark)
    warehouse = lake.warehouse
    server_column = "source_server"
    tenant_groups = (
        dataset["check_catalog"]
        .filter("table_type = 'source'")
        .groupBy("database_name")
    )
    server_lookup = LookupTable(
        tenant_groups.agg(F.min("server_name")).toDF("tenant_db", server_column)
    )

    def add_server_column(df: DataFrame) -> DataFrame:
        source_server = F.coalesce(server_column, F.lit("unassigned")).alias(
            server_column
        )
        return server_lookup.join(df, "tenant_db", "left").select(
            *df.columns, source_server
        )

    def consolidate_entity(job: tuple[Entity, ingest.Cursor | None]) -> DataFrame:
        entity = replace(job[0], server_column=server_column)
        cursor = job[1]
        existing_df = add_server_column(dataset[entity.target])
        ingest.create_shared_target(warehouse, entity, existing_df)
        counts_before = dict(existing_df.groupBy(server_column).count().collect())
        # Partition the source in a single pass so that each server's job reads only its own rows.
        partitions = warehouse.stage(
            add_server_column(dataset[f"src_{entity.name}"]), F.col(server_column)
        ).drop(server_column)
        sources = {
            server: partitions.only([server]).read()
            for server in partitions.labels | counts_before.keys()
        }
        results = [
            (
                entity.name,
                server,
                result.start,
                counts_before.get(server, 0),
                result.rows_loaded,
            )
            for server, result in ingest.ingest_servers(
                lake, entity, RUN, sources, cursor
            ).items()
        ]
        metrics_ddl = "start_watermark bigint, rows_before bigint, rows_loaded bigint"
        report_df = literal_rows(
            spark, results, f"entity string, {server_column} string, {metrics_ddl}"
        )
        target_stats = warehouse.read(entity.target).groupBy(server_column)
        target_stats = target_stats.agg(
            F.count("*").alias("rows"), F.max(entity.key).alias("max_key")
        )
        rows_after = zero_if_null("rows").alias("rows_after")
        return report_df.join(target_stats, server_column, "left").select(
            *report_df.columns, rows_after, "max_key"
        )

    return union_all(
        run_concurrently(consolidate_entity, [(PAYMENTS, KEY_CURSOR), (ACCOUNTS, None)])
    )


def ingest_late_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest with a two-week lookback from the watermark and return the newly loaded versions."""
    dataset = Dataset(spark, data_dir)
    lake = _seed_lake(dataset, lake, PAYMENTS)
    cursor = ingest.Cursor(
        "modified_at", DEFAULT_TIME_WATERMARK, size=7, offset=timedelta.max.days
    )
    loaded_df = ingest.ingest_with_lookback(
        lake, PAYMENTS, RUN, dataset["src_payments"], cursor, timedelta(days=14)
    )
    return loaded_df.select(
        "payment_id", "status", "amount", "modified_at", "iteration", "was_late"
    )


def catch_up_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run small key-based incremental loads until one loads no rows, and return one row per run."""
    dataset = Dataset(spark, data_dir)
    lake = _seed_lake(dataset, lake, PAYMENTS)
    cursor = ingest.Cursor(
        "payment_id", DEFAULT_KEY_WATERMARK, size=100_000_000, offset=300_000_000
    )
    return ingest.ingest_until_caught_up(
        lake, PAYMENTS, RUN, dataset["src_payments"], cursor
    )


def payment_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the current payments and their summary by country, month and status with SQL."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    views = Dataset(spark, data_dir).views("wh_payments", "wh_accounts")
    params = {
        "payments_table": "wh_payments",
        "accounts_table": "wh_accounts",
        "current_table": "payments_current",
        "summary_table": "payment_summary",
        "RUN_ID": RUN.run_id,
    }
    with warehouse.transaction(params["summary_table"]) as transaction:
        transform(transaction, RUN.run_id, PAYMENT_SUMMARY_STEPS, views, params)
    return warehouse.read(params["summary_table"])


def country_turnover(
    spark: SparkSession, data_dir: str, country: str = "XA", status: str = "settled"
) -> DataFrame:
    """Sum payments per account for the given country and status using templated SQL steps."""
    engine = SparkSql(
        spark, Dataset(spark, data_dir).views("src_payments", "src_accounts")
    )
    tables = {"payments_table": "src_payments", "accounts_table": "src_accounts"}
    params = {**tables, "country": country, "status": status}
    return persisted_result(engine, COUNTRY_TURNOVER_STEPS, params)

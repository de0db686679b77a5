"""Plans for extracting the ledger's relational tables and reporting backlogs and key gaps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayline.config import NOT_SET, Overrides, SqlStep, read_configs
from quayline.jobs.configured_extract import extract_entities
from quayline.jobs.extract import extract, extract_sources, read_landed_run
from quayline.jobs.ingest import Cursor
from quayline.jobs.logs import build_sql_parameters
from quayline.jobs.sql_steps import persisted_result
from quayline.model import Entity
from quayline.operators.increments import (
    Increment,
    SourceIncrements,
    compute_backlog,
    get_source_watermarks,
)
from quayline.operators.key_ranges import find_key_gaps
from quayline.plans.ledger import (
    ACCOUNTS,
    DEFAULT_KEY_WATERMARK,
    DEFAULT_TIME_WATERMARK,
    PAYMENTS,
    RUN,
    SOURCE_SERVER,
)
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake
from quayline.sources.sql import SparkSql

KEY_CURSOR = Cursor(
    "payment_id", DEFAULT_KEY_WATERMARK, size=100_000_000, offset=1_450_000_000
)
CHANGE_TIME_CURSOR = Cursor("modified_at", DEFAULT_TIME_WATERMARK, size=3, offset=30)

SEGMENT_ORDERS = Entity(
    "segment_orders",
    {
        "order_key": "bigint",
        "customer_name": "string",
        "order_date": "timestamp",
        "line_count": "bigint",
        "last_ship_date": "timestamp",
    },
)

SEGMENT_ORDER_STEPS = (
    SqlStep(
        1,
        """CREATE TEMPORARY VIEW segment_customers AS
           SELECT c_custkey, c_name FROM customer WHERE c_mktsegment = :CONFIG_PARAMETER_01""",
    ),
    SqlStep(
        2,
        """CREATE TEMPORARY VIEW order_lines AS
           SELECT l_orderkey, count(*) AS line_count, max(l_shipdate) AS last_ship_date
           FROM lineitem GROUP BY l_orderkey""",
    ),
    SqlStep(
        3,
        "CREATE OR REPLACE TEMPORARY VIEW segment_customers AS SELECT * FROM customer",
        enabled=False,
    ),
    SqlStep(
        4,
        """SELECT o_orderkey AS order_key, c_name AS customer_name, o_orderdate AS order_date,
                  coalesce(line_count, 0) AS line_count, last_ship_date
           FROM orders
           JOIN segment_customers ON c_custkey = o_custkey
           LEFT JOIN order_lines ON l_orderkey = o_orderkey""",
        persist=True,
    ),
)


def account_snapshot(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract all accounts to CSV with lineage and an audit row, and read back the typed rows."""
    entity = replace(ACCOUNTS, file_type="csv")
    accounts_df = Dataset(spark, data_dir)["src_accounts"]
    return read_landed_run(
        extract(lake or Lake.scratch(spark), entity, RUN, accounts_df), entity
    )


def new_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract payments above the warehouse's key watermark to Parquet and read them back."""
    return _extract_next_increment(Dataset(spark, data_dir), lake, PAYMENTS, KEY_CURSOR)


def changed_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract payments modified after the warehouse's time watermark to JSON and read them back."""
    entity = replace(PAYMENTS, file_type="json")
    return _extract_next_increment(
        Dataset(spark, data_dir), lake, entity, CHANGE_TIME_CURSOR
    )


def _extract_next_increment(
    dataset: Dataset, lake: Lake | None, entity: Entity, cursor: Cursor
) -> DataFrame:
    increment = cursor.increment(cursor.watermark(dataset["wh_payments"]), RUN.clock)
    increment_df = increment.take(dataset["src_payments"], cursor.column)
    return read_landed_run(
        extract(lake or Lake.scratch(dataset.spark), entity, RUN, increment_df), entity
    )


def backfill_payments(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    start: str = "2023-12-05 00:00:00",
    days: str = "45",
) -> DataFrame:
    """Backfill a date range to CSV in weekly chunks, ignoring the warehouse's watermark."""
    overrides = Overrides.parse(start, "datetime", NOT_SET, days)
    entity = replace(PAYMENTS, file_type="csv")
    run = replace(RUN, run_id="backfill-1")
    increment = Increment.after(overrides.start, 7, overrides.offset, run.clock)
    increment_df = increment.take(
        Dataset(spark, data_dir)["src_payments"], "modified_at"
    )
    return read_landed_run(
        extract(lake or Lake.scratch(spark), entity, run, increment_df), entity
    )


def configured_entities(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract each ledger entity using its stored config and report the outcomes."""
    dataset = Dataset(spark, data_dir)
    views = dataset.views("src_payments", "src_accounts", "wh_payments")
    configs = read_configs(dataset["entity_configs"])
    return extract_entities(
        lake or Lake.scratch(spark),
        (config for config in configs if config.source.get("system") == "ledger"),
        RUN,
        SOURCE_SERVER,
        lambda: SparkSql(spark, views),
    )


def tenant_increments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract changed payments using per-tenant watermarks and list all chunks."""
    dataset = Dataset(spark, data_dir)
    payments_df = dataset["src_payments"]
    watermarks = get_source_watermarks(
        payments_df,
        dataset["wh_payments"],
        "tenant_db",
        "modified_at",
        DEFAULT_TIME_WATERMARK,
    )
    increments = SourceIncrements(
        watermarks, "tenant_db", size=6, offset=20, clock=RUN.clock
    )
    lake = lake or Lake.scratch(spark)
    return extract_sources(lake, PAYMENTS, RUN, payments_df, "modified_at", increments)


def segment_orders(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    segment: str = "BUILDING",
) -> DataFrame:
    """Extract one market segment's orders using SQL steps and read them back."""
    config_parameters = {"CONFIG_PARAMETER_01": segment}
    engine = SparkSql(
        spark, Dataset(spark, data_dir).views("customer", "orders", "lineitem")
    )
    sql_parameters = build_sql_parameters(SEGMENT_ORDERS, RUN, config_parameters)
    orders_df = persisted_result(engine, SEGMENT_ORDER_STEPS, sql_parameters)
    landed_run = extract(
        lake or Lake.scratch(spark), SEGMENT_ORDERS, RUN, orders_df, config_parameters
    )
    return read_landed_run(landed_run, SEGMENT_ORDERS).select(*SEGMENT_ORDERS.columns)


def tenant_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's key and time watermarks, with counts of payments pending extraction."""
    dataset = Dataset(spark, data_dir)
    defaults = {
        "payment_id": DEFAULT_KEY_WATERMARK,
        "modified_at": DEFAULT_TIME_WATERMARK,
    }
    return compute_backlog(
        dataset["src_payments"],
        dataset["wh_payments"],
        "tenant_db",
        *defaults,
        defaults,
    )


def payment_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the payment keys and flag those that would stall a key-based extraction."""
    max_key_span = KEY_CURSOR.increment(0, RUN.clock).end
    return find_key_gaps(
        Dataset(spark, data_dir)["src_payments"],
        "payment_id",
        factor=5,
        reach=max_key_span,
    )

"""Approximate statistics on ledger payments, for sizing extractions and checking the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.functions.times import SECOND, elapsed
from quayline.operators import sketches
from quayline.operators.key_filter import KeyFilter
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payments and accounts in source and target, by creation date and overall."""
    dataset = Dataset(spark, data_dir)
    period = F.coalesce(
        F.col("created_at").cast("date").cast("string"), F.lit("undated")
    )
    combined_df = union_all(
        dataset[table].select(
            F.lit(side).alias("side"),
            period.alias("period"),
            "payment_id",
            "account_id",
        )
        for side, table in (("source", "src_payments"), ("target", "wh_payments"))
    )
    columns_by_alias = {
        "payment_estimate": "payment_id",
        "account_estimate": "account_id",
    }
    return sketches.estimate_distinct_counts(
        combined_df, ["side"], "period", columns_by_alias
    )


def chunk_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key bounds that split the source payments into 32 chunks of roughly equal size."""
    return sketches.estimate_chunk_bounds(
        Dataset(spark, data_dir)["src_payments"], "payment_id", chunks=32
    )


def extraction_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 lag between modification and extraction for each tenant."""
    lag = elapsed(F.col("modified_at"), F.col("job_run_at"), SECOND).alias(
        "lag_seconds"
    )
    lags_df = Dataset(spark, data_dir)["wh_payments"].select("tenant_db", lag)
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return sketches.estimate_quantiles(lags_df, ["tenant_db"], "lag_seconds", quantiles)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts and tenants have at least 0.5% of all payments."""
    payments_df = Dataset(spark, data_dir)["src_payments"]
    return sketches.estimate_frequent_values(
        payments_df, ["account_id", "tenant_db"], share=0.005
    )


def missing_keys(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find payments absent from the warehouse using a stored key filter, which may miss a few."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    key_filter = KeyFilter.of(dataset["wh_payments"], "payment_id")
    stored_filter = KeyFilter(
        warehouse.replace("payment_key_filter", key_filter.blocks).read()
    )
    return stored_filter.absent(
        dataset["src_payments"].select("payment_id", "tenant_db"), "payment_id"
    )

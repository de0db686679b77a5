"""Plans for running the ledger's health check and reporting on its measurement log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.jobs import stale_risk
from quayline.jobs.extract import read_landed_run
from quayline.jobs.health import PROBES, HealthCheck
from quayline.jobs.probes import SharedTableProber, StatementProber
from quayline.operators import health, health_trends
from quayline.operators.replication import compute_replication_delays
from quayline.plans.ledger import AS_OF, RUN, SOURCE_SERVER, TARGET_SERVER
from quayline.sources.dataset import Dataset
from quayline.sources.lake import Lake
from quayline.sources.sql import SparkSql

REPORT_SERVER = "erp-reports"

# Models are trained on readings before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 1, 17)

_SOURCE_TABLES = ("src_payments", "src_accounts")
_TARGET_TABLES = ("wh_payments", "wh_accounts")


def _build_health_check(dataset: Dataset, fail_on_alarm: bool = False) -> HealthCheck:
    return HealthCheck(dataset["check_catalog"], TARGET_SERVER, fail_on_alarm)


def _build_tenant_prober(
    dataset: Dataset, tables: tuple[str, ...]
) -> SharedTableProber:
    return SharedTableProber(
        {name: dataset[name] for name in tables}, "tenant_db", "modified_at"
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["measurement_log"]


def _read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_log(spark, data_dir), Dataset(spark, data_dir)["check_catalog"]


def health_check(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    fail_on_alarm: bool = False,
) -> DataFrame:
    """Probe all sources and targets and return the results written to the alert history."""
    dataset = Dataset(spark, data_dir)
    prober = _build_tenant_prober(dataset, (*_SOURCE_TABLES, *_TARGET_TABLES))
    return (
        _build_health_check(dataset, fail_on_alarm)
        .run(lake or Lake.scratch(spark), RUN, prober, prober)
        .results
    )


def due_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog entries to probe: enabled sources and all targets on the target server."""
    catalog_df = Dataset(spark, data_dir)["check_catalog"]
    entries_df = health.get_source_entries(catalog_df).union(
        health.target_entries(catalog_df, TARGET_SERVER)
    )
    table_name = health.full_table_name().alias("table_name")
    return entries_df.select(
        "table_id", "table_type", "server_name", table_name, "sql_statement"
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and last modified time of each monitored source table on all servers."""
    dataset = Dataset(spark, data_dir)
    return _build_tenant_prober(dataset, _SOURCE_TABLES)(
        health.get_source_entries(dataset["check_catalog"])
    )


def land_source_probes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Probe the monitored tables on one source server, land the readings and read them back."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    prober = _build_tenant_prober(dataset, _SOURCE_TABLES)
    landed_run = _build_health_check(dataset).extract_sources(
        lake, RUN, prober, SOURCE_SERVER
    )
    return read_landed_run(landed_run, PROBES).drop("iteration")


def land_custom_probes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the report server's custom SQL probes, land the readings and flag failed probes."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    check = _build_health_check(dataset)
    prober = StatementProber(SparkSql(spark, dataset.views(*_SOURCE_TABLES)))
    readings_df = read_landed_run(
        check.extract_sources(lake, RUN, prober, REPORT_SERVER), PROBES
    )
    return (
        health.get_source_entries(check.catalog, REPORT_SERVER)
        .join(readings_df.drop("table_name"), "table_id", "left")
        .select(
            "table_id",
            health.full_table_name().alias("table_name"),
            F.when(F.col("run_id").isNull(), "failed")
            .otherwise("measured")
            .alias("outcome"),
            "total",
            "max_datetime",
        )
    )


def log_target_probes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Probe the monitored warehouse tables and return the rows added to the measurement log."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    check = _build_health_check(dataset)
    warehouse.adopt(check.log_table, dataset.path("measurement_log"))
    return check.log_targets(
        warehouse, RUN, _build_tenant_prober(dataset, _TARGET_TABLES)
    )


def past_results(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the alert history for all logged runs and return the stored results."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    return (
        _build_health_check(dataset)
        .save_results(warehouse, dataset["measurement_log"])
        .read()
    )


def past_alarms(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    fail_on_alarm: bool = False,
) -> DataFrame:
    """Build the alert history for all logged runs and return its alarms."""
    dataset = Dataset(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    return (
        _build_health_check(dataset, fail_on_alarm)
        .evaluate(warehouse, dataset["measurement_log"])
        .alarms
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each table and environment."""
    return health.get_latest_readings(_read_log(spark, data_dir), AS_OF)


def row_count_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts for each run."""
    return health.evaluate_checks(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    ).select(
        "run_id",
        "tgt_table_id",
        "src_row_count",
        "tgt_row_count",
        "row_count_threshold_percent",
        "row_count_difference_percentage",
        "row_count_alarm",
    )


def freshness_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each target's freshness per run, based on the age of its latest row."""
    return health.evaluate_checks(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    ).select(
        "run_id",
        "tgt_table_id",
        "health_check_datetime",
        "tgt_max_datetime",
        "data_freshness_threshold",
        "data_freshness_difference_minutes",
        "minutes_behind_source",
        "data_freshness_alarm",
    )


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog targets that were compared with their sources in each run."""
    return health.compute_coverage(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    )


def unmeasured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog targets that each run did not compare, with the reason."""
    return health.find_unmeasured_entries(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive row count alarms into incidents with a start, length and recovery time."""
    return health_trends.alarm_episodes(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    )


def weekly_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse freshness by database and week, with subtotals."""
    return health_trends.weekly_freshness(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    )


def warehouse_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replication lag from each source reading to the first caught-up warehouse reading."""
    return compute_replication_delays(_read_log(spark, data_dir), TARGET_SERVER)


def count_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect purges, stalled loads and duplicate loads from row count changes between checks."""
    return health_trends.count_movements(_read_log(spark, data_dir), TARGET_SERVER)


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source table's daily growth and forecast its row count in 30 days."""
    return health_trends.growth_forecast(
        _read_log(spark, data_dir), TARGET_SERVER, AS_OF, days=30
    )


def learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a freshness threshold to each table's history and evaluate it on holdout readings."""
    return health_trends.learned_thresholds(
        _read_log(spark, data_dir), TARGET_SERVER, HOLDOUT_START
    )


def staleness_risk(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a model on earlier readings and score the staleness risk of each holdout reading."""
    lake = lake or Lake.scratch(spark)
    examples_df = stale_risk.build_training_examples(
        *_read_log_and_catalog(spark, data_dir), TARGET_SERVER
    )
    model_path = lake.new_model_path("stale_risk")
    scores_df = stale_risk.train_and_score(
        lake.warehouse, examples_df, HOLDOUT_START, model_path
    )
    return scores_df.select("table_id", "job_id", "is_stale", "risk")

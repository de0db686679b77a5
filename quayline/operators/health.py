"""Health checks: collect metrics for monitored tables and reconcile each target with its source.

The check catalog has one entry per monitored table and side (source or target). Both entries
share a ``table_id``, and the target entry holds the thresholds. The measurement log has one
reading (row count ``total`` and latest timestamp ``max_datetime``) per job and table. A reading
whose ``environment`` is the target server belongs to the target; all others belong to the source.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import LookupTable, shuffle_partitions, union_all
from quayline.functions.columns import zero_if_null
from quayline.functions.times import MINUTE, elapsed, timestamp_literal
from quayline.operators.versions import newest

READING_ORDER = ("log_datetime", "job_id")

ALERT_COLUMNS = (
    "health_check_datetime",
    "tgt_table_id",
    "tgt_table_name",
    "src_row_count",
    "tgt_row_count",
    "row_count_threshold_percent",
    "row_count_difference_percentage",
    "row_count_alarm",
    "tgt_max_datetime",
    "data_freshness_threshold",
    "data_freshness_difference_minutes",
    "data_freshness_alarm",
    "run_id",
)

_RUNS_PER_PAGE = 1000


def full_table_name() -> Column:
    """Return a catalog entry's fully qualified name, ``database.schema.table``."""
    return F.concat_ws(".", "database_name", "schema_name", "table_name")


def get_source_entries(catalog: DataFrame, server: str | None = None) -> DataFrame:
    """Return the enabled source entries, optionally filtered by server."""
    entries_df = catalog.filter((F.col("table_type") == "source") & F.col("enabled"))
    return (
        entries_df
        if server is None
        else entries_df.filter(F.col("server_name") == server)
    )


def target_entries(catalog: DataFrame, server: str) -> DataFrame:
    """Return a server's target entries, including disabled ones (reported as missing coverage)."""
    return catalog.filter(
        (F.col("table_type") == "target") & (F.col("server_name") == server)
    )


def measure_tables(
    entries_df: DataFrame,
    tables: Mapping[str, DataFrame],
    database: str,
    timestamp_col: str,
) -> DataFrame:
    """Compute the row count and latest timestamp for each entry whose table is in ``tables``.

    An entry covers the rows whose ``database`` column equals its ``database_name``. Each table is
    scanned once for all of its entries, reading only two columns.
    """
    metrics_df = union_all(
        df.groupBy(
            F.lit(name).alias("table_name"), F.col(database).alias("database_name")
        ).agg(F.count("*").alias("total"), F.max(timestamp_col).alias("max_datetime"))
        for name, df in tables.items()
    )
    return (
        entries_df.filter(F.col("table_name").isin(*tables))
        .join(metrics_df, ["table_name", "database_name"], "left")
        .select(
            "table_id",
            full_table_name().alias("table_name"),
            zero_if_null("total").alias("total"),
            "max_datetime",
            F.col("server_name").alias("environment"),
        )
    )


def get_latest_readings(log_df: DataFrame, clock: datetime) -> DataFrame:
    """Return the latest reading per table and environment, with ``age_minutes`` as of ``clock``."""
    keys = ["table_id", "environment"]
    latest_df = newest(log_df, keys, READING_ORDER)
    age = elapsed(F.col("log_datetime"), timestamp_literal(clock), MINUTE)
    return latest_df.select(
        *keys, *latest_df.drop(*keys).columns, age.alias("age_minutes")
    )


def pair_readings_by_run(log_df: DataFrame, target_server: str) -> DataFrame:
    """Return each side's latest reading per run and table, as the structs ``src`` and ``tgt``.

    A side that the run did not measure is null. There is no fallback to an earlier run, as that
    would hide the missing reading.
    """
    reading = F.struct(*READING_ORDER, "total", "max_datetime")
    is_target = F.col("environment") == target_server
    return log_df.groupBy("run_id", "table_id").agg(
        F.max(F.when(~is_target, reading)).alias("src"),
        F.max(F.when(is_target, reading)).alias("tgt"),
    )


def lag_minutes() -> Column:
    """Return the freshness lag: minutes from the latest row's timestamp to the reading time."""
    return elapsed(F.col("max_datetime"), F.col("log_datetime"), MINUTE)


def exceeds_threshold(observed: Column, threshold: Column) -> Column:
    """Return whether a value is null or over the threshold. A null threshold disables the check."""
    return threshold.isNotNull() & (observed.isNull() | (observed > threshold))


def count_difference_percent(source: Column, target: Column) -> Column:
    """Return the absolute row count difference as a percentage of the source count.

    The result is null if the source count is 0 and the target count is not.
    """
    scaled_diff = F.abs(source.cast("decimal(19,0)") - target) * 100
    return F.when(source == target, 0.0).otherwise(
        F.try_divide(scaled_diff.cast("double"), source)
    )


def evaluate_checks(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Check row count and freshness for each target entry that a run measured on both sides.

    Returns ``ALERT_COLUMNS`` plus ``minutes_behind_source``, which distinguishes a delayed load
    from a source with no recent updates.
    """
    diff_pct = count_difference_percent(F.col("src.total"), F.col("tgt.total"))
    lag = elapsed(F.col("tgt.max_datetime"), F.col("tgt.log_datetime"), MINUTE)
    minutes_behind_source = elapsed(
        F.col("tgt.max_datetime"), F.col("src.max_datetime"), MINUTE
    )
    result_columns = {
        "health_check_datetime": F.col("tgt.log_datetime"),
        "tgt_table_id": F.col("table_id"),
        "tgt_table_name": full_table_name(),
        "src_row_count": F.col("src.total"),
        "tgt_row_count": F.col("tgt.total"),
        "row_count_difference_percentage": diff_pct,
        "row_count_alarm": exceeds_threshold(
            diff_pct, F.col("row_count_threshold_percent")
        ).cast("int"),
        "tgt_max_datetime": F.col("tgt.max_datetime"),
        "data_freshness_difference_minutes": lag,
        "data_freshness_alarm": exceeds_threshold(
            lag, F.col("data_freshness_threshold")
        ).cast("int"),
        "minutes_behind_source": minutes_behind_source,
    }
    return (
        pair_readings_by_run(log_df, target_server)
        .dropna(subset=["src", "tgt"])
        .join(target_entries(catalog, target_server), "table_id")
        .withColumns(result_columns)
        .select(*ALERT_COLUMNS, "minutes_behind_source")
    )


def compute_coverage(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Count the target entries compared in each logged run, and flag runs that missed any."""
    entries_df = target_entries(catalog, target_server).select(
        "table_id", F.lit(True).alias("listed")
    )
    is_target = F.col("environment") == target_server
    has_source = F.col("listed") & F.col("src")
    has_target = F.col("listed") & F.col("tgt")
    expected_count = F.col("total_target_entries")
    return (
        log_df.groupBy("run_id", "table_id")
        .agg(F.bool_or(~is_target).alias("src"), F.bool_or(is_target).alias("tgt"))
        .join(entries_df, "table_id", "left")
        .groupBy("run_id")
        .agg(
            F.count_if(has_source & has_target).alias("compared"),
            F.count_if(has_source).alias("sources"),
            F.count_if(has_target).alias("targets"),
        )
        .select(
            "*", entries_df.agg(F.count("*")).scalar().alias("total_target_entries")
        )
        .select(
            "run_id",
            expected_count,
            F.col("compared").alias("total_health_check_entries"),
            (expected_count - F.col("sources")).alias("missing_source"),
            (expected_count - F.col("targets")).alias("missing_target"),
            (expected_count != F.col("compared")).alias("health_check_alarm"),
        )
    )


def find_unmeasured_entries(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Return the target entries that each logged run did not compare, with a ``reason``.

    To avoid a cross join of runs and entries, run IDs are hashed into buckets (pages) of about
    1,000. For each entry and page, the runs that compared the entry are removed before exploding,
    so only missing comparisons become rows. The (entry, page) pairs are explicitly repartitioned
    across all shuffle partitions to preserve parallelism even when their size in bytes is small.
    """
    runs_df = log_df.select("run_id").distinct()
    page_count = runs_df.count() // _RUNS_PER_PAGE + 1
    page = F.pmod(F.hash("run_id"), F.lit(page_count)).alias("page")
    page_lookup = LookupTable(
        runs_df.groupBy(page).agg(F.collect_set("run_id").alias("all_runs"))
    )
    is_target = F.col("environment") == target_server
    measured_runs_df = log_df.groupBy("table_id", page).agg(
        F.collect_set(F.when(~is_target, F.col("run_id"))).alias("source_runs"),
        F.collect_set(F.when(is_target, F.col("run_id"))).alias("target_runs"),
    )
    source_entries_df = catalog.filter(F.col("table_type") == "source").select(
        "table_id", F.col("enabled").eqNullSafe(True).alias("source_enabled")
    )
    compared_runs = F.coalesce(
        F.array_intersect("source_runs", "target_runs"), F.array()
    )
    reason = (
        F.when(F.array_contains("source_runs", F.col("run_id")), "target_missing")
        .when(F.col("source_enabled").isNull(), "no_source_entry")
        .when(~F.col("source_enabled"), "source_disabled")
        .when(F.array_contains("target_runs", F.col("run_id")), "source_missing")
        .otherwise("both_missing")
    )
    entry_pages_df = (
        target_entries(catalog, target_server)
        .select("table_id", full_table_name().alias("table_name"))
        .join(source_entries_df, "table_id", "left")
        .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(page_count - 1))))
        .repartition(shuffle_partitions(log_df.sparkSession), "table_id", "page")
        .join(measured_runs_df, ["table_id", "page"], "left")
    )
    return (
        page_lookup.join(entry_pages_df, "page")
        .withColumn("run_id", F.explode(F.array_except("all_runs", compared_runs)))
        .select("run_id", "table_id", "table_name", reason.alias("reason"))
    )


def alarms(results_df: DataFrame, coverage_df: DataFrame) -> DataFrame:
    """Return alarm rows: ``ROW_COUNT`` and ``DATA_FRESHNESS`` per table, ``COVERAGE`` per run."""

    def build_check(
        alarm_type: str, flag_col: str, observed_col: str, threshold_col: str
    ) -> Column:
        return F.struct(
            F.lit(alarm_type).alias("alarm_type"),
            F.col(observed_col).cast("double").alias("observed"),
            F.col(threshold_col).cast("double").alias("threshold"),
            F.col(flag_col).alias("raised"),
        )

    checks = F.array(
        build_check(
            "ROW_COUNT",
            "row_count_alarm",
            "row_count_difference_percentage",
            "row_count_threshold_percent",
        ),
        build_check(
            "DATA_FRESHNESS",
            "data_freshness_alarm",
            "data_freshness_difference_minutes",
            "data_freshness_threshold",
        ),
    )
    table_alarms_df = results_df.select(
        "run_id", "tgt_table_id", F.inline(checks)
    ).filter("raised = 1")
    run_alarms_df = coverage_df.filter("health_check_alarm").select(
        "run_id", F.lit("COVERAGE").alias("alarm_type")
    )
    return union_all([table_alarms_df.drop("raised"), run_alarms_df], fill_missing=True)

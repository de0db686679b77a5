"""Trend analysis of the measurement log: incidents, anomalies, reports and forecasts."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import truncating_divide
from quayline.functions.times import (
    DAY,
    MICROSECOND,
    elapsed,
    timestamp_literal,
    week_start,
)
from quayline.operators.health import (
    READING_ORDER,
    evaluate_checks,
    exceeds_threshold,
    lag_minutes,
    pair_readings_by_run,
    target_entries,
)
from quayline.operators.timelines import (
    Timeline,
    apply_over_timelines,
    find_skewed_keys,
)
from quayline.operators.versions import newest

_READING_KEY = ("table_id", *READING_ORDER)
_CHECK_ORDER = ("time", "run_id")


def alarm_episodes(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Group consecutive row-count alarms into incidents, each with its recovery time."""
    checks_df = (
        evaluate_checks(log_df, catalog, target_server)
        .filter(F.col("row_count_threshold_percent").isNotNull())
        .select(
            F.col("tgt_table_id").alias("table_id"),
            F.col("health_check_datetime").alias("time"),
            "run_id",
            (F.col("row_count_alarm") == 1).alias("alarms"),
        )
    )
    episode_start_flag = (~F.col("previous.alarms").eqNullSafe(True)).cast("int")

    def assign_episode_numbers(timeline: Timeline, df: DataFrame) -> DataFrame:
        alarms_df = timeline.scan(df, previous=["alarms"], following=["time"]).filter(
            "alarms"
        )
        return timeline.scan(alarms_df, totals={"episode": episode_start_flag})

    skewed_keys = find_skewed_keys(log_df, "table_id")
    return (
        apply_over_timelines(
            assign_episode_numbers, checks_df, "table_id", _CHECK_ORDER, skewed_keys
        )
        .groupBy("table_id", F.col("episode").cast("int").alias("episode_number"))
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("last_alarm_at"),
            F.count("*").alias("alarm_count"),
            F.max_by("following.time", F.struct(*_CHECK_ORDER)).alias("recovered_at"),
        )
    )


def count_movements(log_df: DataFrame, target_server: str) -> DataFrame:
    """Return checks whose row-count changes suggest a purge, a stall or a duplicate load."""
    checks_df = (
        pair_readings_by_run(log_df, target_server)
        .select(
            "table_id",
            "run_id",
            F.col("tgt.log_datetime").alias("time"),
            F.col("src.total").alias("source"),
            F.col("tgt.total").alias("target"),
        )
        .dropna()
    )
    source_change = F.col("source") - F.col("previous.source")
    target_change = F.col("target") - F.col("previous.target")
    is_overshoot = (target_change > source_change) & (F.col("target") > F.col("source"))
    finding = (
        F.when(source_change < 0, "source_shrank")
        .when(target_change < 0, "target_shrank")
        .when((target_change == 0) & (source_change > 0), "target_stalled")
        .when(is_overshoot, "target_overshot")
    )
    with_previous = partial(Timeline.scan, previous=["source", "target"])
    skewed_keys = find_skewed_keys(log_df, "table_id")
    return (
        apply_over_timelines(
            with_previous, checks_df, "table_id", _CHECK_ORDER, skewed_keys
        )
        .select(
            "table_id",
            "run_id",
            source_change.alias("source_change"),
            target_change.alias("target_change"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def with_staleness(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Evaluate the staleness of target readings for tables that have a freshness threshold.

    Adds ``threshold``, ``lag_minutes`` and ``is_stale``.
    """
    thresholds_df = (
        target_entries(catalog, target_server)
        .select("table_id", F.col("data_freshness_threshold").alias("threshold"))
        .dropna()
    )
    return (
        log_df.filter(F.col("environment") == target_server)
        .join(thresholds_df, "table_id")
        .withColumn("lag_minutes", lag_minutes())
        .withColumn(
            "is_stale", exceeds_threshold(F.col("lag_minutes"), F.col("threshold"))
        )
    )


def find_staleness_changes(readings_df: DataFrame) -> DataFrame:
    """Return the readings where ``is_stale`` changes. Every table is initially considered fresh."""
    with_previous = partial(Timeline.scan, previous=["is_stale"])
    skewed_keys = find_skewed_keys(readings_df, "table_id")
    return (
        apply_over_timelines(
            with_previous, readings_df, "table_id", READING_ORDER, skewed_keys
        )
        .filter(F.col("is_stale") != F.col("previous.is_stale").eqNullSafe(True))
        .select(*readings_df.columns)
    )


def _with_cumulative_counts(
    histogram_df: DataFrame, group_columns: Sequence[str], weight: Column
) -> DataFrame:
    """Add per-group cumulative and total counts to a histogram of ``lag_minutes``.

    Exact quantiles require sorting each group. Pre-aggregating reduces a group to one row per
    distinct lag, regardless of how many readings it has.
    """
    running_window = Window.partitionBy(*group_columns).orderBy("lag_minutes")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "last_position": F.sum(weight).over(running_window),
            "lag_count": F.sum(weight).over(full_window),
        }
    )


def _lag_at(position: Column) -> Column:
    """Return an aggregate expression for the lag at a 1-based position in sorted order."""
    return F.min(F.when(F.col("last_position") >= position, F.col("lag_minutes")))


def weekly_freshness(
    log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Report freshness threshold compliance by database and week, with subtotals."""
    target_log_df = log_df.filter(F.col("environment") == target_server)
    readings_df = target_log_df.select("run_id", *_READING_KEY, "max_datetime")
    threshold = F.col("data_freshness_threshold")
    group_columns = ["database_name", "week_start"]
    grouping_sets = [[*group_columns[:depth], "lag_minutes"] for depth in (2, 1, 0)]
    histogram_df = (
        newest(readings_df, ["run_id", "table_id"], READING_ORDER)
        .join(
            target_entries(catalog, target_server).filter(threshold.isNotNull()),
            "table_id",
        )
        .select(
            "database_name",
            week_start(F.col("log_datetime")).alias("week_start"),
            lag_minutes().alias("lag_minutes"),
            (~exceeds_threshold(lag_minutes(), threshold)).alias("is_fresh"),
        )
        .groupingSets(grouping_sets, *group_columns, "lag_minutes")
        .agg(F.count("*").alias("readings"), F.count_if("is_fresh").alias("fresh"))
    )
    middle_lags = (
        _lag_at(truncating_divide(F.col("lag_count") + n, F.lit(2))) for n in (1, 2)
    )
    non_null_lag_count = F.when(F.col("lag_minutes").isNotNull(), F.col("readings"))
    return (
        _with_cumulative_counts(histogram_df, group_columns, non_null_lag_count)
        .groupBy(*group_columns)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("fresh").alias("fresh_count"),
            (F.sum("fresh") / F.sum("readings")).alias("fresh_share"),
            (sum(middle_lags) / 2).alias("median_lag_minutes"),
            F.max("lag_minutes").alias("max_lag_minutes"),
        )
    )


def learned_thresholds(
    log_df: DataFrame,
    target_server: str,
    test_start: date,
    min_readings: int = 10,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Learn a freshness threshold per table, and count the alarms it raises on later readings.

    The threshold is the upper Tukey fence of the training lags: the upper quartile plus
    ``iqr_multiplier`` times the interquartile range.
    """
    is_training = F.col("log_datetime") < timestamp_literal(test_start)
    histogram_df = (
        log_df.filter(
            (F.col("environment") == target_server) & F.col("max_datetime").isNotNull()
        )
        .select(*_READING_KEY, "max_datetime")
        .distinct()
        .groupBy("table_id", lag_minutes().alias("lag_minutes"))
        .agg(
            F.count_if(is_training).alias("train"),
            F.count_if(~is_training).alias("test"),
        )
    )

    def compute_quartile(quartile: int) -> Column:
        position = truncating_divide(F.col("lag_count") * quartile + 3, F.lit(4))
        return _lag_at(position).over(Window.partitionBy("table_id"))

    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    is_alarm = F.col("lag_minutes") > F.col("learned_threshold")
    return (
        _with_cumulative_counts(histogram_df, ["table_id"], F.col("train"))
        .filter(F.col("lag_count") >= min_readings)
        .withColumns(
            {
                "lower_quartile": compute_quartile(1),
                "upper_quartile": compute_quartile(3),
            }
        )
        .withColumn(
            "learned_threshold", F.greatest(q3 + (q3 - q1) * iqr_multiplier, F.lit(1))
        )
        .withColumnRenamed("lag_count", "train_count")
        .groupBy("table_id", "train_count", q1, q3, "learned_threshold")
        .agg(
            F.sum("test").alias("test_count"),
            F.sum(F.when(is_alarm, F.col("test")).otherwise(0)).alias("test_alarms"),
        )
    )


def growth_forecast(
    log_df: DataFrame, target_server: str, clock: datetime, days: int
) -> DataFrame:
    """Forecast each source table's row count ``days`` after ``clock`` using linear regression."""
    day_offset = elapsed(
        timestamp_literal(clock), F.col("log_datetime"), MICROSECOND
    ) / (DAY // MICROSECOND)
    is_constant = F.min("total") == F.max("total")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("total", day_offset))
    rows_per_day = F.when(F.min("log_datetime") < F.max("log_datetime"), slope)
    return (
        log_df.filter(
            (F.col("environment") != target_server) & F.col("total").isNotNull()
        )
        .select(*_READING_KEY, "total")
        .distinct()
        .groupBy("table_id")
        .agg(
            F.count("*").alias("reading_count"),
            rows_per_day.alias("rows_per_day"),
            (F.avg("total") + rows_per_day * (days - F.avg(day_offset))).alias(
                "forecast_total"
            ),
        )
    )

"""DuckDB SQL queries for the expected results of the ``health`` plans."""

from quayline.plans.ledger_sql import (
    AS_OF,
    LINEAGE_COLUMNS,
    TARGET_ENTRIES,
    whole_minutes,
)

_FULL_NAME = "concat_ws('.', database_name, schema_name, c.table_name)"
_LAG_MINUTES = whole_minutes("max_datetime", "log_datetime")

_PROBES = f"""probes AS (
    SELECT table_id, {_FULL_NAME} AS table_name, count(r.table_name) AS total,
           max(modified_at) AS max_datetime, server_name AS environment, table_type
    FROM check_catalog c
    LEFT JOIN (
        SELECT 'src_payments' AS table_name, tenant_db, modified_at FROM src_payments
        UNION ALL SELECT 'src_accounts', tenant_db, modified_at FROM src_accounts
        UNION ALL SELECT 'wh_payments', tenant_db, modified_at FROM wh_payments
        UNION ALL SELECT 'wh_accounts', tenant_db, modified_at FROM wh_accounts
    ) r ON r.table_name = c.table_name AND tenant_db = database_name
    WHERE c.table_name IN ({{tables}}) AND (table_type = 'source' AND enabled
                                          OR table_type = 'target' AND server_name = 'warehouse')
    GROUP BY ALL
)"""
_SOURCE_TABLES = "'src_payments', 'src_accounts'"
_TARGET_TABLES = "'wh_payments', 'wh_accounts'"

_LOGGED_READINGS = """readings AS (
    SELECT *, environment = 'warehouse' AS on_target FROM measurement_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, table_id, on_target ORDER BY log_datetime DESC, job_id DESC)
)"""


def _alarm_flag_sql(observed: str, threshold: str) -> str:
    return (
        f"CASE WHEN {threshold} IS NULL OR {observed} <= {threshold} THEN 0 ELSE 1 END"
    )


_RESULTS = f"""{TARGET_ENTRIES}, results AS (
    SELECT t.log_datetime AS health_check_datetime, table_id AS tgt_table_id,
           full_name AS tgt_table_name, s.total AS src_row_count, t.total AS tgt_row_count,
           row_count_threshold_percent,
           CASE WHEN s.total = 0 AND t.total = 0 THEN 0
                ELSE abs(s.total::HUGEINT - t.total) * 100 / nullif(s.total, 0)
           END::DOUBLE AS row_count_difference_percentage,
           {_alarm_flag_sql("row_count_difference_percentage", "row_count_threshold_percent")}
               AS row_count_alarm,
           t.max_datetime AS tgt_max_datetime, data_freshness_threshold,
           {whole_minutes("t.max_datetime", "t.log_datetime")} AS data_freshness_difference_minutes,
           {_alarm_flag_sql("data_freshness_difference_minutes", "data_freshness_threshold")}
               AS data_freshness_alarm,
           run_id, {whole_minutes("t.max_datetime", "s.max_datetime")} AS minutes_behind_source
    FROM readings t JOIN readings s USING (run_id, table_id) JOIN target_entries USING (table_id)
    WHERE t.on_target AND NOT s.on_target
)"""

_MEASURED_SIDES = """sides AS (
    SELECT r.run_id, e.table_id, e.full_name,
           EXISTS (FROM measurement_log m WHERE m.run_id = r.run_id AND m.table_id = e.table_id
                   AND environment <> 'warehouse') AS has_source,
           EXISTS (FROM measurement_log m WHERE m.run_id = r.run_id AND m.table_id = e.table_id
                   AND environment = 'warehouse') AS has_target
    FROM (SELECT DISTINCT run_id FROM measurement_log) r LEFT JOIN target_entries e ON true
)"""

HEALTH_CHECK = f"""
WITH {_PROBES.format(tables=f"{_SOURCE_TABLES}, {_TARGET_TABLES}")}, readings AS (
    SELECT *, table_type = 'target' AS on_target, {AS_OF} AS log_datetime, 'run-1' AS run_id
    FROM probes
), {_RESULTS}
SELECT * EXCLUDE (minutes_behind_source) FROM results
"""

DUE_CHECKS = f"""
SELECT table_id, table_type, server_name, {_FULL_NAME} AS table_name, sql_statement
FROM check_catalog c
WHERE table_type = 'source' AND enabled OR table_type = 'target' AND server_name = 'warehouse'
"""

SOURCE_PROFILE = f"""
WITH {_PROBES.format(tables=_SOURCE_TABLES)}
SELECT * EXCLUDE (table_type) FROM probes WHERE table_type = 'source'
"""

LAND_SOURCE_PROBES = (
    f"SELECT *, {LINEAGE_COLUMNS} FROM ({SOURCE_PROFILE}) WHERE environment = 'erp-01'"
)

LOG_TARGET_PROBES = f"""
WITH {_PROBES.format(tables=_TARGET_TABLES)}
SELECT {AS_OF} AS log_datetime, * EXCLUDE (table_type), 'job-1' AS job_id, 'run-1' AS run_id
FROM probes WHERE table_type = 'target'
"""

PAST_RESULTS = f"""
WITH {_LOGGED_READINGS}, {_RESULTS} SELECT * EXCLUDE (minutes_behind_source) FROM results
"""

PAST_ALARMS = f"""
WITH {_LOGGED_READINGS}, {_RESULTS}, {_MEASURED_SIDES}
SELECT run_id, tgt_table_id, 'ROW_COUNT' AS alarm_type,
       row_count_difference_percentage AS observed, row_count_threshold_percent AS threshold
FROM results WHERE row_count_alarm = 1
UNION ALL
SELECT run_id, tgt_table_id, 'DATA_FRESHNESS', data_freshness_difference_minutes,
       data_freshness_threshold
FROM results WHERE data_freshness_alarm = 1
UNION ALL
SELECT DISTINCT run_id, NULL, 'COVERAGE', NULL, NULL
FROM sides WHERE table_id IS NOT NULL AND NOT (has_source AND has_target)
"""

LATEST_READINGS = f"""
SELECT table_id, environment, log_datetime, table_name, total, max_datetime, job_id, run_id,
       {whole_minutes("log_datetime", AS_OF)} AS age_minutes
FROM measurement_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_id, environment ORDER BY log_datetime DESC, job_id DESC)
"""

ROW_COUNT_RESULTS = f"""
WITH {_LOGGED_READINGS}, {_RESULTS}
SELECT run_id, tgt_table_id, src_row_count, tgt_row_count, row_count_threshold_percent,
       row_count_difference_percentage, row_count_alarm
FROM results
"""

FRESHNESS_RESULTS = f"""
WITH {_LOGGED_READINGS}, {_RESULTS}
SELECT run_id, tgt_table_id, health_check_datetime, tgt_max_datetime, data_freshness_threshold,
       data_freshness_difference_minutes, minutes_behind_source, data_freshness_alarm
FROM results
"""

RUN_COVERAGE = f"""
WITH {TARGET_ENTRIES}, {_MEASURED_SIDES}
SELECT run_id, count(table_id) AS total_target_entries,
       count(table_id) FILTER (has_source AND has_target) AS total_health_check_entries,
       count(table_id) FILTER (NOT has_source) AS missing_source,
       count(table_id) FILTER (NOT has_target) AS missing_target,
       total_target_entries <> total_health_check_entries AS health_check_alarm
FROM sides GROUP BY run_id
"""

UNMEASURED_TABLES = f"""
WITH {TARGET_ENTRIES}, {_MEASURED_SIDES}
SELECT run_id, s.table_id, full_name AS table_name,
       CASE WHEN has_source THEN 'target_missing' WHEN c.table_id IS NULL THEN 'no_source_entry'
            WHEN enabled IS NOT TRUE THEN 'source_disabled' WHEN has_target THEN 'source_missing'
            ELSE 'both_missing' END AS reason
FROM sides s LEFT JOIN check_catalog c ON c.table_id = s.table_id AND table_type = 'source'
WHERE s.table_id IS NOT NULL AND NOT (has_source AND has_target)
"""

ALARM_EPISODES = f"""
WITH {_LOGGED_READINGS}, {_RESULTS}, checks AS (
    SELECT tgt_table_id AS table_id, health_check_datetime AS checked_at, row_count_alarm,
           lead(health_check_datetime) OVER in_order AS next_check,
           sum(1 - row_count_alarm) OVER in_order AS healthy_before
    FROM results WHERE row_count_threshold_percent IS NOT NULL
    WINDOW in_order AS (PARTITION BY tgt_table_id ORDER BY health_check_datetime, run_id)
)
SELECT table_id,
       (row_number() OVER (PARTITION BY table_id ORDER BY healthy_before))::INT AS episode_number,
       min(checked_at) AS started_at, max(checked_at) AS last_alarm_at, count(*) AS alarm_count,
       CASE WHEN count(next_check) = count(*) THEN max(next_check) END AS recovered_at
FROM checks WHERE row_count_alarm = 1 GROUP BY table_id, healthy_before
"""

WEEKLY_FRESHNESS = f"""
WITH {_LOGGED_READINGS}, {TARGET_ENTRIES}, lags AS (
    SELECT database_name, date_trunc('week', log_datetime)::DATE AS week_start,
           {_LAG_MINUTES} AS lag_minutes, data_freshness_threshold AS threshold
    FROM readings JOIN target_entries USING (table_id)
    WHERE on_target AND data_freshness_threshold IS NOT NULL
)
SELECT database_name, week_start, count(*) AS reading_count,
       count(*) FILTER (lag_minutes <= threshold) AS fresh_count,
       fresh_count / reading_count AS fresh_share,
       median(lag_minutes::DOUBLE) AS median_lag_minutes, max(lag_minutes) AS max_lag_minutes
FROM lags GROUP BY ROLLUP (database_name, week_start) HAVING count(*) > 0
"""

WAREHOUSE_DELAYS = f"""
SELECT *, {whole_minutes("source_logged_at", "caught_up_at")} AS delay_minutes
FROM (
    SELECT s.table_id, s.job_id AS source_job_id, s.log_datetime AS source_logged_at,
           s.max_datetime AS source_max_datetime, min(t.log_datetime) AS caught_up_at
    FROM measurement_log s
    LEFT JOIN measurement_log t
      ON t.table_id = s.table_id AND t.environment = 'warehouse'
     AND t.log_datetime >= s.log_datetime AND t.max_datetime >= s.max_datetime
    WHERE s.environment <> 'warehouse' AND s.max_datetime IS NOT NULL GROUP BY ALL
)
"""

COUNT_MOVEMENTS = f"""
WITH {_LOGGED_READINGS}, changes AS (
    SELECT table_id, run_id, s.total - lag(s.total) OVER in_order AS source_change,
           t.total - lag(t.total) OVER in_order AS target_change, t.total > s.total AS is_above
    FROM readings t JOIN readings s USING (run_id, table_id)
    WHERE t.on_target AND NOT s.on_target AND s.total IS NOT NULL AND t.total IS NOT NULL
    WINDOW in_order AS (PARTITION BY table_id ORDER BY t.log_datetime, run_id)
)
SELECT table_id, run_id, source_change, target_change,
       CASE WHEN source_change < 0 THEN 'source_shrank' WHEN target_change < 0 THEN 'target_shrank'
            WHEN target_change = 0 AND source_change > 0 THEN 'target_stalled'
            WHEN target_change > source_change AND is_above THEN 'target_overshot' END AS finding
FROM changes WHERE finding IS NOT NULL
"""

GROWTH_FORECAST = f"""
SELECT table_id, count(*) AS reading_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(total, x) END AS rows_per_day,
       regr_intercept(total, x) + 30 * rows_per_day AS forecast_total
FROM (SELECT DISTINCT *, (epoch_us(log_datetime) - epoch_us({AS_OF})) / 86400000000 AS x
      FROM measurement_log WHERE environment <> 'warehouse' AND total IS NOT NULL)
GROUP BY table_id
"""

LEARNED_THRESHOLDS = f"""
WITH lags AS (
    SELECT DISTINCT table_id, job_id, {_LAG_MINUTES} AS lag_minutes,
           log_datetime < DATE '2024-01-17' AS is_training
    FROM measurement_log WHERE environment = 'warehouse' AND max_datetime IS NOT NULL
), learned AS (
    SELECT table_id, len(sorted) AS train_count,
           sorted[ceil(len(sorted) / 4)::INT] AS lower_quartile,
           sorted[ceil(3 * len(sorted) / 4)::INT] AS upper_quartile,
           greatest(4 * upper_quartile - 3 * lower_quartile, 1) AS learned_threshold
    FROM (SELECT table_id, list(lag_minutes ORDER BY lag_minutes) AS sorted
          FROM lags WHERE is_training GROUP BY table_id HAVING count(*) >= 10)
)
SELECT l.*, count(lag_minutes) AS test_count,
       count(*) FILTER (lag_minutes > learned_threshold) AS test_alarms
FROM learned l LEFT JOIN lags t ON t.table_id = l.table_id AND NOT is_training GROUP BY ALL
"""

# The holdout rows, with the risk score replaced by the baseline prediction the model must match.
STALENESS_BASELINE = f"""
WITH {TARGET_ENTRIES}, judged AS (
    SELECT DISTINCT table_id, job_id, log_datetime,
           coalesce({_LAG_MINUTES} > data_freshness_threshold, true) AS is_stale
    FROM measurement_log JOIN target_entries USING (table_id)
    WHERE environment = 'warehouse' AND data_freshness_threshold IS NOT NULL
)
SELECT table_id, job_id, is_stale,
       lag(is_stale, 1, false) OVER (PARTITION BY table_id ORDER BY log_datetime, job_id)
           AS baseline
FROM judged QUALIFY log_datetime >= DATE '2024-01-17'
"""

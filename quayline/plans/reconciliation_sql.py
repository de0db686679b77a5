"""DuckDB reference queries for the plans in ``reconciliation``."""

from quayline.plans.ledger_sql import (
    ACCOUNT_AFTER_LANDING,
    CURRENT_PAYMENTS,
    DEFAULT_TIME_WATERMARK,
    PAYMENT_AFTER_LANDING,
    PAYMENT_COLUMNS,
)

_PAYMENT_COLUMN_NAMES = PAYMENT_COLUMNS.replace(",", "").split()
_ACCOUNT_COLUMN_NAMES = (
    "tenant_db holder_name country balance ledger_ref active modified_at".split()
)


def _differing_columns_sql(columns: list[str]) -> str:
    diff_exprs = (
        f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


_ANY_COLUMN_DIFFERS = f"{_differing_columns_sql(_PAYMENT_COLUMN_NAMES)} <> ''"
_CRITICAL_COLUMN_DIFFERS = f"{_differing_columns_sql(['payment_id', 'account_id', 'amount', 'modified_at'])} <> ''"

_COMPARISON_CTES = f"""{CURRENT_PAYMENTS},
    s AS (SELECT {PAYMENT_AFTER_LANDING} FROM src_payments),
    t AS (SELECT {PAYMENT_AFTER_LANDING} FROM current_payments)"""

UNMATCHED_PAYMENTS = f"""
WITH {CURRENT_PAYMENTS}
SELECT payment_id,
       CASE WHEN payment_id < (SELECT max(payment_id) FROM wh_payments) THEN 'missed'
            ELSE 'pending' END AS verdict,
       0::BIGINT AS target_rows, tenant_db, created_at
FROM src_payments ANTI JOIN wh_payments USING (payment_id)
UNION ALL
SELECT payment_id, 'deleted',
       (SELECT count(*) FROM wh_payments w WHERE w.payment_id = c.payment_id), tenant_db, created_at
FROM current_payments c ANTI JOIN src_payments USING (payment_id)
"""

DIFFERING_PAYMENTS = f"""
WITH {_COMPARISON_CTES}
SELECT payment_id, {_differing_columns_sql(_PAYMENT_COLUMN_NAMES)} AS differing_columns,
       CASE WHEN s.modified_at > (SELECT coalesce(max(modified_at), {DEFAULT_TIME_WATERMARK}) FROM wh_payments)
            THEN 'pending'
            WHEN s.modified_at IS DISTINCT FROM t.modified_at THEN 'missed_update'
            ELSE 'silent_change' END AS cause
FROM s JOIN t USING (payment_id) WHERE differing_columns <> ''
"""

DAILY_TOTALS = f"""
WITH {CURRENT_PAYMENTS}, s AS (
    SELECT tenant_db, created_at::DATE AS created_date, count(*) AS n, sum(amount) AS amount
    FROM src_payments GROUP BY ALL
), t AS (
    SELECT tenant_db, created_at::DATE AS created_date, count(*) AS n, sum(amount) AS amount
    FROM current_payments GROUP BY ALL
)
SELECT coalesce(s.tenant_db, t.tenant_db) AS tenant_db,
       coalesce(s.created_date, t.created_date) AS created_date,
       coalesce(s.n, 0) AS src_rows, coalesce(t.n, 0) AS tgt_rows,
       coalesce(s.amount, 0) AS src_amount, coalesce(t.amount, 0) AS tgt_amount,
       src_amount - tgt_amount AS amount_difference,
       src_rows = tgt_rows AND src_amount = tgt_amount AS balanced
FROM s FULL JOIN t ON s.tenant_db IS NOT DISTINCT FROM t.tenant_db
                  AND s.created_date IS NOT DISTINCT FROM t.created_date
"""

# This query compares rows directly, so it omits the checksum columns.
CHUNKS_IN_SYNC = f"""
WITH {_COMPARISON_CTES}
SELECT payment_id - (payment_id % 10000000 + 10000000) % 10000000 AS chunk_start,
       count(s.payment_id) AS src_rows, count(t.payment_id) AS tgt_rows,
       NOT bool_or({_ANY_COLUMN_DIFFERS}) AS in_sync
FROM s FULL JOIN t USING (payment_id) GROUP BY chunk_start
"""

MISMATCH_RANGES = f"""
WITH RECURSIVE {CURRENT_PAYMENTS}, judged AS (
    SELECT payment_id, {_CRITICAL_COLUMN_DIFFERS} AS differs
    FROM src_payments s FULL JOIN current_payments t USING (payment_id)
), ranges AS (
    SELECT payment_id & -4294967296 AS range_start, 4294967296 AS range_width,
           count(*) AS key_count, count(*) FILTER (differs) AS differing_keys
    FROM judged GROUP BY 1
    UNION ALL
    SELECT range_start + (payment_id - range_start) // (range_width // 16) * (range_width // 16),
           range_width // 16, count(*), count(*) FILTER (differs)
    FROM ranges JOIN judged ON payment_id BETWEEN range_start AND range_start + (range_width - 1)
    WHERE key_count > 64 AND differing_keys BETWEEN 1 AND key_count - 1 GROUP BY 1, 2
)
SELECT * FROM ranges WHERE differing_keys > 0 AND (key_count <= 64 OR differing_keys = key_count)
"""

SPOT_CHECK = f"""
WITH {CURRENT_PAYMENTS}
SELECT s.tenant_db, count(*) AS sampled_rows, count(*) - count(t.payment_id) AS missing_rows,
       count(t.payment_id) FILTER ({_CRITICAL_COLUMN_DIFFERS}) AS differing_rows,
       (missing_rows + differing_rows) / sampled_rows AS mismatch_share
FROM src_payments s LEFT JOIN current_payments t USING (payment_id)
WHERE md5(s.payment_id::VARCHAR) LIKE '0%' GROUP BY s.tenant_db
"""

BACKFILL_WINDOWS = """
WITH missed AS (
    SELECT date_trunc('hour', modified_at - INTERVAL 1 MICROSECOND) AS lo,
           payment_id NOT IN (SELECT payment_id FROM wh_payments) AS is_absent
    FROM src_payments s
    WHERE modified_at <= (SELECT max(modified_at) FROM wh_payments) AND NOT EXISTS (
        FROM wh_payments w WHERE w.payment_id = s.payment_id AND w.modified_at >= s.modified_at)
), openings AS (
    SELECT lo AS window_start FROM missed EXCEPT SELECT lo + INTERVAL 1 HOUR FROM missed
)
SELECT window_start, max(lo) + INTERVAL 1 HOUR AS window_end, count(*) AS missed_rows,
       count(*) FILTER (is_absent) AS absent_rows
FROM missed ASOF JOIN openings ON lo >= window_start GROUP BY window_start
"""


def _column_profile_sql(side: str, table: str, column: str) -> str:
    is_string = column in ("tenant_db", "status", "memo")
    nan_condition = "isnan(fx_rate)" if column == "fx_rate" else "false"
    lossy_condition = f"{column} = 'NULL_VALUE'" if is_string else nan_condition
    return f"""
    SELECT '{side}' AS side, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           count(*) FILTER ({lossy_condition}) AS lossy_count,
           {f"max(length({column}))" if is_string else "NULL::BIGINT"} AS max_length
    FROM {table}"""


COLUMN_PROFILES = f"WITH {CURRENT_PAYMENTS}" + " UNION ALL ".join(
    _column_profile_sql(side, table, name)
    for side, table in (("source", "src_payments"), ("target", "current_payments"))
    for name in _PAYMENT_COLUMN_NAMES
)

ORPHAN_ACCOUNTS = """
SELECT account_id, count(DISTINCT payment_id) AS payment_count, count(object_id) AS shipment_count,
       min(created_at) AS first_seen_at,
       CASE WHEN account_id IN (SELECT account_id FROM src_accounts) THEN 'not_loaded_yet'
            ELSE 'unknown_at_source' END AS cause
FROM (SELECT account_id, payment_id, NULL AS object_id, created_at FROM wh_payments
      UNION ALL SELECT account_id, NULL, object_id, created_at FROM shipment_docs)
ANTI JOIN wh_accounts USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id
"""

ACCOUNT_CHANGES = f"""
WITH s AS (SELECT {ACCOUNT_AFTER_LANDING} FROM src_accounts),
     t AS (SELECT {ACCOUNT_AFTER_LANDING} FROM wh_accounts)
SELECT account_id,
       CASE WHEN t.account_id IS NULL THEN 'insert' WHEN s.account_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN {_differing_columns_sql(_ACCOUNT_COLUMN_NAMES)} END AS changed_columns
FROM s FULL JOIN t USING (account_id) WHERE changed_columns IS DISTINCT FROM ''
"""

REPAIR_PAYMENTS = f"""
WITH {_COMPARISON_CTES}, actions AS (
    SELECT payment_id,
           CASE WHEN t.payment_id IS NULL THEN 'inserted' WHEN s.payment_id IS NULL THEN 'deleted'
                WHEN {_ANY_COLUMN_DIFFERS} THEN 'updated' ELSE 'unchanged' END AS repair_action
    FROM s FULL JOIN t USING (payment_id)
)
SELECT {PAYMENT_COLUMNS}, 'repair-1' AS run_id, false AS is_deleted, repair_action
FROM s JOIN actions USING (payment_id) WHERE repair_action IN ('inserted', 'updated')
UNION ALL
SELECT {PAYMENT_COLUMNS}, CASE WHEN repair_action = 'deleted' THEN 'repair-1' ELSE run_id END,
       repair_action = 'deleted', repair_action
FROM current_payments JOIN actions USING (payment_id)
WHERE repair_action IN ('deleted', 'unchanged')
"""

REMOVE_DOUBLE_LOADS = f"""
SELECT *, count(*) OVER (PARTITION BY {PAYMENT_COLUMNS}) AS copies FROM wh_payments
QUALIFY 1 = row_number() OVER (PARTITION BY {PAYMENT_COLUMNS} ORDER BY job_run_at, job_id)
"""

ROLL_BACK_RUN = f"""
WITH {CURRENT_PAYMENTS}, removed AS (
    SELECT payment_id, count(*) AS removed_rows FROM wh_payments
    WHERE run_id = 'payments-20231219' GROUP BY payment_id
), afterwards AS (
    SELECT * FROM wh_payments WHERE run_id <> 'payments-20231219'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY job_run_at DESC, job_id DESC) = 1
)
SELECT payment_id, removed_rows,
       CASE WHEN a.run_id IS NULL THEN 'gone' WHEN c.run_id = 'payments-20231219' THEN 'reverted'
            ELSE 'unaffected' END AS effect,
       a.run_id, a.status, a.amount
FROM removed JOIN current_payments c USING (payment_id) LEFT JOIN afterwards a USING (payment_id)
"""

PAYMENT_HISTORY = """
WITH changes AS (
    SELECT * FROM wh_payments
    WINDOW in_order AS (PARTITION BY payment_id ORDER BY job_run_at, job_id)
    QUALIFY lag((account_id, status, amount)) OVER in_order
            IS DISTINCT FROM (account_id, status, amount)
)
SELECT payment_id, (row_number() OVER by_load)::INT AS version_number, account_id, status, amount,
       run_id, job_run_at AS valid_from, lead(job_run_at) OVER by_load AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW by_load AS (PARTITION BY payment_id ORDER BY job_run_at, job_id)
"""

PAYMENT_JOBS = """
WITH audited AS (
    SELECT run_id, job_id, source_server, created_at AS audited_at,
           TRY_CAST(data_json AS JSON) -> '$.CONFIG_PARAMETER_01' AS given
    FROM run_audit WHERE entity = 'payments'
), jobs AS (
    SELECT run_id, job_id, count(record_id) AS landed_rows, count(payment_id) AS loaded_rows,
           count(DISTINCT payment_id) AS loaded_keys
    FROM (SELECT run_id, job_id, record_id, NULL AS payment_id FROM landed_payments
          UNION ALL SELECT run_id, job_id, NULL, payment_id FROM wh_payments
          UNION ALL SELECT run_id, job_id, NULL, NULL FROM audited)
    GROUP BY run_id, job_id
)
SELECT run_id, job_id, source_server, audited_at,
       CASE WHEN json_type(given) = 'VARCHAR' THEN given ->> '$' END AS parameter_01,
       landed_rows, loaded_rows, loaded_keys,
       CASE WHEN loaded_rows > loaded_keys THEN 'loaded_with_repeats'
            WHEN loaded_rows > 0 THEN 'loaded' WHEN landed_rows > 0 THEN 'landed'
            ELSE 'no_data' END AS job_state
FROM jobs LEFT JOIN audited USING (run_id, job_id)
"""

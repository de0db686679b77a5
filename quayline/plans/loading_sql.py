"""DuckDB reference queries that define the expected output of the ``loading`` plans."""

from quayline.plans.ledger_sql import (
    ACCOUNT_AFTER_LANDING,
    AS_OF,
    COLUMN_LISTS,
    CURRENT_PAYMENTS,
    DEFAULT_TIME_WATERMARK,
    TYPE_PATTERNS,
    LINEAGE_COLUMNS,
    PAYMENT_AFTER_LANDING,
    PAYMENT_COLUMNS,
    STAGED,
    TYPED_PAYMENTS,
    after_landing,
    parsed,
)

_TARGET_COLUMNS = f"{PAYMENT_COLUMNS}, run_id, job_id, job_run_at"

APPEND_LANDED_RUNS = f"""
WITH {TYPED_PAYMENTS}
SELECT {_TARGET_COLUMNS} FROM wh_payments
UNION ALL
SELECT {_TARGET_COLUMNS} FROM typed_payments
WHERE NOT is_bad AND run_id NOT IN (SELECT run_id FROM wh_payments)
"""

REPLACE_ACCOUNTS = (
    f"SELECT {ACCOUNT_AFTER_LANDING}, {LINEAGE_COLUMNS} FROM src_accounts"
)

FIRST_ORDER_LOAD = f"""
SELECT {after_landing("o_orderstatus o_orderpriority", "o_totalprice")}, {LINEAGE_COLUMNS} FROM orders
"""

MERGE_PAYMENTS = f"""
WITH {TYPED_PAYMENTS}
SELECT {_TARGET_COLUMNS}
FROM (SELECT {_TARGET_COLUMNS}, NULL AS record_id FROM wh_payments
      UNION ALL SELECT {_TARGET_COLUMNS}, record_id FROM typed_payments WHERE NOT is_bad)
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY modified_at DESC NULLS LAST, job_run_at DESC NULLS LAST, job_id DESC,
             record_id DESC NULLS LAST)
"""

LOAD_CLEAN_RUNS = f"""
WITH {TYPED_PAYMENTS}
SELECT run_id, count(*) AS landed_records, count(*) FILTER (is_bad) AS bad_records,
       NOT bool_or(is_bad) AS "committed",
       CASE WHEN bool_or(is_bad) THEN 0 ELSE count(*) END AS rows_in_target,
       CASE WHEN NOT bool_or(is_bad) THEN sum(amount) END AS amount_in_target,
       CASE WHEN NOT bool_or(is_bad) THEN count(*) END AS logged_rows
FROM typed_payments GROUP BY run_id
"""

_TYPE_CHECK_CASES = " ".join(
    f"WHEN '{t}' THEN {parsed('content', t)} IS NOT NULL" for t in TYPE_PATTERNS
)

LOAD_STAGED_ENTITIES = rf"""
WITH {STAGED}, {COLUMN_LISTS}, cells AS (
    SELECT record_id, declared, nullif(body ->> ('$."' || name || '"'), 'NULL_VALUE') AS content,
           TRY_CAST(regexp_extract(declared, '\((\d+),', 1) AS INT) AS digits,
           TRY_CAST(regexp_extract(declared, '(\d+)\)', 1) AS INT) AS decimals
    FROM (SELECT record_id, body, unnest(names) AS name, unnest(types) AS declared
          FROM staged JOIN column_lists USING (entity) WHERE is_readable)
), loaded AS (
    SELECT record_id, count(*) - count(content) AS null_values FROM cells GROUP BY record_id
    HAVING bool_and(content IS NULL OR CASE declared WHEN 'string' THEN true {_TYPE_CHECK_CASES}
        ELSE regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
             AND length(split_part(ltrim(content, '-'), '.', 1)) <= digits - decimals
             AND length(split_part(content, '.', 2)) <= decimals END)
)
SELECT entity, run_id, count(null_values) AS rows_loaded,
       count(*) - count(null_values) AS rows_rejected,
       coalesce(sum(null_values), 0)::BIGINT AS null_values
FROM staged_records LEFT JOIN loaded USING (record_id) GROUP BY entity, run_id
"""

LOAD_RAW_RECORDS = f"""
WITH {STAGED}, files AS (
    SELECT entity, run_id, file_path, count(*) AS rows_parsed,
           count(*) FILTER (is_readable) AS rows_loaded
    FROM staged GROUP BY ALL
    UNION ALL
    SELECT entity, run_id, NULL, 0, 0
    FROM (SELECT entity, run_id FROM run_audit EXCEPT SELECT entity, run_id FROM staged_records)
    WHERE entity IN (SELECT entity FROM staged_records)
)
SELECT *, total_rows_loaded = 0 AS nothing_loaded
FROM (SELECT *, (sum(rows_loaded) OVER (PARTITION BY entity, run_id))::BIGINT AS total_rows_loaded
      FROM files)
"""

INGEST_PAYMENTS = """
SELECT status, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_loaded,
       sum(amount) FILTER (is_new) AS amount_loaded, max(payment_id) AS max_payment_id
FROM (
    SELECT status, amount, payment_id, false AS is_new FROM wh_payments
    UNION ALL
    SELECT nullif(status, 'NULL_VALUE'), amount, payment_id, true FROM src_payments
    WHERE payment_id::HUGEINT - (SELECT coalesce(max(payment_id), -1) FROM wh_payments)
          BETWEEN 1 AND 6000000000
)
GROUP BY status
"""

INGEST_LATE_PAYMENTS = f"""
WITH marked AS (
    SELECT *, (SELECT coalesce(max(modified_at), {DEFAULT_TIME_WATERMARK}) FROM wh_payments) AS watermark
    FROM src_payments ANTI JOIN wh_payments USING (payment_id, modified_at)
)
SELECT payment_id, nullif(status, 'NULL_VALUE') AS status, amount, modified_at,
       date_sub('week', watermark - INTERVAL 14 DAY, modified_at)::INT AS iteration,
       modified_at <= watermark AS was_late
FROM marked
WHERE modified_at >= watermark - INTERVAL 14 DAY AND modified_at < TIMESTAMP '2024-02-01'
"""

CATCH_UP_PAYMENTS = """
WITH RECURSIVE runs AS (
    SELECT 1 AS run_number, coalesce(max(payment_id), -1) AS start_watermark FROM wh_payments
    UNION ALL
    SELECT run_number + 1, max(payment_id)
    FROM runs JOIN src_payments ON payment_id::HUGEINT - start_watermark BETWEEN 1 AND 300000000
    GROUP BY run_number
), ahead AS (
    SELECT runs.*, (payment_id::HUGEINT - start_watermark - 1) // 100000000 AS chunk
    FROM runs LEFT JOIN src_payments ON payment_id > start_watermark
)
SELECT run_number, start_watermark, count(*) FILTER (chunk < 3) AS rows_loaded,
       (count(DISTINCT chunk) FILTER (chunk < 3))::INT AS chunks_landed,
       count(*) FILTER (chunk >= 3) AS rows_remaining
FROM ahead GROUP BY run_number, start_watermark
"""

PAYMENT_SUMMARY = f"""
WITH {CURRENT_PAYMENTS}
SELECT country, date_trunc('month', created_at)::DATE AS created_month, status,
       count(*) AS payment_count, sum(amount) AS amount_total,
       (SELECT count(*) FROM current_payments) AS total_rows_loaded, 'run-1' AS run_id
FROM current_payments LEFT JOIN wh_accounts USING (account_id)
GROUP BY country, created_month, status
"""

COUNTRY_TURNOVER = """
SELECT account_id, holder_name, count(*) AS payment_count, sum(amount) AS amount_total
FROM src_payments JOIN src_accounts USING (account_id)
WHERE status = 'settled' AND country = 'XA' GROUP BY ALL
"""

CONSOLIDATE_SERVERS = """
WITH homes AS (
    SELECT database_name AS tenant_db, min(server_name) AS server
    FROM check_catalog WHERE table_type = 'source' GROUP BY ALL
), keys AS (
    SELECT entity, coalesce(server, 'unassigned') AS source_server, is_stored, key,
           CASE WHEN entity = 'payments' THEN coalesce(
               max(key) FILTER (is_stored) OVER (PARTITION BY entity, source_server), -1
           ) END AS start_watermark,
           NOT is_stored AND (key - start_watermark BETWEEN 1 AND 6000000000) IS NOT FALSE
               AS is_new,
           is_new OR (is_stored AND entity = 'payments') AS stays
    FROM (SELECT 'payments' AS entity, tenant_db, true AS is_stored, payment_id AS key
          FROM wh_payments
          UNION ALL SELECT 'payments', tenant_db, false, payment_id FROM src_payments
          UNION ALL SELECT 'accounts', tenant_db, true, account_id FROM wh_accounts
          UNION ALL SELECT 'accounts', tenant_db, false, account_id FROM src_accounts)
    LEFT JOIN homes USING (tenant_db)
)
SELECT entity, source_server, start_watermark, count(*) FILTER (is_stored) AS rows_before,
       count(*) FILTER (is_new) AS rows_loaded, count(*) FILTER (stays) AS rows_after,
       max(key) FILTER (stays) AS max_key
FROM keys GROUP BY ALL
"""

UPSERT_BY_STEPS = f"""
WITH bounds AS (
    SELECT coalesce(max(modified_at), {DEFAULT_TIME_WATERMARK}) AS lo, lo + INTERVAL 35 DAY AS horizon,
           if(horizon > {AS_OF}, {AS_OF} + INTERVAL 1 DAY, horizon) AS hi
    FROM wh_payments
), changed AS (
    SELECT {PAYMENT_AFTER_LANDING}, {LINEAGE_COLUMNS}
    FROM src_payments SEMI JOIN bounds ON modified_at > lo AND modified_at <= hi
)
FROM wh_payments ANTI JOIN changed USING (payment_id) UNION ALL FROM changed
"""

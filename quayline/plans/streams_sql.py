"""DuckDB reference queries for the plans in ``streams``, run as one batch over the full input."""

from quayline.plans.ledger_sql import (
    AS_OF,
    PAYMENT_AFTER_LANDING,
    PAYMENT_COLUMNS,
    STAGED,
    TARGET_ENTRIES,
    TYPED_PAYMENTS,
    sliced_shipments,
    whole_minutes,
)

APPEND_PAYMENTS = f"""
WITH {TYPED_PAYMENTS}
SELECT record_id, {PAYMENT_COLUMNS}, run_id, job_id, job_run_at FROM typed_payments WHERE NOT is_bad
"""

FOLLOWED_PAYMENTS = f"""
SELECT {PAYMENT_AFTER_LANDING}, if(created_at < DATE '2024-01-01', 'backfill-1', 'run-1') AS run_id,
       'job-1' AS job_id, {AS_OF} AS job_run_at
FROM src_payments
"""

NEWEST_PAYMENTS = f"""
WITH {TYPED_PAYMENTS}
SELECT payment_id, record_id, status, amount, modified_at, run_id,
       count(*) OVER (PARTITION BY payment_id) AS records_seen
FROM typed_payments WHERE NOT is_bad
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id ORDER BY modified_at DESC NULLS LAST, record_id DESC)
"""

# Omit fetched_at because its value depends on arrival order.
DISTINCT_TICKETS = """
SELECT DISTINCT object_id, sha256(doc_json) AS doc_sha256 FROM ticket_docs
WHERE doc_json IS NOT NULL
"""

ROUTED_RECORDS = f"""
WITH {STAGED}
SELECT entity, run_id,
       CASE WHEN entity NOT IN (SELECT entity FROM entity_configs) THEN 'unknown_entity'
            WHEN is_readable THEN 'loaded' ELSE 'unreadable' END AS route,
       count(*) AS record_count, max(landed_at) AS last_landed_at
FROM staged GROUP BY entity, run_id, route
"""

SHIPMENT_TOTALS = f"""
WITH {sliced_shipments("created_at, updated_at", 50)}
SELECT slice_date, slice_label, count(*) AS document_count, sum(declared_value) AS declared_total
FROM sliced JOIN shipment_docs USING (object_id) GROUP BY ALL
"""

PAIRED_READINGS = """
WITH readings AS (SELECT DISTINCT * FROM measurement_log)
SELECT t.table_id, t.job_id AS target_job_id, s.job_id AS source_job_id, t.run_id,
       t.total AS tgt_row_count, s.total AS src_row_count, s.total - t.total AS row_difference
FROM readings t
LEFT JOIN readings s
  ON s.table_id = t.table_id AND s.run_id = t.run_id AND s.environment <> 'warehouse'
 AND s.log_datetime BETWEEN t.log_datetime - INTERVAL 60 MINUTE AND t.log_datetime
WHERE t.environment = 'warehouse'
"""

ALARM_TRANSITIONS = f"""
WITH {TARGET_ENTRIES}, judged AS (
    SELECT DISTINCT table_id, job_id, log_datetime,
           {whole_minutes("max_datetime", "log_datetime")} AS lag_minutes,
           CASE WHEN lag_minutes <= data_freshness_threshold THEN 'cleared' ELSE 'raised'
           END AS transition
    FROM measurement_log JOIN target_entries USING (table_id)
    WHERE environment = 'warehouse' AND data_freshness_threshold IS NOT NULL
)
SELECT * FROM judged
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (
    PARTITION BY table_id ORDER BY log_datetime, job_id)
"""

LANDING_SESSIONS = """
WITH openings AS (
    SELECT entity, landed_at AS first_landed_at FROM staged_records
    QUALIFY coalesce(
        landed_at > lag(landed_at) OVER (PARTITION BY entity ORDER BY landed_at)
                    + INTERVAL 30 MINUTE, true)
)
SELECT s.entity, first_landed_at, max(landed_at) AS last_landed_at, count(*) AS record_count,
       count(DISTINCT file_path) AS file_count
FROM staged_records s ASOF JOIN openings o ON o.entity = s.entity AND landed_at >= first_landed_at
GROUP BY ALL
"""

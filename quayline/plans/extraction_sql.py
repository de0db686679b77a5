"""DuckDB SQL for the expected ``extraction`` results. Chunks are enumerated, not computed per row."""

from quayline.plans.ledger_sql import (
    ACCOUNT_AFTER_LANDING,
    AS_OF,
    DEFAULT_TIME_WATERMARK,
    LINEAGE_COLUMNS,
    PAYMENT_AFTER_LANDING,
)


def _upper_bound_sql(days: int) -> str:
    range_end = f"origin + INTERVAL {days} DAY"
    return f"CASE WHEN {range_end} > {AS_OF} THEN {AS_OF} + INTERVAL 1 DAY ELSE {range_end} END"


ACCOUNT_SNAPSHOT = f"SELECT {ACCOUNT_AFTER_LANDING}, {LINEAGE_COLUMNS}, 0 AS iteration FROM src_accounts"

NEW_PAYMENTS = f"""
WITH chunks AS (
    SELECT n, (SELECT coalesce(max(payment_id), -1) FROM wh_payments) + n * 100000000 AS lo
    FROM range(15) r(n)
)
SELECT p.{PAYMENT_AFTER_LANDING}, {LINEAGE_COLUMNS}, n::INT AS iteration
FROM src_payments p JOIN chunks ON payment_id > lo AND payment_id <= lo + 100000000
"""

CHANGED_PAYMENTS = f"""
WITH chunks AS (
    SELECT n, origin + to_days(3 * n) AS lo,
           least(origin + to_days(3 * n + 3), {_upper_bound_sql(30)}) AS hi
    FROM (SELECT coalesce(max(modified_at), {DEFAULT_TIME_WATERMARK}) AS origin, unnest(range(11)) AS n
          FROM wh_payments)
)
SELECT p.{PAYMENT_AFTER_LANDING}, {LINEAGE_COLUMNS}, n::INT AS iteration
FROM src_payments p JOIN chunks ON modified_at > lo AND modified_at <= hi
"""

BACKFILL_PAYMENTS = f"""
WITH chunks AS (SELECT n, TIMESTAMP '2023-12-05' + to_days(7 * n) AS lo FROM range(7) r(n))
SELECT p.{PAYMENT_AFTER_LANDING}, 'backfill-1' AS run_id, 'job-1' AS job_id,
       {AS_OF} AS job_run_at, n::INT AS iteration
FROM src_payments p
JOIN chunks ON modified_at > lo
           AND modified_at <= least(lo + INTERVAL 7 DAY, TIMESTAMP '2024-01-19')
"""

TENANT_INCREMENTS = f"""
WITH origins AS (
    SELECT tenant_db, coalesce(
        (SELECT max(modified_at) FROM wh_payments w WHERE w.tenant_db = t.tenant_db),
        {DEFAULT_TIME_WATERMARK}) AS origin
    FROM (SELECT DISTINCT tenant_db FROM src_payments) t
), chunks AS (
    SELECT tenant_db, n::INT AS iteration, origin + to_days(6 * n) AS lower_watermark,
           least(origin + to_days(6 * n + 6), {_upper_bound_sql(20)}) AS upper_watermark
    FROM (SELECT *, unnest(range(4)) AS n FROM origins)
)
SELECT c.*, count(payment_id) AS rows_landed
FROM chunks c
LEFT JOIN src_payments p
  ON p.tenant_db = c.tenant_db AND modified_at > lower_watermark AND modified_at <= upper_watermark
WHERE lower_watermark < upper_watermark
GROUP BY ALL
"""

SEGMENT_ORDERS = """
SELECT o_orderkey AS order_key, nullif(c_name, 'NULL_VALUE') AS customer_name,
       o_orderdate AS order_date, count(l_orderkey) AS line_count,
       max(l_shipdate) AS last_ship_date
FROM orders
JOIN customer ON c_custkey = o_custkey AND c_mktsegment = 'BUILDING'
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
"""

TENANT_BACKLOG = f"""
WITH marks AS (
    SELECT t.tenant_db, coalesce(max(payment_id), -1) AS key_watermark,
           coalesce(max(modified_at), {DEFAULT_TIME_WATERMARK}) AS time_watermark
    FROM (SELECT tenant_db FROM src_payments UNION SELECT tenant_db FROM wh_payments) t
    LEFT JOIN wh_payments w ON w.tenant_db IS NOT DISTINCT FROM t.tenant_db
    GROUP BY t.tenant_db
)
SELECT m.*,
       count(payment_id) FILTER (payment_id > key_watermark) AS pending_by_key,
       count(payment_id) FILTER (modified_at > time_watermark) AS pending_by_time,
       count(payment_id) FILTER (modified_at IS NULL) AS undated_rows
FROM marks m LEFT JOIN src_payments p ON p.tenant_db IS NOT DISTINCT FROM m.tenant_db
GROUP BY ALL
"""

PAYMENT_KEY_GAPS = """
SELECT last_key, next_key, gap::DECIMAL(20, 0) AS gap, gap > 1500000000 AS stalls_run, rows_beyond
FROM (
    SELECT payment_id AS last_key, lead(payment_id) OVER by_key AS next_key,
           lead(payment_id::HUGEINT) OVER by_key - payment_id AS gap,
           count(*) OVER () - row_number() OVER by_key AS rows_beyond,
           count(*) OVER () AS key_count,
           max(payment_id::HUGEINT) OVER () - min(payment_id) OVER () AS span
    FROM src_payments WINDOW by_key AS (ORDER BY payment_id)
)
WHERE gap * (key_count - 1) > 5 * span
"""

"""DuckDB reference queries that define the expected output of the ``landing`` plans."""

from quayline.plans.ledger_sql import (
    CHECKED_PAYMENT_COLUMNS,
    COLUMN_LISTS,
    TYPE_PATTERNS,
    LINEAGE_COLUMNS,
    PAYMENT_AFTER_LANDING,
    PAYMENT_COLUMNS,
    STAGED,
    TYPED_PAYMENTS,
    after_landing,
    parsed,
)

CUSTOMER_SNAPSHOT = f"""
SELECT c_custkey, c_name, c_nationkey::BIGINT AS c_nationkey, c_acctbal, c_mktsegment,
       {LINEAGE_COLUMNS}, 0 AS iteration
FROM (SELECT {after_landing("c_name c_mktsegment", "c_acctbal")} FROM customer)
"""

PAYMENTS_AS_CSV = f"SELECT {PAYMENT_AFTER_LANDING} FROM src_payments"

EVENTS_AS_JSON = f"SELECT {after_landing('event_type props', 'value')} FROM events"

_LINE_AFTER_LANDING = after_landing(
    "l_returnflag l_linestatus", "l_quantity l_extendedprice l_discount l_tax"
)

LINES_AS_PARQUET = f"""
SELECT * REPLACE (l_linenumber::BIGINT AS l_linenumber)
FROM (SELECT {_LINE_AFTER_LANDING} FROM lineitem)
"""

LONG_TEXT_AS_CSV = """
SELECT source_table, row_id, length(body) AS char_count, sha256(body) AS text_sha256
FROM (
    SELECT 'documents' AS source_table, doc_id AS row_id, nullif(text, 'NULL_VALUE') AS body
    FROM documents
    UNION ALL SELECT 'pages', page_id, nullif(html, 'NULL_VALUE') FROM pages
)
"""

PAYMENT_CHUNKS = """
SELECT 'run-1' AS run_id, ((payment_id - lo) // ((hi - lo) // 24 + 1))::INT AS iteration,
       count(*) AS row_count, min(payment_id) AS min_payment_id, max(payment_id) AS max_payment_id
FROM (SELECT payment_id, min(payment_id) OVER () AS lo, max(payment_id) OVER () AS hi
      FROM src_payments)
GROUP BY iteration
"""

STAMPED_ACCOUNTS = f"SELECT *, {LINEAGE_COLUMNS} FROM src_accounts"

ENCODED_ACCOUNTS = (
    "SELECT coalesce(COLUMNS(*)::VARCHAR, 'NULL_VALUE') FROM src_accounts"
)

_CHECKED_VALUES = " UNION ALL ".join(
    f"""SELECT record_id, run_id, {position} AS place, '{name}' AS column_name,
               '{data_type}' AS declared_type, {name} AS landed_value
        FROM landed_payments WHERE {parsed(name, data_type)} IS NULL"""
    for position, (name, data_type) in enumerate(CHECKED_PAYMENT_COLUMNS.items())
)

DECODED_PAYMENTS = f"""
WITH {TYPED_PAYMENTS}, reasons AS (
    SELECT record_id, string_agg(column_name, ',' ORDER BY place) AS reject_reason
    FROM ({_CHECKED_VALUES}) WHERE landed_value <> 'NULL_VALUE' GROUP BY record_id
)
SELECT record_id, {PAYMENT_COLUMNS}, run_id, job_id, job_run_at, reject_reason
FROM typed_payments LEFT JOIN reasons USING (record_id)
"""

MALFORMED_VALUES = f"""
SELECT * EXCLUDE (place),
       CASE WHEN landed_value = 'NULL_VALUE' THEN 'null_key' ELSE 'malformed' END AS reason
FROM ({_CHECKED_VALUES})
WHERE landed_value <> 'NULL_VALUE' OR column_name = 'payment_id'
"""


def _list_difference_sql(left: str, right: str) -> str:
    difference = (
        f"list_sort(list_distinct(list_filter({left}, lambda n: n NOT IN {right})))"
    )
    return f"CASE WHEN names IS NOT NULL THEN coalesce(array_to_string({difference}, ','), '') END"


STAGED_FILE_COLUMNS = f"""
WITH {STAGED}, {COLUMN_LISTS}, layouts AS (
    SELECT entity, file_path, count(*) AS record_count,
           list_filter(list_transform(json_keys(body), lambda k: replace(upper(k), ' ', '')),
                       lambda k: k NOT IN ('RUN_ID', 'JOB_ID', 'JOB_RUN_AT')) AS found
    FROM staged WHERE is_readable GROUP BY entity, file_path, found
)
SELECT entity, file_path, coalesce(array_to_string(found, ','), '') AS found_columns, record_count,
       CASE WHEN names IS NULL THEN 'no_config' WHEN found = names THEN 'match'
            WHEN list_sort(found) = list_sort(names) THEN 'reordered' ELSE 'different'
       END AS verdict,
       {_list_difference_sql("names", "found")} AS missing_columns,
       {_list_difference_sql("found", "names")} AS extra_columns
FROM layouts LEFT JOIN column_lists USING (entity)
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN 100 * count({parsed('content', data_type)}) >= 95 * count(content) THEN '{data_type}'"
    for data_type in TYPE_PATTERNS
)

STAGED_FIELD_DRIFT = f"""
WITH {STAGED}, {COLUMN_LISTS}, fields AS (
    SELECT entity, landed_at, records, unnest(json_keys(body)) AS field_name,
           nullif(unnest(json_extract_string(body, '$.*')), 'NULL_VALUE') AS content
    FROM (SELECT *, count(*) OVER (PARTITION BY entity) AS records FROM staged WHERE is_readable)
)
SELECT entity, field_name, count(*) AS present_count, max(records) - count(*) AS absent_count,
       count(*) - count(content) AS null_count,
       min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at,
       coalesce(bool_or(list_contains(names, field_name)), false) AS in_contract,
       CASE WHEN count(content) = 0 THEN NULL {_TYPE_INFERENCE_CASES} ELSE 'string' END AS fitting_type
FROM fields LEFT JOIN column_lists USING (entity)
WHERE field_name NOT IN ('RUN_ID', 'JOB_ID', 'JOB_RUN_AT')
GROUP BY entity, field_name
"""

"""DuckDB SQL fragments shared by the plans' reference queries."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

TYPE_PATTERNS = {
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "bigint": r"-?[0-9]+(\.0)?",
    "decimal(18,2)": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "double": r"-?(inf|Infinity|[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?",
}

CHECKED_PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "account_id": "bigint",
    "amount": "decimal(18,2)",
    "fx_rate": "double",
    "confirmed": "boolean",
    "value_date": "date",
    "created_at": "timestamp",
    "modified_at": "timestamp",
    "job_run_at": "timestamp",
}

AS_OF = "TIMESTAMP '2024-01-31 00:00:00'"
DEFAULT_TIME_WATERMARK = "TIMESTAMP '2023-12-01 00:00:00'"
LINEAGE_COLUMNS = f"'run-1' AS run_id, 'job-1' AS job_id, {AS_OF} AS job_run_at"

PAYMENT_COLUMNS = """payment_id, tenant_db, account_id, status, amount, fx_rate, confirmed,
    value_date, memo, created_at, modified_at"""


def parsed(text: str, data_type: str) -> str:
    """Build an expression that casts landed text to ``data_type``, yielding null if it is invalid."""
    year_check = (
        f" AND {text} NOT LIKE '0000%'" if data_type in ("date", "timestamp") else ""
    )
    format_check = (
        f"regexp_full_match({text}, '{TYPE_PATTERNS[data_type]}'){year_check}"
    )
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS {data_type}) END"


def after_landing(string_columns: str, double_columns: str = "") -> str:
    """Build a select list of all columns that maps ``'NULL_VALUE'`` and NaN to null, as landing does."""
    replacements = [
        f"nullif({name}, 'NULL_VALUE') AS {name}" for name in string_columns.split()
    ]
    replacements += [
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns.split()
    ]
    return f"* REPLACE ({', '.join(replacements)})"


def whole_minutes(start: str, end: str) -> str:
    """Build an expression for the elapsed minutes, truncated toward zero."""
    return f"date_sub('minute', {start}, {end})"


PAYMENT_AFTER_LANDING = after_landing("tenant_db status memo", "fx_rate")
ACCOUNT_AFTER_LANDING = after_landing("tenant_db holder_name country")

CURRENT_PAYMENTS = """current_payments AS (
    SELECT * FROM wh_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY job_run_at DESC, job_id DESC) = 1
)"""

_PARSED_COLUMNS = ", ".join(
    f"{parsed(f'l.{n}', t)} AS {n}" for n, t in CHECKED_PAYMENT_COLUMNS.items()
)
_IS_MALFORMED = " OR ".join(
    f"(l.{n} <> 'NULL_VALUE' AND {parsed(f'l.{n}', t)} IS NULL)"
    for n, t in CHECKED_PAYMENT_COLUMNS.items()
)

TYPED_PAYMENTS = f"""typed_payments AS (
    SELECT record_id, run_id, job_id, {_PARSED_COLUMNS},
           nullif(l.tenant_db, 'NULL_VALUE') AS tenant_db,
           nullif(l.status, 'NULL_VALUE') AS status,
           nullif(l.memo, 'NULL_VALUE') AS memo,
           l.payment_id = 'NULL_VALUE' OR {_IS_MALFORMED} AS is_bad
    FROM landed_payments l
)"""

STAGED = """staged AS (
    SELECT *, coalesce(
        json_type(body) = 'OBJECT'
        AND len(list_distinct(json_keys(body))) = len(json_keys(body))
        AND len(list_filter(json_type(body, '$.*'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0,
        false) AS is_readable
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM staged_records)
)"""

COLUMN_LISTS = """column_lists AS (
    SELECT entity,
           list_transform(json_keys(listed), lambda name: replace(upper(name), ' ', '')) AS names,
           json_extract_string(listed, '$.*') AS types
    FROM (SELECT entity, TRY_CAST(config_json AS JSON) -> '$.target.target_column_list' AS listed
          FROM entity_configs)
    WHERE len(json_keys(listed)) > 0
)"""

TARGET_ENTRIES = """target_entries AS (
    SELECT *, concat_ws('.', database_name, schema_name, table_name) AS full_name
    FROM check_catalog WHERE table_type = 'target' AND server_name = 'warehouse'
)"""


def day_slices(minutes: int) -> str:
    """Build a CTE that splits a day into labeled time slices with bounds in minutes."""
    return f"""slices AS (
    SELECT lo, hi,
           printf('%02d%02d-%02d%02d', lo // 60, lo % 60, hi // 60, hi % 60) AS slice_label
    FROM (SELECT lo, least(lo + {minutes}, 1440) AS hi FROM range(0, 1440, {minutes}) r(lo))
)"""


def sliced_shipments(date_fields: str, minutes: int) -> str:
    """Build CTEs that map each shipment's date fields to distinct time slices using a range join."""
    return f"""{day_slices(minutes)}, sliced AS (
    SELECT DISTINCT object_id, moment::DATE AS slice_date, slice_label
    FROM (SELECT object_id, unnest([{date_fields}]) AS moment FROM shipment_docs)
    JOIN slices ON moment >= moment::DATE + to_minutes(lo)
               AND moment < moment::DATE + to_minutes(hi)
)"""

"""DuckDB SQL queries for the expected results of the ``documents`` plans."""

from quayline.plans.ledger_sql import day_slices, sliced_shipments

_ALL_DATE_FIELDS = "created_at, updated_at, delivery.delivered_at"
_ISO_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?Z"
)

READABLE_TICKETS = """tickets AS (
    SELECT object_id, fetched_at, TRY_CAST(doc_json AS JSON) AS doc FROM ticket_docs
    WHERE json_type(TRY_CAST(doc_json AS JSON)) = 'OBJECT'
)"""


def string_at(doc: str, path: str) -> str:
    """Build a SQL expression that extracts the JSON string at ``path``, or null if not a string."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {doc} ->> '$.{path}' END"


def date_at(doc: str, path: str) -> str:
    """Build a SQL expression that parses the Extended JSON date at ``path``, or null if invalid."""
    iso_string = string_at(doc, f'{path}."$date"')
    epoch_millis = string_at(doc, f'{path}."$date"."$numberLong"')
    return f"""CASE
        WHEN regexp_full_match({iso_string}, '{_ISO_TIME_PATTERN}') AND {iso_string} NOT LIKE '0000%'
        THEN TRY_CAST(rtrim({iso_string}, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match({epoch_millis}, '-?[0-9]+')
         AND TRY_CAST({epoch_millis} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(TRY_CAST({epoch_millis} AS BIGINT)) END"""


def _integer_at(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"


_OID = string_at("doc", '_id."$oid"')
_REFUND = string_at("doc", 'refund."$numberDecimal"')


def _ticket_copies_sql(start_date: str, minutes: int, condition: str) -> str:
    return f"""
WITH {READABLE_TICKETS}, {day_slices(minutes)}, moments AS (
    SELECT fetch_number, {_OID} AS oid,
           unnest([{date_at("doc", "createdAt")}, {date_at("doc", "updatedAt")}]) AS moment
    FROM (SELECT *, row_number() OVER () AS fetch_number FROM tickets WHERE {condition})
)
SELECT moment::DATE AS slice_date, slice_label, oid, count(DISTINCT fetch_number) AS copies
FROM moments
JOIN slices ON moment >= moment::DATE + to_minutes(lo) AND moment < moment::DATE + to_minutes(hi)
WHERE moment >= DATE '{start_date}' AND moment < DATE '2024-01-31'
GROUP BY ALL
"""


SHIPMENTS_IN_RANGE = f"""
WITH {sliced_shipments(_ALL_DATE_FIELDS, 420)}
SELECT slice_date, slice_label, object_id, status, declared_value, len(parcels)::INT AS parcel_count
FROM sliced JOIN shipment_docs USING (object_id)
WHERE slice_date >= DATE '2023-12-10' AND slice_date < DATE '2024-01-25'
  AND status IS DISTINCT FROM 'draft'
"""

RECENT_TICKETS = _ticket_copies_sql("2024-01-24", 60, "true")

URGENT_TICKETS = _ticket_copies_sql(
    "2024-01-01",
    1440,
    """(doc ->> '$.status') <> 'closed' AND (json_exists(doc, '$.refund') OR (
        json_type(doc, '$.priority') <> 'VARCHAR' AND TRY_CAST(doc ->> '$.priority' AS DOUBLE) >= 3
    ))""",
)

SHIPMENT_TAGS = f"""
SELECT * FROM (
    SELECT object_id, '_id' AS field_path, '$oid' AS tag, object_id AS tagged_text
    FROM shipment_docs
    UNION ALL
    SELECT object_id, field_path, '$date', CASE
        WHEN moment < DATE '1970-01-01' THEN floor(epoch_us(moment) / 1000)::BIGINT::VARCHAR
        ELSE replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') END
    FROM (SELECT object_id, unnest([{_ALL_DATE_FIELDS}]) AS moment,
                 unnest(['created_at', 'updated_at', 'delivery.delivered_at']) AS field_path
          FROM shipment_docs)
    UNION ALL
    SELECT object_id, 'declared_value', '$numberDecimal', declared_value::VARCHAR FROM shipment_docs
    UNION ALL
    SELECT object_id, 'signature', '$binary', to_base64(signature) FROM shipment_docs
    UNION ALL
    SELECT object_id, 'parcels.' || (place - 1) || '.weight_kg', '$numberDouble',
           CASE WHEN isnan(weight) THEN 'NaN' WHEN weight > 0 THEN 'Infinity' ELSE '-Infinity' END
    FROM (SELECT object_id, unnest(parcels).weight_kg AS weight,
                 generate_subscripts(parcels, 1) AS place FROM shipment_docs)
    WHERE NOT isfinite(weight)
)
WHERE tagged_text IS NOT NULL
"""

_WITH_PARCELS = """shipment_docs LEFT JOIN (
    SELECT object_id, unnest(parcels) AS parcel, generate_subscripts(parcels, 1) AS place
    FROM shipment_docs
) USING (object_id)"""
_PARCEL_COLUMNS = """(place - 1)::INT AS parcel_index, parcel.sku AS sku, parcel.quantity AS quantity,
       parcel.weight_kg AS weight_kg"""

SHIPMENTS_AS_JSON = f"""
SELECT object_id, account_id, status, date_trunc('millisecond', created_at) AS created_at,
       date_trunc('millisecond', updated_at) AS updated_at, delivery.carrier AS carrier,
       date_trunc('millisecond', delivery.delivered_at) AS delivered_at,
       delivery.address.city AS city, delivery.address.country AS country, declared_value, tags,
       hex(signature) AS signature_hex, {_PARCEL_COLUMNS}
FROM {_WITH_PARCELS}
"""

SHIPMENTS_AS_TABLE = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_type, object_id, {_PARCEL_COLUMNS},
       len(parcels)::INT AS parcel_count, delivery.carrier AS carrier,
       delivery.delivered_at AS delivered_at, delivery.address.city AS city, tags,
       lower(hex(signature)) AS signature_hex, strftime(created_at, '%H:%M:%S.%f') AS created_time,
       epoch_us(updated_at) AS updated_micros
FROM {_WITH_PARCELS}
"""

# File names are excluded because Spark generates them.
SHIPMENT_BATCHES = """
WITH days AS (
    SELECT updated_at::DATE AS slice_date, count(*) AS documents,
           (SELECT least(ceil(count(*) / 200), 100000)::BIGINT FROM shipment_docs) AS batch_size
    FROM shipment_docs WHERE updated_at IS NOT NULL GROUP BY slice_date
)
SELECT slice_date, '0000-2400' AS slice_label, (skipped // batch_size)::INT AS batch_number,
       least(batch_size, documents - skipped) AS document_count
FROM (SELECT *, unnest(range(0, documents, batch_size)) AS skipped FROM days)
"""

CAPPED_SHIPMENT_FILES = """
SELECT created_at::DATE AS slice_date, '0000-2400' AS slice_label, count(*) AS document_count,
       true AS within_batch_size
FROM shipment_docs WHERE created_at >= DATE '2023-12-01' AND created_at < DATE '2024-01-31'
GROUP BY slice_date
"""

INGEST_SHIPMENTS = f"""
WITH {sliced_shipments("created_at, updated_at", 1440)}, copies AS (
    SELECT object_id, count(*)::INT AS landed_copies FROM sliced
    WHERE slice_date >= DATE '2023-12-01' AND slice_date < DATE '2024-01-31' GROUP BY object_id
), elements AS (
    SELECT object_id, unnest(parcels) AS parcel, generate_subscripts(parcels, 1) AS place
    FROM shipment_docs
)
SELECT object_id, landed_copies, account_id, delivery.carrier AS carrier, declared_value,
       (place - 1)::INT AS parcel_index, parcel.sku AS sku, parcel.quantity AS quantity,
       parcel.weight_kg AS weight_kg
FROM shipment_docs JOIN copies USING (object_id) LEFT JOIN elements USING (object_id)
"""

LATEST_TICKETS = rf"""
WITH {READABLE_TICKETS}
SELECT object_id, fetched_at, {_integer_at("accountId")} AS account_id,
       CASE WHEN regexp_full_match({string_at("doc", "priority")}, '[0-9]{{1,18}}')
            THEN TRY_CAST(doc ->> '$.priority' AS BIGINT) ELSE {_integer_at("priority")}
       END AS priority,
       {string_at("doc", "status")} AS status, {string_at("doc", "subject")} AS subject,
       {date_at("doc", "createdAt")} AS created_at, {date_at("doc", "updatedAt")} AS updated_at,
       {date_at("doc", "closedAt")} AS closed_at,
       CASE WHEN regexp_full_match({_REFUND}, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?')
            THEN TRY_CAST({_REFUND} AS DECIMAL(18, 2)) END AS refund,
       CASE WHEN json_type(doc, '$.comments') = 'ARRAY'
            THEN json_array_length(doc, '$.comments')::INT END AS comment_count
FROM tickets
QUALIFY 1 = row_number() OVER (
    PARTITION BY object_id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC)
"""

TICKET_SCHEMA = f"""
WITH RECURSIVE {READABLE_TICKETS}, nodes AS (
    SELECT DISTINCT object_id, fetched_at, NULL::VARCHAR AS field_path, doc AS node FROM tickets
    UNION ALL
    SELECT object_id, fetched_at,
           CASE WHEN is_array THEN field_path || '[]' ELSE concat_ws('.', field_path, step) END,
           child
    FROM (SELECT object_id, fetched_at, field_path, json_type(node) = 'ARRAY' AS is_array,
                 unnest(json_keys(node)) AS step,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
          FROM nodes
          WHERE field_path IS NULL
             OR json_keys(node) NOT IN (['$oid'], ['$date'], ['$numberDecimal']))
)
SELECT field_path,
       CASE WHEN json_keys(node) = ['$oid'] THEN 'objectId'
            WHEN json_keys(node) = ['$date'] THEN 'date'
            WHEN json_keys(node) = ['$numberDecimal'] THEN 'decimal'
            WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
            THEN lower(json_type(node))
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS value_type,
       count(*) AS value_count, count(DISTINCT object_id) AS document_count,
       min(fetched_at) AS first_fetched_at
FROM nodes WHERE field_path IS NOT NULL GROUP BY ALL
"""

TICKET_FETCH_DELAYS = f"""
WITH {READABLE_TICKETS}, changes AS (
    SELECT object_id, min(fetched_at) AS first_fetch,
           coalesce({date_at("doc", "updatedAt")}, {date_at("doc", "createdAt")}) AS changed_at
    FROM tickets GROUP BY object_id, changed_at
)
SELECT greatest(first_fetch::DATE - changed_at::DATE + 1, 1)::INT AS days_needed,
       count(*) AS change_count,
       (sum(count(*)) OVER (ORDER BY days_needed))::BIGINT AS covered_changes,
       covered_changes / sum(count(*)) OVER () AS covered_share
FROM changes WHERE changed_at IS NOT NULL GROUP BY days_needed
"""

SHIPMENTS_CREATED_THIS_YEAR = """
SELECT object_id, created_at AS first_match FROM shipment_docs
WHERE created_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
"""

SHIPMENTS_UPDATED_LAST_WEEK = """
SELECT object_id, updated_at AS first_match FROM shipment_docs
WHERE DATE '2024-01-30' - updated_at::DATE BETWEEN 0 AND 6
"""

UNSIGNED_DELIVERIES = """
SELECT object_id, delivery.delivered_at AS first_match FROM shipment_docs
WHERE delivery.delivered_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
  AND status = 'delivered' AND declared_value >= 100 AND signature IS NULL
"""

ACTIVE_BULK_SHIPMENTS = f"""
SELECT object_id, count(*)::INT AS matched_fields, min(moment) AS first_match
FROM (
    SELECT object_id, unnest([{_ALL_DATE_FIELDS}]) AS moment FROM shipment_docs
    WHERE delivery.address.country IN ('XA', 'XB')
      AND len(list_filter(parcels, lambda p: p.quantity >= 2)) > 0
      AND coalesce(len(list_filter(tags, lambda t: t = 'test')), 0) = 0
)
WHERE moment >= DATE '2024-01-01' AND moment < DATE '2024-01-31' GROUP BY object_id
"""

SHIPMENTS_PER_SLICE = f"""
WITH {sliced_shipments("created_at", 420)}
SELECT slice_date, slice_label, count(*) AS document_count FROM sliced GROUP BY ALL
"""

SHIPMENT_SLICES = f"WITH {sliced_shipments(_ALL_DATE_FIELDS, 60)} SELECT * FROM sliced"

BALANCED_SHIPMENT_SLICES = """
WITH RECURSIVE stamps AS (
    SELECT updated_at::DATE AS slice_date, hour(updated_at) * 60 + minute(updated_at) AS at_minute,
           (SELECT least(ceil(count(*) / 500), 100000) FROM shipment_docs) AS batch_size
    FROM shipment_docs WHERE updated_at IS NOT NULL
), slices AS (
    SELECT slice_date, 0 AS lo, 1440 AS hi, count(*) AS document_count,
           count(*) > max(batch_size) AS oversized
    FROM stamps GROUP BY slice_date
    UNION ALL
    SELECT slice_date,
           CASE WHEN at_minute < (lo + hi) // 2 THEN lo ELSE (lo + hi) // 2 END,
           CASE WHEN at_minute < (lo + hi) // 2 THEN (lo + hi) // 2 ELSE hi END,
           count(*), count(*) > max(batch_size)
    FROM slices JOIN stamps USING (slice_date)
    WHERE oversized AND hi - lo > 1 AND at_minute >= lo AND at_minute < hi GROUP BY 1, 2, 3
)
SELECT slice_date, printf('%02d%02d-%02d%02d', lo // 60, lo % 60, hi // 60, hi % 60) AS slice_label,
       document_count, oversized
FROM slices WHERE NOT oversized OR hi - lo = 1
"""

"""DuckDB SQL for individual stored configs. A plan's full result depends on its configs."""

from collections.abc import Sequence

from quayline.plans.documents_sql import READABLE_TICKETS, date_at, string_at
from quayline.plans.ledger_sql import day_slices

_COLLECTION_QUERIES = {
    "shipment_docs": "SELECT *, object_id AS id FROM shipment_docs",
    "ticket_docs": f"""SELECT *, {string_at("doc", '_id."$oid"')} AS id FROM tickets""",
}


def build_slices_sql(
    collection: str, date_fields: Sequence[str], minutes: int, filters: Sequence[str]
) -> str:
    """Build SQL for slice statistics over ``[$first_day, $end_day)``, at ``$batch_size`` per file."""
    timestamps = [
        date_at("doc", name) if collection == "ticket_docs" else name
        for name in date_fields
    ]
    predicate = " AND ".join(f"({condition})" for condition in ("true", *filters))
    return f"""
WITH {READABLE_TICKETS}, {day_slices(minutes)}, moments AS (
    SELECT number, id, unnest([{", ".join(timestamps)}]) AS moment
    FROM (SELECT *, row_number() OVER () AS number FROM ({_COLLECTION_QUERIES[collection]}) WHERE {predicate})
)
SELECT moment::DATE AS slice_date, slice_label, count(DISTINCT number) AS document_count,
       ceil(document_count / $batch_size)::BIGINT, count(DISTINCT id), min(id), max(id)
FROM moments
JOIN slices ON moment >= moment::DATE + to_minutes(lo) AND moment < moment::DATE + to_minutes(hi)
WHERE moment >= $first_day AND moment < $end_day
GROUP BY slice_date, slice_label
"""

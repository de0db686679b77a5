"""Streaming deduplication and aggregation of documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayline.frames import LookupTable
from quayline.jobs.merge import KeyedTable
from quayline.operators.slicing import SLICE_COLUMNS, explode_into_slices
from quayline.sources.lake import Lake
from quayline.sources.warehouse import Transaction
from quayline.streaming.sinks import commit_batches


def drop_redelivered(
    fetches: DataFrame, lake: Lake, table: str, identity: str, text: str
) -> DataStreamWriter:
    """Append documents, deduplicated by ID and an added content hash, ``doc_sha256``.

    Duplicates can arrive arbitrarily late, so the target table serves as the deduplication state.
    Only IDs and hashes within the batch's ID range are read, and only new documents are shuffled.
    """
    dedup_keys = [identity, "doc_sha256"]

    def append_batch(txn: Transaction, batch_df: DataFrame, label: str) -> None:
        if table in txn.table_names:
            batch_keys = LookupTable(batch_df.select(*dedup_keys).distinct())
            min_id, max_id = batch_keys.rows.agg(
                F.min(identity), F.max(identity)
            ).first()
            existing_df = (
                txn.table(table).read().filter(F.col(identity).between(min_id, max_id))
            )
            existing_keys = LookupTable(
                batch_keys.join(
                    existing_df.select(*dedup_keys), dedup_keys, "left_semi"
                )
            )
            batch_df = existing_keys.join(batch_df, dedup_keys, "left_anti").select(
                *batch_df.columns
            )
        txn.put(table, txn.warehouse.stage(batch_df.dropDuplicates(dedup_keys), label))

    hashed_df = fetches.filter(F.col(text).isNotNull()).withColumn(
        "doc_sha256", F.sha2(text, 256)
    )
    return commit_batches(hashed_df, lake, table, append_batch)


def total_by_slice(
    documents: DataFrame,
    lake: Lake,
    table: str,
    times: Sequence[Column],
    minutes: int,
    totals: Mapping[str, Column],
) -> DataStreamWriter:
    """Maintain running aggregates per time slice. Each batch rewrites only affected key ranges."""
    slice_table = KeyedTable(table, SLICE_COLUMNS)

    def upsert_batch(txn: Transaction, updates_df: DataFrame, label: str) -> None:
        slice_table.merge(txn, txn.warehouse.stage(updates_df, label).read())

    grouped = explode_into_slices(documents, times, minutes).groupBy(*SLICE_COLUMNS)
    aggregated_df = grouped.agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return commit_batches(aggregated_df, lake, table, upsert_batch).outputMode("update")

"""Exactly-once micro-batch commits to the warehouse."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayline.errors import CommitConflictError
from quayline.sources.lake import Lake
from quayline.sources.locations import Location, scratch_scope
from quayline.sources.warehouse import Transaction

# Called with the open transaction, the batch DataFrame and a label unique to the batch.
BatchStep = Callable[[Transaction, DataFrame, str], None]


def commit_batches(
    stream_df: DataFrame, lake: Lake, table: str, process_batch: BatchStep
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each batch in a transaction on the main table.

    Spark replays a batch if the query stops after the warehouse commit but before the checkpoint
    commit. The query ID and batch ID are therefore committed with the batch's changes, and
    batches that are already committed are skipped. A lost or rolled-back checkpoint fails the
    stream, because its batch IDs no longer identify the same rows. Only one stream can write to
    a given table.
    """
    checkpoint = Location(lake.spark, lake.checkpoint(table))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        with scratch_scope(), lake.warehouse.transaction(table) as txn:
            last_query_id, last_batch_id = txn.swap_note(
                "batch", [query_id, batch_id]
            ) or (query_id, -1)
            if query_id != last_query_id or batch_id < last_batch_id:
                raise CommitConflictError(
                    f"the checkpoint of {table!r} is behind the warehouse or new"
                )
            if batch_id > last_batch_id:
                process_batch(txn, batch_df, f"batch-{batch_id}")
            else:
                # Stateful operators only commit their state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", checkpoint.path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and then stop, as in a scheduled job."""
    writer.trigger(availableNow=True).start().awaitTermination()

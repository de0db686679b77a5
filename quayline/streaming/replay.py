"""Backfill a streaming job's tables by replaying a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayline.sources.locations import Location
from quayline.streaming.sinks import run_available_now

DEFAULT_DELIVERIES = 3


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    input_folder: Location,
    split_by: str,
    num_batches: int = DEFAULT_DELIVERIES,
) -> None:
    """Write the rows to files in batches, running the job to completion after each batch.

    Rows are assigned to batches by a hash of ``split_by``, so they arrive in arbitrary order. The
    job stops between batches and resumes from its checkpoint, as a scheduled job would.
    Batches already in ``input_folder`` are not rewritten, so a replay is safe to rerun.
    """
    spark = df.sparkSession
    hash_bucket = F.pmod(F.xxhash64(split_by), F.lit(num_batches))
    for batch_index in range(num_batches):
        folder = input_folder / f"delivery_{batch_index}"
        if not (folder / "_SUCCESS").exists():
            df.filter(hash_bucket == batch_index).write.parquet(folder.path)
        reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        run_available_now(job(reader.parquet(input_folder.path)))

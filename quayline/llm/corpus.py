"""Corpus helpers for building row keys and passing text to Python workers in bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayline.sources.locations import Location

BATCH_BYTES = 8 * 2**20
SMALL_INPUT_BYTES = 64 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def row_key() -> Column:
    """Build a row's join key: ``doc_id`` plus a text hash, in case IDs are duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``key`` with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))


def spread(docs_df: DataFrame) -> DataFrame:
    """Repartition a corpus of a few small files across all cores. Return other inputs unchanged."""
    if docs_df.isStreaming:
        return docs_df
    # Unlike DataFrame.inputFiles(), this avoids copying a long file list into Python to count it.
    spark = docs_df.sparkSession
    files = docs_df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    cumulative_sizes = accumulate(Location.of_uri(spark, file).size() for file in files)
    if 0 < len(files) < num_cores and all(
        size <= SMALL_INPUT_BYTES for size in cumulative_sizes
    ):
        return docs_df.repartition(num_cores, "doc_id")
    return docs_df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default 64 MB Arrow batch limit, unless the session sets it explicitly.

    Every core holds several copies of a batch in memory while transferring it to Python.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES // 2)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select the two columns ``iter_text_batches`` reads, replacing null text with an empty string."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their first item's size."""
    start_indices = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(*bounds) for bounds in pairwise([*start_indices.tolist(), len(sizes)])
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield document IDs and texts in batches of a few megabytes, without splitting any text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch["doc_id"][row_slice], batch["text"][row_slice]
    # Python workers are reused across tasks, so release unused memory that Spark may need.
    pa.default_memory_pool().release_unused()


def scan_texts(
    docs_df: DataFrame,
    scan_fn: Callable[[pa.Array], list],
    output_column: str,
    output_type: pa.DataType,
) -> DataFrame:
    """Apply ``scan_fn`` to batches of texts, returning ``doc_id`` and each result in ``output_column``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    output_column: pa.array(scan_fn(texts), output_type),
                }
            )

    schema = (
        f"doc_id bigint, {output_column} {from_arrow_type(output_type).simpleString()}"
    )
    return spread(select_id_and_text(docs_df)).mapInArrow(scan_partition, schema)

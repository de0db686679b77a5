"""Extract relational data into the landing area.

An extraction is one scan and one write. Rows are validated, tagged with lineage and encoded in
the same pass, and each task writes whichever chunks it reads, so no shuffle is needed.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.frames import observe_row_count
from quayline.functions.columns import unique_column_name, named, zero_if_null
from quayline.jobs.logs import write_audit_log
from quayline.model import Entity, Run
from quayline.operators.increments import (
    ITERATION,
    Distance,
    Increment,
    SourceIncrements,
)
from quayline.operators.shaping import (
    conform_columns,
    encode,
    restore_types,
    add_lineage,
)
from quayline.sources.formats import write_text_files
from quayline.sources.lake import Lake
from quayline.sources.landing import Batch, LandedRun

logger = logging.getLogger(__name__)

SegmentReaders = Mapping[str, Callable[[], DataFrame]]


def extract(
    lake: Lake,
    entity: Entity,
    run: Run,
    df: DataFrame,
    parameters: Mapping | None = None,
) -> LandedRun:
    """Write the audit log and land the rows as a run. Without ``iteration`` they go to chunk 0."""
    write_audit_log(lake.warehouse, entity, run, parameters)
    return land(lake, entity, run, {"all": lambda: df})


def extract_with_checkpoints(
    lake: Lake,
    entity: Entity,
    run: Run,
    increment: Increment,
    read_increment: Callable[[Increment], DataFrame],
    checkpoint_interval: Distance,
) -> LandedRun:
    """Extract a large increment, saving progress every ``checkpoint_interval`` of keys or time.

    A job started with the run id of an interrupted job resumes from its last checkpoint.
    """
    write_audit_log(lake.warehouse, entity, run)
    return land(
        lake,
        entity,
        run,
        split_increment(increment, read_increment, checkpoint_interval),
    )


def extract_sources(
    lake: Lake,
    entity: Entity,
    run: Run,
    df: DataFrame,
    cursor_column: str,
    increments: SourceIncrements,
) -> DataFrame:
    """Extract multiple sources as one run, and return a manifest of ``rows_landed`` per chunk."""
    write_audit_log(lake.warehouse, entity, run, databases=increments.sources)
    landed_run = land(
        lake, entity, run, {"all": lambda: increments.take(df, cursor_column)}
    )
    join_keys = [*increments.sources.columns, ITERATION]
    counts_df = (
        landed_run.read().groupBy(*join_keys).agg(F.count("*").alias("rows_landed"))
    )
    manifest_df = increments.chunks().join(counts_df, join_keys, "left")
    return manifest_df.withColumn("rows_landed", zero_if_null("rows_landed"))


def split_increment(
    increment: Increment,
    read_increment: Callable[[Increment], DataFrame],
    segment_size: Distance,
) -> SegmentReaders:
    """Split an increment into segment readers for ``land``, keyed by each segment's bounds."""
    return {
        repr(segment): partial(read_increment, segment)
        for segment in increment.pieces(segment_size)
    }


def land(
    lake: Lake, entity: Entity, run: Run, segment_readers: SegmentReaders
) -> LandedRun:
    """Write named segments to the landing area sequentially, then mark the run as ready to load.

    Segments that an interrupted job completed with the same layout are reused, not rewritten.
    """
    landed_run = lake.landing.run(entity, run.run_id)
    layout = {"file_type": entity.file_type, "columns": list(entity.columns)}
    readers_by_key = {
        f"{name} {crc32(repr(layout).encode())}": reader
        for name, reader in segment_readers.items()
    }
    completed_batches = {
        key: batch
        for key, batch in landed_run.progress().items()
        if key in readers_by_key
    }
    for key, reader in readers_by_key.items():
        if key in completed_batches:
            continue
        completed_batches[key] = _write_batch(landed_run, entity, run, reader())
        if len(completed_batches) < len(readers_by_key):
            landed_run.save_progress(completed_batches)
    landed_run.finish(list(completed_batches.values()), **layout)
    if not any(batch.rows for batch in completed_batches.values()):
        logger.warning("run %s extracted no rows of %s", run.run_id, entity.name)
    return landed_run


def read_landed_run(landed_run: LandedRun, entity: Entity) -> DataFrame:
    """Read a landed run as a load would, with typed columns, lineage and the chunk number."""
    typed_df = restore_types(landed_run.read(), entity, keep=[landed_run.chunk_column])
    return typed_df.select(*map(named, typed_df.columns[1:]), landed_run.chunk_column)


def _write_batch(
    landed_run: LandedRun, entity: Entity, run: Run, df: DataFrame
) -> Batch:
    chunk_column = unique_column_name(ITERATION, entity.columns)
    is_iteration_declared = chunk_column != ITERATION and len(df.columns) <= len(
        entity.columns
    )
    if df.columns[-1:] == [ITERATION] and not is_iteration_declared:
        df = df.toDF(*df.columns[:-1], chunk_column)
    else:
        df = df.select("*", F.lit(0).alias(chunk_column))
    df = conform_columns(df, entity.columns, keep=[chunk_column])
    with_lineage_df = add_lineage(
        df.hint("rebalance", chunk_column) if entity.gather else df, run
    )
    encoded_df, get_row_count = observe_row_count(
        encode(with_lineage_df, entity.null_marker, keep=[chunk_column])
    )
    batch_name = landed_run.new_batch_name(run.job_id)
    write_text_files(
        encoded_df,
        (landed_run.folder / batch_name).path,
        entity.file_type,
        [chunk_column],
    )
    return Batch(batch_name, get_row_count())

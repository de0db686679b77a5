"""Extract and load under one run id, resuming from the target's high watermark."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayline.frames import literal_rows
from quayline.functions.columns import named, target_name
from quayline.jobs.extract import extract
from quayline.jobs.load import (
    get_prior_parts,
    load_new_versions,
    load_run,
    read_server_rows,
)
from quayline.model import Entity, Run
from quayline.operators.increments import Increment, Position, high_watermark, literal
from quayline.session import run_concurrently
from quayline.sources.lake import Lake
from quayline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cursor:
    """Incremental extraction settings: the cursor column, initial watermark and range per run.

    ``size`` is the chunk width and ``offset`` the maximum range of a run, in keys or days.
    """

    column: str
    default: Position
    size: int
    offset: int

    def watermark(self, target_df: DataFrame) -> Position:
        """Return the target's high watermark."""
        return high_watermark(target_df, target_name(self.column), self.default)

    def increment(self, start: Position, run_time: datetime) -> Increment:
        """Return the increment for a run that resumes at ``start``."""
        return Increment.after(start, self.size, self.offset, run_time)


@dataclass(frozen=True)
class IngestResult:
    """Summary of one ingestion run."""

    start: Position | None
    rows_loaded: int
    chunks_landed: int


def ingest(
    lake: Lake, entity: Entity, run: Run, source_df: DataFrame, cursor: Cursor
) -> IngestResult:
    """Extract the next increment, load it from the landed files, and reconcile the row counts."""
    watermark = _get_resume_watermark(lake, entity, run, cursor)
    return _ingest_from(watermark, lake, entity, run, source_df, cursor)


def ingest_servers(
    lake: Lake,
    entity: Entity,
    run: Run,
    sources: Mapping[str, DataFrame],
    cursor: Cursor | None,
) -> dict[str, IngestResult]:
    """Ingest an entity from several servers concurrently into one target, under one run id.

    With a ``cursor``, each server resumes from its own watermark. Without one, each source is a
    snapshot that replaces that server's rows. Any server can also be run or rerun independently.
    """

    def ingest_server(server: str) -> IngestResult:
        server_entity = replace(entity, server=server)
        if cursor:
            return ingest(lake, server_entity, run, sources[server], cursor)
        landed_run = extract(lake, server_entity, run, sources[server])
        return IngestResult(
            None,
            load_run(lake, server_entity, run, replace_table=True),
            len(landed_run.chunks),
        )

    return dict(zip(sources, run_concurrently(ingest_server, sources)))


def create_shared_target(warehouse: Warehouse, entity: Entity, df: DataFrame) -> None:
    """Create the target, if it does not exist, from existing rows that have ``server_column``."""
    with warehouse.transaction(entity.target) as txn:
        if entity.target not in txn.table_names:
            parts = warehouse.stage(df, named(entity.server_column))
            server_parts = parts.relabelled(
                lambda server: replace(entity, server=server).run_label("")
            )
            txn.put(entity.target, server_parts)


def ingest_until_caught_up(
    lake: Lake, entity: Entity, run: Run, source_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Ingest until a run loads no rows, and return one summary row per run.

    Runs are named ``<run id>-1``, ``-2`` and so on, skipping ids already in the target. If the
    last run has nonzero ``rows_remaining``, the source has a gap wider than a run's maximum
    range, and a backfill is required to get past it.
    """
    existing_labels = lake.warehouse.table(entity.target, StructType()).labels
    candidate_runs = (
        replace(run, run_id=f"{run.run_id}-{run_number}") for run_number in count(1)
    )
    new_runs = (
        candidate
        for candidate in candidate_runs
        if entity.run_label(candidate.run_id) not in existing_labels
    )
    current_run = next(new_runs)
    results = [ingest(lake, entity, current_run, source_df, cursor)]
    watermark = results[0].start
    while results[-1].rows_loaded:
        # The new watermark can only be in the part that was just added.
        watermark = cursor.watermark(_read_run_rows(lake, entity, current_run.run_id))
        current_run = next(new_runs)
        results.append(
            _ingest_from(watermark, lake, entity, current_run, source_df, cursor)
        )

    unreachable_count = source_df.filter(
        named(cursor.column) > literal(watermark)
    ).count()
    if unreachable_count:
        logger.warning(
            "%s stalled at %s with %d rows out of reach",
            entity.name,
            watermark,
            unreachable_count,
        )
    rows_remaining = unreachable_count + sum(result.rows_loaded for result in results)
    summary_rows = []
    for run_number, result in enumerate(results, 1):
        rows_remaining -= result.rows_loaded
        summary_rows.append(
            (
                run_number,
                result.start,
                result.rows_loaded,
                result.chunks_landed,
                rows_remaining,
            )
        )
    watermark_type = "timestamp_ntz" if isinstance(watermark, datetime) else "bigint"
    return literal_rows(
        lake.spark,
        summary_rows,
        f"run_number int, start_watermark {watermark_type}, rows_loaded bigint, "
        "chunks_landed int, rows_remaining bigint",
    )


def ingest_with_lookback(
    lake: Lake,
    entity: Entity,
    run: Run,
    source_df: DataFrame,
    cursor: Cursor,
    lookback: timedelta,
) -> DataFrame:
    """Extract from ``lookback`` before the time watermark, and load rows missing from the target.

    A transaction that commits late has a timestamp behind the watermark, so a regular incremental
    run misses it. Returns the loaded rows with ``iteration`` and ``was_late`` columns.
    """
    watermark = _get_resume_watermark(lake, entity, run, cursor)
    lake.landing.run(entity, run.run_id).resume_at(watermark)
    base_increment = cursor.increment(watermark, run.clock)
    increment = replace(base_increment, start=watermark - lookback, include_start=True)
    extract(lake, entity, run, increment.take(source_df, cursor.column))
    time_column = target_name(cursor.column)
    overlap_filter = named(time_column) >= literal(increment.start)
    load_new_versions(
        lake, entity, run, [target_name(entity.key), time_column], overlap_filter
    )
    loaded_df = _read_run_rows(lake, entity, run.run_id)
    return increment.take(loaded_df, time_column).withColumn(
        "was_late", named(time_column) <= literal(watermark)
    )


def _read_run_rows(lake: Lake, entity: Entity, run_id: str) -> DataFrame:
    return lake.warehouse.table(entity.target).only([entity.run_label(run_id)]).read()


def _get_resume_watermark(
    lake: Lake, entity: Entity, run: Run, cursor: Cursor
) -> Position:
    """Return the server's watermark, excluding this run so that a retry gets the same increment.

    The maximum is nearly always in the latest part. Older parts are scanned only for greater
    values, so Parquet statistics let Spark skip them without reading any rows.
    """
    prior_parts = get_prior_parts(lake.warehouse, entity, run.run_id)
    labels = list(prior_parts.folders)
    column = target_name(cursor.column)
    watermark = None
    for label_group in filter(None, (labels[-1:], labels[:-1])):
        df = read_server_rows(prior_parts.only(label_group), entity)
        candidates_df = (
            df if watermark is None else df.filter(named(column) > literal(watermark))
        )
        watermark = high_watermark(candidates_df, column, watermark)
    return cursor.default if watermark is None else watermark


def _ingest_from(
    watermark: Position,
    lake: Lake,
    entity: Entity,
    run: Run,
    source_df: DataFrame,
    cursor: Cursor,
) -> IngestResult:
    lake.landing.run(entity, run.run_id).resume_at(watermark)
    increment_df = cursor.increment(watermark, run.clock).take(source_df, cursor.column)
    landed_run = extract(lake, entity, run, increment_df)
    return IngestResult(watermark, load_run(lake, entity, run), len(landed_run.chunks))

"""The landing area, where extract jobs write files for load jobs to consume.

    <entity>/landed_run=<run id>/landed_batch=<job id>-<token>/iteration=<chunk>/part-...
    <entity>/landed_run=<run id>/landed_batch=<job id>-<token>/shelf=documents/slice_date=.../...

Each write goes to its own batch directory, and a run's manifest lists the batches in that run.
A rerun therefore replaces its own run atomically without affecting others. Each completed job
also writes a completion marker to ``<entity>/finished_runs``, which can be read as a stream.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.errors import StaleRunError, IncompleteRunError
from quayline.frames import create_empty_df, union_all
from quayline.functions.columns import unique_column_name
from quayline.model import LINEAGE_COLUMNS, Entity
from quayline.operators.increments import ITERATION
from quayline.sources.formats import SOURCE_FILE, read_text_files, text_schema
from quayline.sources.locations import Location, folder_name, without_wildcards
from quayline.sources.manifest import Manifest

# Document runs write valid documents and malformed rows to separate partitions.
SHELF = "shelf"
DOCUMENTS = "documents"
UNREADABLE = "unreadable"

_RUN_COLUMN = "landed_run"
_BATCH_COLUMN = "landed_batch"
_FINISHED_RUNS_FOLDER = "finished_runs"


@dataclass(frozen=True)
class Batch:
    """A completed write: its directory relative to the run and its row count."""

    folder: str
    rows: int


class LandedRun:
    """The landed files for one entity and run ID."""

    def __init__(self, entity_dir: Location, run_id: str) -> None:
        self.folder = entity_dir / f"{_RUN_COLUMN}={folder_name(run_id)}"
        self._manifest = Manifest(self.folder / "_manifests")
        self._run_id = run_id
        self._notices = entity_dir / _FINISHED_RUNS_FOLDER

    @property
    def is_finished(self) -> bool:
        return "finished" in self._manifest.read()

    @property
    def row_count(self) -> int:
        """The row count observed by the extract job at write time."""
        return sum(batch["rows"] for batch in self._finished()["batches"])

    @property
    def chunk_column(self) -> str:
        """The chunk partition column: ``iteration``, or ``iteration_`` on a name collision."""
        return unique_column_name(ITERATION, self._finished()["columns"])

    @property
    def chunks(self) -> list[int]:
        """The sorted chunk numbers of all non-empty chunks."""
        partitions = {
            name
            for batch in self.batches()
            for name in batch.names(f"{self.chunk_column}=")
        }
        return sorted(int(name.partition("=")[2]) for name in partitions)

    def batches(self) -> list[Location]:
        """Return the directories of the run's non-empty committed batches."""
        return [
            self.folder / b["folder"] for b in self._finished()["batches"] if b["rows"]
        ]

    def read(self) -> DataFrame:
        """Read a relational run as strings, followed by ``chunk_column`` and the source file."""
        commit = self._finished()
        spark = self.folder.spark
        columns = [*commit["columns"], *LINEAGE_COLUMNS]
        paths = [batch.path for batch in self.batches()]
        if not paths:
            schema = text_schema(columns).add(self.chunk_column, "integer")
            return create_empty_df(
                spark, schema.add(unique_column_name(SOURCE_FILE, columns), "string")
            )
        options = {"basePath": self.folder.path}
        return read_text_files(
            spark, paths, commit["file_type"], columns, options
        ).drop(_BATCH_COLUMN)

    def records(self) -> DataFrame:
        """Read only the data and lineage columns of a relational run, as strings."""
        df = self.read()
        return df.drop(*df.columns[-2:])

    def read_documents(self, partition_value: str = DOCUMENTS) -> DataFrame:
        """Read a document run's lines as ``text``, with partition columns and ``source_file``."""
        spark = self.folder.spark
        schema = self._finished()["schema"]
        partition_dirs = (
            batch / f"{SHELF}={partition_value}" for batch in self.batches()
        )
        paths = [
            without_wildcards(location.path)
            for location in partition_dirs
            if location.exists()
        ]
        if not paths:
            return create_empty_df(spark, f"{schema}, source_file string")
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        lines_df = reader.text(paths, lineSep="\n")
        return lines_df.withColumn("source_file", F.col("_metadata.file_path")).drop(
            _BATCH_COLUMN, SHELF
        )

    def resume_at(self, watermark: object) -> None:
        """Record the run's starting watermark and reject retries that start from a different one.

        Such a retry would extract a different increment, and loading it would overwrite the rows
        from the original attempt.
        """
        start_watermark = self._manifest.read().get("start")
        if start_watermark is None:
            self._manifest.update(lambda manifest: manifest | {"start": str(watermark)})
        elif start_watermark != str(watermark):
            raise StaleRunError(
                f"{self.folder.path} started at {start_watermark}, but other runs have moved the watermark "
                f"to {watermark}; use a new run id, or a backfill"
            )

    def new_batch_name(self, job_id: str) -> str:
        return f"{_BATCH_COLUMN}={folder_name(job_id)}-{uuid4().hex[:12]}"

    def progress(self) -> dict[str, Batch]:
        """Return the batches completed by interrupted jobs, keyed by unit of work."""
        saved_progress = self._manifest.read().get("progress", {})
        return {
            work_unit: Batch(**batch) for work_unit, batch in saved_progress.items()
        }

    def save_progress(self, batches: Mapping[str, Batch]) -> None:
        """Checkpoint completed batches for a restart without making them visible to load jobs."""
        progress = {work_unit: asdict(batch) for work_unit, batch in batches.items()}
        self._manifest.update(lambda manifest: manifest | {"progress": progress})

    def finish(self, batches: Sequence[Batch], **metadata: object) -> None:
        """Commit ``batches`` as the complete run, with the ``metadata`` needed to read them."""
        commit = {"batches": [asdict(batch) for batch in batches], **metadata}
        self._manifest.update(
            lambda manifest: manifest | {"finished": commit, "progress": {}}
        )
        (self._notices / f"{uuid4().hex}.json").publish_text(
            json.dumps({"run_id": self._run_id})
        )

    def unreferenced(self) -> list[str]:
        """List superseded or incomplete batch directories for cleanup by a retention policy."""
        manifest = self._manifest.read()
        batches = [*manifest.get("finished", {}).get("batches", [])]
        batches += manifest.get("progress", {}).values()
        orphaned = set(self.folder.names(f"{_BATCH_COLUMN}=")) - {
            batch["folder"] for batch in batches
        }
        return [(self.folder / name).path for name in sorted(orphaned)]

    def _finished(self) -> dict:
        commit = self._manifest.read().get("finished")
        if commit is None:
            raise IncompleteRunError(f"no job has finished landing {self.folder.path}")
        return commit


class LandingArea:
    """All landed runs under one root directory."""

    def __init__(self, root: Location) -> None:
        self._root = root

    def run(self, entity: Entity, run_id: str) -> LandedRun:
        return LandedRun(self._entity_folder(entity), run_id)

    def finished_runs(self, entity: Entity) -> list[str]:
        """Return the IDs of the runs that are ready to load."""
        dir_names = self._entity_folder(entity).names(f"{_RUN_COLUMN}=")
        run_ids = [unquote(name.partition("=")[2]) for name in dir_names]
        return [run_id for run_id in run_ids if self.run(entity, run_id).is_finished]

    def arrivals(self, entity: Entity) -> DataFrame:
        """Return a stream that emits a ``run_id`` each time a job finishes landing a run."""
        marker_dir = self._entity_folder(entity) / _FINISHED_RUNS_FOLDER
        marker_dir.make_folder()
        reader = self._root.spark.readStream.schema("run_id string")
        return reader.json(without_wildcards(marker_dir.path), pathGlobFilter="*.json")

    def _entity_folder(self, entity: Entity) -> Location:
        path_segments = entity.folders or filter(None, entity.identity.values())
        return self._root / "/".join(map(folder_name, path_segments))


def read_external_runs(
    spark: SparkSession, format_by_path: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Read run directories written by external tools, given a mapping of path to file format.

    Uses one scan per format regardless of the number of runs, and adds ``source_file`` and
    ``file_format`` columns.
    """
    file_col, format_col = (
        unique_column_name(name, columns) for name in (SOURCE_FILE, "file_format")
    )
    dfs = [
        create_empty_df(
            spark,
            text_schema(columns).add(file_col, "string").add(format_col, "string"),
        )
    ]
    for file_format in sorted(set(format_by_path.values())):
        paths = [
            path
            for path, path_format in format_by_path.items()
            if path_format == file_format
        ]
        df = read_text_files(
            spark, paths, file_format, columns, {"recursiveFileLookup": "true"}
        )
        dfs.append(df.withColumn(format_col, F.lit(file_format)))
    return union_all(dfs)

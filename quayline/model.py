"""Core models: the dataset a job processes (``Entity``) and its execution context (``Run``)."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

from quayline.errors import ConfigError

FILE_TYPES = ("csv", "json", "parquet")

# Sentinel string for null in landing files, regardless of column type.
NULL_MARKER = "NULL_VALUE"

# Columns that identify the job that extracted a row, appended after the entity's own columns.
LINEAGE_COLUMNS = {"run_id": "string", "job_id": "string", "job_run_at": "timestamp"}

_SERVER_PREFIX = "server-"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Run:
    """A single attempt at a unit of work.

    The scheduler assigns ``run_id`` and passes it to the extraction, the load and their retries.
    ``job_id`` is unique to each attempt. Jobs read the time only from ``clock`` (naive UTC),
    so past runs are exactly reproducible.
    """

    run_id: str
    job_id: str = field(default_factory=lambda: str(uuid4()))
    clock: datetime = field(default_factory=_utc_now)

    def __post_init__(self) -> None:
        if not self.run_id or not self.job_id:
            raise ConfigError("a run needs a run id and a job id")


@dataclass(frozen=True)
class Entity:
    """A dataset ingested from a source system into a warehouse table.

    ``columns`` is an ordered mapping of column names to declared types. ``key`` names the column
    that must not be null. ``folders`` is the entity's path in the landing area and defaults to its
    ``identity``. ``server_column`` names a column in which loads record the source server.
    ``gather`` repartitions rows by chunk or run before writing. Use it for sources that are not
    already ordered that way, which would otherwise produce one file per task and chunk.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    file_type: str = "parquet"
    key: str | None = None
    table: str = ""
    system: str = ""
    server: str = ""
    database: str = ""
    schema: str = ""
    folders: tuple[str, ...] = ()
    null_marker: str = NULL_MARKER
    audit_table: str = "run_audit"
    row_count_table: str = "row_counts"
    server_column: str | None = None
    gather: bool = False

    def __post_init__(self) -> None:
        if not self.name:
            raise ConfigError("an entity needs a name")
        if self.file_type not in FILE_TYPES:
            raise ConfigError(
                f"file type {self.file_type!r} is not one of {FILE_TYPES}"
            )

    @property
    def target(self) -> str:
        """The warehouse table that the entity is loaded into."""
        return self.table or self.name

    @property
    def quarantine(self) -> str:
        """The warehouse table that stores rejected records."""
        return f"{self.target}_quarantine"

    def run_label(self, run_id: str) -> str:
        """Return the label of a run's table part. One run id may load from several servers."""
        return f"{_SERVER_PREFIX}{quote(self.server, safe='')}/{run_id}"

    def other_servers(self, labels: Iterable[str]) -> set[str]:
        """Return the labels of table parts that were loaded from a different server."""
        server_labels = (label for label in labels if label.startswith(_SERVER_PREFIX))
        return {
            label for label in server_labels if not label.startswith(self.run_label(""))
        }

    @property
    def identity(self) -> dict[str, str]:
        """The entity's source identifiers, keyed by the names used in configs and audit rows."""
        return {
            "system": self.system,
            "source_server": self.server,
            "source_database": self.database,
            "source_schema": self.schema,
            "entity": self.name,
        }

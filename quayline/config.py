"""Entity configs: JSON documents that define how a dataset is extracted and loaded."""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from quayline.errors import ConfigError
from quayline.functions.landed_text import is_scalar
from quayline.model import Entity
from quayline.operators.increments import Position
from quayline.operators.slicing import BATCH_SIZE, DateRange

EXTRACTION_TYPES = ("full", "incremental", "health_check")
WATERMARK_TYPES = ("integer", "datetime")

# Sentinel passed by schedulers that cannot omit an argument.
NOT_SET = "NOTSET"

# Types that landed text can be cast to, each with a regex matching its SQL type names.
_SQL_TYPE_NAMES = {
    "string": r"string|text|n?(var)?char",
    "bigint": r"(tiny|small|big)?int|integer",
    "double": r"float|real|double( precision)?",
    "boolean": r"bool(ean)?",
    "date": r"date",
    "timestamp": r"datetime2?|timestamp(_ntz)?",
    "timestamp_tz": r"timestamp_?l?tz|datetimeoffset|timestamp with( local)? time zone",
    "time": r"time",
    "binary": r"(var)?binary|bytea|blob",
    "variant": r"variant|object|array|jsonb?",
}


@dataclass(frozen=True)
class SqlStep:
    """A single SQL statement in a config.

    In an extraction, ``persist`` marks a query whose result is landed. In a load, ``into`` names
    the warehouse table that the query result overwrites (or is appended to, with ``append``), and
    ``counted`` exposes the step's row count to later steps as ``total_rows_loaded``.
    """

    priority: int
    statement: str
    enabled: bool = True
    persist: bool | None = None
    counted: bool = False
    into: str | None = None
    append: bool = False


def in_order(steps: Iterable[SqlStep]) -> list[SqlStep]:
    """Return the enabled steps sorted by ascending priority. Ties keep their input order."""
    return sorted(
        (step for step in steps if step.enabled), key=lambda step: step.priority
    )


def parse_watermark(
    value: object, watermark_type: str | None, time_format: str | None = None
) -> Position:
    """Parse a watermark of the given type from a query result, config value or argument."""
    if watermark_type not in WATERMARK_TYPES:
        raise ConfigError(
            f"watermark type {watermark_type!r} is not one of {WATERMARK_TYPES}"
        )
    try:
        if watermark_type == "integer":
            return int(value)
        if isinstance(value, str) and time_format:
            return datetime.strptime(value, time_format)
        return datetime.fromisoformat(str(value))
    except (TypeError, ValueError) as error:
        raise ConfigError(
            f"{value!r} is not a valid {watermark_type} watermark"
        ) from error


@dataclass(frozen=True)
class Overrides:
    """Start watermark and offset overrides for a single incremental run, such as a backfill."""

    start: Position | None = None
    offset: int | None = None

    @classmethod
    def parse(
        cls,
        start: str | None = None,
        watermark_type: str | None = None,
        time_format: str | None = None,
        offset: str | None = None,
    ) -> "Overrides":
        """Parse overrides from string arguments, treating ``NOTSET`` as missing."""
        args = (
            None if arg == NOT_SET else arg
            for arg in (start, watermark_type, time_format, offset)
        )
        start, watermark_type, time_format, offset = args
        return cls(
            (
                None
                if start is None
                else parse_watermark(start, watermark_type, time_format)
            ),
            None if offset is None else parse_watermark(offset, "integer"),
        )


@dataclass(frozen=True)
class DocumentSelection:
    """Settings for filtering a collection's documents and splitting them into files."""

    date_fields: tuple[str, ...]
    dates: DateRange
    minutes: int = 60
    filters: tuple = ()
    batch_size: int = BATCH_SIZE

    def __post_init__(self) -> None:
        if not self.date_fields:
            raise ConfigError("name at least one date field")


@dataclass(frozen=True)
class EntityConfig:
    """An entity's config. Settings are validated lazily, only when a job accesses them."""

    name: str
    document: Mapping = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str, name: str | None = None) -> "EntityConfig":
        try:
            document = json.loads(text)
        except ValueError as error:
            raise ConfigError(f"the config is not valid JSON: {error}") from error
        if not isinstance(document, dict):
            raise ConfigError("the config is not a JSON object")
        return cls(name or _get_section(document, "source").get("entity"), document)

    @property
    def source(self) -> Mapping:
        return _get_section(self.document, "source")

    @property
    def target(self) -> Mapping:
        return _get_section(self.document, "target")

    @property
    def chunk(self) -> Mapping:
        return _get_section(self.source, "chunk")

    @property
    def watermark(self) -> Mapping:
        return _get_section(self.document, "watermark_start")

    @property
    def is_collection(self) -> bool:
        """Whether the source is a document collection rather than a SQL source."""
        return "date_field" in self.source or "date_fields" in self.source

    @property
    def extraction_type(self) -> str:
        mode = self.source.get("extraction_type")
        if mode not in EXTRACTION_TYPES:
            raise ConfigError(
                f"extraction type {mode!r} is not one of {EXTRACTION_TYPES}"
            )
        required_sections = (
            self.source.get("chunk"),
            self.document.get("watermark_start"),
        )
        if mode == "incremental" and None in required_sections:
            raise ConfigError(
                "an incremental extraction needs source.chunk and watermark_start"
            )
        return mode

    @property
    def column_list(self) -> Mapping[str, str] | None:
        """The target columns, or None if there are none or any has a non-scalar type."""
        columns = _get_section(self.target, "target_column_list")
        return columns if columns and all(map(is_scalar, columns.values())) else None

    def target_entity(self) -> Entity:
        """Build an entity with only the column and table settings needed for a load."""
        optional_fields = {
            "row_count_table": self.target.get("row_count_table"),
            "audit_table": self.document.get("audit_table"),
            "null_marker": self.source.get("null_marker"),
            "server_column": self.target.get("server_column"),
            "gather": self.chunk.get("gather"),
        }
        table_parts = (
            self.target.get("target_schema"),
            self.target.get("target_table") or self.name,
        )
        columns = _get_section(self.target, "target_column_list")
        return Entity(
            self.name,
            {name: declared_type(str(sql_type)) for name, sql_type in columns.items()},
            key=self.target.get("key"),
            table=".".join(filter(None, table_parts)),
            **{name: value for name, value in optional_fields.items() if value},
        )

    def entity(self, server: str) -> Entity:
        """Build the full entity definition for extraction from the given server."""
        entity = replace(
            self.target_entity(),
            file_type=self.source.get(
                "output_file_type", "json" if self.is_collection else None
            ),
            system=self.source.get("system", ""),
            server=server,
            database=self.source.get("source_database", ""),
            schema=self.source.get("source_schema", ""),
        )
        return replace(
            entity,
            folders=_resolve_entity_folders(
                self.source.get("output_path_format"), entity
            ),
        )

    def steps(self, name: str) -> list[SqlStep]:
        """Parse ``extraction_preparation_steps``, ``extraction_steps`` or ``load_steps``."""
        return [
            SqlStep(
                priority=step.get("priority", 0),
                statement=join_statement(step.get("statement")),
                enabled=step.get("enabled", True),
                persist=step.get("persist"),
                counted=step.get("check_rows_loaded", False),
                into=step.get("into"),
                append=step.get("append", False),
            )
            for step in self.source.get(name) or self.target.get(name) or []
        ]

    def document_selection(self, today: date) -> DocumentSelection:
        """Build the collection's document selection, resolving dates relative to ``today``."""
        source = self.source
        start, end = (source.get(name) for name in ("start_date", "end_date"))
        trailing_days = source.get("previous_x_days", -1)
        if trailing_days == -1:
            date_range = DateRange.resolve(
                today, start and _parse_date(start), end and _parse_date(end)
            )
        else:
            date_range = DateRange.resolve(today, trailing_days=trailing_days)
        interval_hours = source.get("hours_interval")
        return DocumentSelection(
            tuple(
                filter(
                    None, [source.get("date_field"), *(source.get("date_fields") or [])]
                )
            ),
            date_range,
            (
                source.get("minutes_interval", 60)
                if interval_hours is None
                else interval_hours * 60
            ),
            tuple(source.get("additional_filter") or []),
            source.get("batch_size", BATCH_SIZE),
        )


def read_configs(table: DataFrame) -> list[EntityConfig]:
    """Read configs from ``entity`` and ``config_json``. Unparseable rows yield empty configs."""
    return [
        _parse_config_or_empty(*row)
        for row in table.select("entity", "config_json").toLocalIterator()
    ]


def read_job_configs(table: DataFrame, kind: str) -> list[tuple[EntityConfig, str]]:
    """Read ``(config, source_server)`` pairs of the given ``kind`` from a config table."""
    configs_df = table.filter(table["kind"] == kind).select(
        "entity", "config_json", "source_server"
    )
    return [
        (_parse_config_or_empty(name, text), server)
        for name, text, server in configs_df.toLocalIterator()
    ]


def _parse_config_or_empty(name: str, text: str) -> EntityConfig:
    try:
        return EntityConfig.parse(text, name)
    except ConfigError:
        return EntityConfig(name)


def declared_type(spelling: str) -> str:
    """Normalize a SQL type name such as ``VARCHAR(50)``. Unknown types are returned unchanged."""
    base_type = re.sub(r"\s*\(.*\)", "", spelling.lower())
    type_args = spelling.partition("(")[2]
    if base_type.strip() in ("decimal", "numeric", "number"):
        precision, scale, *_ = [*(re.findall(r"\d+", type_args) or [38]), 0]
        return f"decimal({precision},{scale})"
    matches = (
        name
        for name, pattern in _SQL_TYPE_NAMES.items()
        if re.fullmatch(pattern, base_type.strip())
    )
    return next(matches, spelling)


def join_statement(fragments: str | Iterable[str] | None) -> str:
    """Build a SQL statement from a string or a list of fragments, joined without a separator."""
    return "".join(fragments or ())


def _get_section(document: Mapping, name: str) -> Mapping:
    section = document.get(name)
    return section if isinstance(section, dict) else {}


def _parse_date(text: str) -> date:
    return parse_watermark(text, "datetime").date()


def _resolve_entity_folders(path_format: str | None, entity: Entity) -> tuple[str, ...]:
    """Resolve the folder segments of a path template that depend only on the entity's identity.

    The entity name and server are appended if missing, so that entities never share a folder.
    """
    segments = [
        part.format_map(entity.identity)
        for part in (path_format or "").split("://")[-1].split("/")[:-1]
        if set(re.findall(r"\{(\w*)\}", part)) <= entity.identity.keys()
    ]
    segments = tuple(filter(None, segments))
    missing_segments = (
        part for part in (entity.name, entity.server) if part and part not in segments
    )
    return (*segments, *missing_segments) if segments else ()

"""Parquet tables with atomic commits.

A table is a set of labelled directories called parts. A label identifies a part's contents, such
as a run or a key range, and writing to an existing label replaces that part. This makes retries
idempotent and lets a merge skip most of a large table.

Parts are tracked in their owner's manifest, where the owner is named after a job's main table. A
load therefore commits its rows, quarantine and row count atomically and independently of other
entities. Append-only logs, such as the audit log, are plain Parquet without a manifest.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.errors import ColumnMismatchError, CommitConflictError, TableNotFoundError
from quayline.frames import literal_rows, create_empty_df
from quayline.functions.columns import named
from quayline.sources.locations import Location, folder_name, without_wildcards
from quayline.sources.manifest import Manifest

WHOLE_TABLE = "*"
PART_LABEL = "part_label"
DELETE_FLAG = "part_row_is_doomed"

_ROUTE_COLUMN = "part_route"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Parts:
    """Labelled Parquet directories with a common schema, holding a table or staged rows."""

    spark: SparkSession
    schema: StructType
    folders: Mapping[str, str]

    @property
    def labels(self) -> set[str]:
        return set(self.folders)

    def only(self, labels: Iterable[str]) -> "Parts":
        return self.without(self.labels.difference(labels))

    def without(self, labels: Iterable[str]) -> "Parts":
        excluded = set(labels)
        return replace(
            self, folders={k: v for k, v in self.folders.items() if k not in excluded}
        )

    def relabelled(self, label_fn: Callable[[str], str]) -> "Parts":
        return replace(self, folders={label_fn(k): v for k, v in self.folders.items()})

    def select(self, *columns: str) -> "Parts":
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def drop(self, *columns: str) -> "Parts":
        return self.select(*(name for name in self.schema.names if name not in columns))

    def read(self, file_column: str | None = None) -> DataFrame:
        """Read all parts, optionally adding a column with each row's source file URI."""
        if self.folders:
            paths = map(without_wildcards, self.folders.values())
            df = self.spark.read.schema(self.schema).parquet(*paths)
            file_uri = F.col("_metadata.file_path")
        else:
            df = create_empty_df(self.spark, self.schema)
            file_uri = F.lit("")
        return df.withColumn(file_column, file_uri) if file_column else df

    def labelled(self) -> DataFrame:
        """Read all parts, adding each row's part label in the ``PART_LABEL`` column."""
        uris = {
            label: Location(self.spark, path).uri()
            for label, path in self.folders.items()
        }
        labels_df = literal_rows(
            self.spark, uris.items(), f"{PART_LABEL} string, {_ROUTE_COLUMN} string"
        )
        file_uri = F.col(_ROUTE_COLUMN)
        parent_uri = F.left(
            file_uri,
            F.length(file_uri) - F.length(F.substring_index(file_uri, "/", -1)) - 1,
        )
        # A part registered by ``Warehouse.adopt`` can be a single file.
        part_uri = F.when(file_uri == uris.get(WHOLE_TABLE, ""), file_uri).otherwise(
            parent_uri
        )
        df = (
            self.read(_ROUTE_COLUMN)
            .withColumn(_ROUTE_COLUMN, part_uri)
            .join(labels_df, _ROUTE_COLUMN, "left")
        )
        unknown_part_error = F.raise_error(
            F.concat(F.lit("no part is stored in "), file_uri)
        )
        return df.withColumn(
            PART_LABEL, F.coalesce(PART_LABEL, unknown_part_error)
        ).drop(_ROUTE_COLUMN)


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, root: Location) -> None:
        self.spark = root.spark
        self._root = Location(root.spark, root.qualified_path())
        self.manifest = cache(
            lambda owner: Manifest(self._root / "commits" / folder_name(owner))
        )

    def tables(self) -> dict[str, Parts]:
        """Return all manifest-backed tables by name."""
        return {
            name: self.table(name)
            for name in self._names("tables")
            if self.shares(name)
        }

    def shares(self, name: str) -> dict[str, Parts]:
        """Return a table's parts grouped by owner, or an empty dict if the table does not exist."""
        owners = self._names(f"tables/{folder_name(name)}")
        parts_by_owner = {
            owner: _get_table_parts(self.spark, self.manifest(owner).read(), name)
            for owner in owners
        }
        return {owner: parts for owner, parts in parts_by_owner.items() if parts}

    def owner(self, name: str) -> str:
        """Return the table's sole owner, whose transactions can rewrite it."""
        first_owner, *other_owners = self.shares(name) or [name]
        if other_owners:
            raise CommitConflictError(
                f"{name!r} is written by {[first_owner, *other_owners]}, not by one owner"
            )
        return first_owner

    def table(self, name: str, default_schema: StructType | None = None) -> Parts:
        """Return a table's parts. A missing table is treated as empty if given a default schema."""
        parts_by_owner = self.shares(name)
        if len(parts_by_owner) < 2:
            return next(
                iter(parts_by_owner.values()), None
            ) or _get_missing_table_parts(self.spark, name, default_schema)
        folders = {
            f"{label} of {owner}": folder
            for owner, parts in parts_by_owner.items()
            for label, folder in parts.folders.items()
        }
        return Parts(
            self.spark,
            reduce(_merge_schemas, (p.schema for p in parts_by_owner.values())),
            folders,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or log as a DataFrame."""
        log_folder = self._root / "logs" / folder_name(name)
        if log_folder.exists():
            return self.spark.read.parquet(
                without_wildcards(log_folder.path), recursiveFileLookup=True
            )
        return self.table(name).read()

    def views(self) -> dict[str, Callable[[], DataFrame]]:
        """Return lazy loaders for all tables and logs, keyed by the names from ``get_view_names``."""
        names = [*self._names("tables"), *self._names("logs")]
        return {
            view: partial(self.read, name)
            for name in names
            for view in get_view_names(name)
        }

    def append(self, log_name: str, df: DataFrame, *entry_key: str) -> DataFrame:
        """Append rows to a log unless ``entry_key`` was already written. Return the stored rows."""
        folder = (
            self._root
            / "logs"
            / "/".join(map(folder_name, filter(None, (log_name, *entry_key))))
        )
        if not (folder / "_SUCCESS").exists():
            df.write.mode("append").parquet(folder.path)
        return Parts(self.spark, df.schema, {log_name: folder.path}).read()

    def adopt(self, name: str, path: str) -> None:
        """Create a table, unless it exists, as a shallow clone of an unpartitioned Parquet dataset.

        No data is copied: parts are immutable, so the table can reference the original files.
        """
        with self.transaction(name) as txn:
            if not self.shares(name):
                schema = self.spark.read.parquet(path).schema
                folders = {WHOLE_TABLE: Location(self.spark, path).qualified_path()}
                txn.put(name, Parts(self.spark, schema, folders))

    def put(self, name: str, df: DataFrame, label: str | Column) -> Parts:
        """Commit rows to a table under a label and return the written parts."""
        with self.transaction(name) as txn:
            staged = self.stage(df, label)
            txn.put(name, staged)
        return staged

    def replace(self, name: str, df: DataFrame) -> Parts:
        """Atomically overwrite a table and return the written parts."""
        with self.transaction(self.owner(name)) as txn:
            staged = self.stage(df)
            txn.replace(name, staged)
        return staged

    def stage(
        self,
        df: DataFrame,
        label: str | Column = WHOLE_TABLE,
        rows_per_file: int | None = None,
    ) -> Parts:
        """Write rows without committing them, as a single part or one part per column value."""
        folder = self._new_folder()
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        if isinstance(label, str):
            df.write.options(**options).parquet(folder.path)
            return Parts(self.spark, df.schema, {label: folder.path})
        labelled_df = df.withColumn(PART_LABEL, label)
        labelled_df.write.options(**options).partitionBy(PART_LABEL).parquet(
            folder.path
        )
        return self._parts_in(folder, df.drop(PART_LABEL).schema)

    def stage_routes(
        self, df: DataFrame, route: Column, label: str | Column
    ) -> Mapping[str, Parts]:
        """Stage rows for multiple tables in one pass. A route with no rows has no parts."""
        folder = self._new_folder()
        routed_df = df.withColumns({_ROUTE_COLUMN: route, PART_LABEL: F.lit(label)})
        routed_df.write.partitionBy(_ROUTE_COLUMN, PART_LABEL).parquet(folder.path)
        parts_by_route = defaultdict(lambda: Parts(self.spark, df.schema, {}))
        for name in folder.names(f"{_ROUTE_COLUMN}="):
            parts_by_route[_parse_partition_value(name)] = self._parts_in(
                folder / name, df.schema
            )
        return parts_by_route

    @contextmanager
    def transaction(
        self, owner: str, autocommit: bool = False
    ) -> Iterator["Transaction"]:
        """Open a transaction on an owner's parts and commit it if the block exits without error.

        With ``autocommit``, each change is committed immediately instead.
        """
        txn = Transaction(self, owner, autocommit)
        yield txn
        txn.commit()

    def enrol(self, table: str, owner: str) -> None:
        """Register an owner of a table so that readers consult that owner's manifest."""
        (self._root / "tables" / folder_name(table) / folder_name(owner)).make_folder()

    def unreferenced(self) -> list[str]:
        """List data directories that no table references, for cleanup by a retention policy.

        Data staged by running jobs is also unreferenced, so only old directories are safe to remove.
        """
        data_folder = self._root / "data"
        paths = (
            path for table in self.tables().values() for path in table.folders.values()
        )
        referenced = {name for path in paths for name in path.split("/")}
        return [
            (data_folder / name).path
            for name in data_folder.names()
            if name not in referenced
        ]

    def _names(self, folder: str) -> list[str]:
        return [unquote(name) for name in (self._root / folder).names()]

    def _new_folder(self) -> Location:
        return self._root / "data" / uuid4().hex

    def _parts_in(self, folder: Location, schema: StructType) -> Parts:
        names = folder.names(f"{PART_LABEL}=")
        return Parts(
            self.spark,
            schema,
            {_parse_partition_value(n): (folder / n).path for n in names},
        )


class Transaction:
    """An atomic set of changes to one owner's parts across any number of tables.

    Uses optimistic concurrency control: the commit fails if another job has modified a part that
    this transaction also modifies. Read any rows that a change depends on through ``table``.
    """

    def __init__(self, warehouse: Warehouse, owner: str, autocommit: bool) -> None:
        self.warehouse = warehouse
        self._owner = owner
        self._autocommit = autocommit
        self._base = warehouse.manifest(owner).read()
        self._changes: dict[str, object] = {}
        self._schemas: dict[str, StructType] = {}

    @property
    def table_names(self) -> list[str]:
        return [unquote(key) for key in self._applied_to(self._base) if "/" not in key]

    def table(self, name: str, default_schema: StructType | None = None) -> Parts:
        """Return the owner's parts of a table, including uncommitted changes."""
        spark = self.warehouse.spark
        parts = _get_table_parts(spark, self._applied_to(self._base), name)
        return parts or _get_missing_table_parts(spark, name, default_schema)

    def put(self, table: str, parts: Parts, dropping: Iterable[str] = ()) -> None:
        """Drop the labels in ``dropping``, then add or replace parts by label."""
        changes = dict.fromkeys(dropping) | dict(parts.folders)
        self._changes |= {
            f"{folder_name(table)}/{label}": path for label, path in changes.items()
        }
        self._schemas[table] = parts.schema
        if self._autocommit:
            self.commit()

    def replace(self, table: str, parts: Parts) -> None:
        """Overwrite a table with these parts. Fails if another owner has written to the table."""
        if other_owners := self.warehouse.shares(table).keys() - {self._owner}:
            raise CommitConflictError(
                f"{table!r} cannot be replaced: {sorted(other_owners)} write to it too"
            )
        self.put(table, parts, dropping=self.table(table, parts.schema).labels)

    def delete(
        self, table: str, parts: Parts, flag_fn: Callable[[DataFrame], DataFrame]
    ) -> Parts:
        """Delete the rows in ``parts`` for which ``flag_fn`` sets the ``DELETE_FLAG`` column to true.

        Only parts with deleted rows are rewritten, keeping their labels. Return those parts as
        they were before the delete.
        """
        if parts.labels:
            affected_labels_df = (
                flag_fn(parts.labelled())
                .filter(DELETE_FLAG)
                .select(PART_LABEL)
                .distinct()
            )
            parts = parts.only(
                label for (label,) in affected_labels_df.take(len(parts.labels))
            )
        if parts.labels:
            retained_df = flag_fn(parts.labelled()).filter(
                ~F.col(DELETE_FLAG).eqNullSafe(True)
            )
            retained_df = retained_df.select(
                *map(named, parts.schema.names), PART_LABEL
            )
            self.put(
                table,
                self.warehouse.stage(retained_df, F.col(PART_LABEL)),
                dropping=parts.labels,
            )
        return parts

    def swap_note(self, name: str, value: object) -> object:
        """Set a JSON metadata value to commit with the changes, and return the previous value."""
        self._changes[f"/{name}"] = value
        return self._base.get(f"/{name}")

    def commit(self) -> None:
        if self._changes or self._schemas:
            for table in self._schemas:
                self.warehouse.enrol(table, self._owner)
            self.warehouse.manifest(self._owner).update(self._applied_to)
            self._base, self._changes, self._schemas = (
                self._applied_to(self._base),
                {},
                {},
            )

    def _applied_to(self, manifest: dict) -> dict:
        """Return ``manifest`` with the pending changes applied, raising on a write conflict.

        Keys are ``table`` for a schema, ``table/label`` for a part and ``/name`` for metadata.
        """
        for key, value in self._changes.items():
            if manifest.get(key) != self._base.get(key) and (value or key in manifest):
                raise CommitConflictError(
                    f"another job changed {key!r} in the meantime"
                )
        entries = {
            key: value for key, value in manifest.items() if key not in self._changes
        }
        for table, schema in self._schemas.items():
            unchanged = _get_table_parts(self.warehouse.spark, entries, table)
            schema = (
                _merge_schemas(unchanged.schema, schema)
                if unchanged and unchanged.labels
                else schema
            )
            entries[folder_name(table)] = schema.jsonValue()
        return entries | {key: value for key, value in self._changes.items() if value}


def get_view_names(table: str) -> set[str]:
    """Return the qualified and unqualified SQL view names for a warehouse table."""
    return {table, table.rpartition(".")[2]}


def _get_table_parts(spark: SparkSession, manifest: dict, table: str) -> Parts | None:
    name = folder_name(table)
    keys = (key for key in manifest if key.startswith(f"{name}/"))
    folders = {key.partition("/")[2]: manifest[key] for key in keys}
    return (
        Parts(spark, StructType.fromJson(manifest[name]), folders)
        if name in manifest
        else None
    )


def _get_missing_table_parts(
    spark: SparkSession, name: str, default_schema: StructType | None
) -> Parts:
    if default_schema is None:
        raise TableNotFoundError(f"the warehouse has no table {name!r}")
    return Parts(spark, default_schema, {})


def _merge_schemas(stored: StructType, added: StructType) -> StructType:
    """Merge the schemas of existing and new parts. Columns missing from a part are read as null."""
    fields = {field.name.lower(): field for field in stored}
    for field in added:
        stored_type = fields.get(field.name.lower(), field).dataType.jsonValue()
        new_type = field.dataType.jsonValue()
        if isinstance(stored_type, str) and stored_type != new_type:
            raise ColumnMismatchError(
                f"{field.name} is stored as {stored_type}, not as {new_type}"
            )
        fields[field.name.lower()] = field
    return StructType(list(fields.values()))


def _parse_partition_value(name: str) -> str:
    value = name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)

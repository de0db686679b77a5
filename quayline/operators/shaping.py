"""Convert source rows to landed text and back to typed rows, using projections only (no shuffle)."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.errors import ColumnMismatchError
from quayline.functions import landed_text
from quayline.functions.columns import landed_name, named, target_name
from quayline.functions.times import timestamp_literal
from quayline.model import LINEAGE_COLUMNS, NULL_MARKER, Entity, Run

REJECT_REASON = "reject_reason"
REJECTED_RECORD = "rejected_record"


def check_columns(actual: Iterable[str], expected: Iterable[str]) -> None:
    """Validate that both lists have the same landed names in the same order, without duplicates."""
    actual, expected = list(map(landed_name, actual)), list(map(landed_name, expected))
    if actual != expected:
        missing = [name for name in expected if name not in actual]
        extra = [name for name in actual if name not in expected]
        raise ColumnMismatchError(
            f"expected columns {expected}, found {actual}; missing {missing}, extra {extra}"
        )
    landed_columns = [*actual, *map(landed_name, LINEAGE_COLUMNS)]
    if duplicates := sorted(
        {name for name in landed_columns if landed_columns.count(name) > 1}
    ):
        raise ColumnMismatchError(f"these columns would land twice: {duplicates}")


def conform_columns(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Validate against ``columns`` and rename to landed names, skipping columns in ``keep``."""
    check_columns((name for name in df.columns if name not in keep), columns)
    return df.toDF(
        *(name if name in keep else landed_name(name) for name in df.columns)
    )


def add_lineage(df: DataFrame, run: Run) -> DataFrame:
    """Add the lineage columns."""
    return df.withColumns(
        {
            "RUN_ID": F.lit(run.run_id),
            "JOB_ID": F.lit(run.job_id),
            "JOB_RUN_AT": timestamp_literal(run.clock),
        }
    )


def encode(
    df: DataFrame, marker: str = NULL_MARKER, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode every column except those in ``keep`` as landed text."""
    fields = (f for f in df.schema if f.name not in keep)
    return df.withColumns(
        {f.name: landed_text.encode(named(f.name), f.dataType, marker) for f in fields}
    )


def nullify_lossy_values(
    df: DataFrame, columns: Iterable[str], marker: str = NULL_MARKER
) -> DataFrame:
    """Replace NaN and strings equal to the null marker with null, as a load would."""
    lossy_columns = [
        name
        for name in columns
        if df.schema[name].dataType.typeName() in landed_text.LOSSY_TYPES
    ]
    return df.withColumns(
        {
            name: F.when(
                ~landed_text.is_lossy(named(name), df.schema[name].dataType, marker),
                named(name),
            )
            for name in lossy_columns
        }
    )


def restore_types(
    landed_df: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Restore types and nulls. A malformed value or a null key fails the job that evaluates it."""
    record = _ParsedRecord(landed_df, entity)

    def get_value_or_raise(name: str) -> Column:
        message = F.lit(f"{entity.name}.{name} is not a valid {record.declared[name]}:")
        error = F.raise_error(F.concat_ws(" ", message, record.text(name)))
        return F.when(record.fails(name), error).otherwise(named(name))

    validated_columns = {name: get_value_or_raise(name) for name in record.fallible}
    return record.parsed(keep).withColumns(validated_columns).drop(REJECTED_RECORD)


def validate_records(
    landed_df: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Restore types and nulls, flagging invalid records instead of failing on them.

    For an invalid record, ``reject_reason`` lists the failed columns and ``rejected_record``
    holds the full raw record. Both are null for a valid record.
    """
    record = _ParsedRecord(landed_df, entity)
    failed_columns = F.concat_ws(
        ",", *(F.when(record.fails(name), name) for name in record.fallible)
    )
    return with_reject_reason(record.parsed(keep), failed_columns)


def with_reject_reason(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Add a ``reject_reason``. Where it is empty, both it and ``rejected_record`` become null."""
    is_rejected = F.col(REJECT_REASON) != ""
    reject_columns = {
        name: F.when(is_rejected, F.col(name))
        for name in (REJECTED_RECORD, REJECT_REASON)
    }
    return parsed_df.withColumn(REJECT_REASON, reason).withColumns(reject_columns)


def find_invalid_values(
    landed_df: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and column that fails validation, with the reason."""
    record = _ParsedRecord(landed_df, entity)

    def build_violation(name: str) -> Column:
        details = F.struct(
            F.lit(name).alias("column_name"),
            F.lit(record.declared[name]).alias("declared_type"),
            record.text(name).alias("landed_value"),
            F.when(record.has_text(name), "malformed")
            .otherwise("null_key")
            .alias("reason"),
        )
        return F.when(record.fails(name), details)

    violations = F.array_compact(F.array(*map(build_violation, record.fallible)))
    return record.parsed(keep).select(*keep, "run_id", F.inline(violations))


class _ParsedRecord:
    """Raw landed text and its parsed values. Non-marker text that parses to null is malformed."""

    def __init__(self, landed_df: DataFrame, entity: Entity) -> None:
        self._landed = landed_df
        self._marker = entity.null_marker
        self._key = entity.key and target_name(entity.key)
        self._sources = {target_name(name): name for name in landed_df.columns}
        self.declared: Mapping[str, str] = {
            target_name(name): dtype
            for name, dtype in {**entity.columns, **LINEAGE_COLUMNS}.items()
        }
        if missing := [name for name in self.declared if name not in self._sources]:
            raise ColumnMismatchError(
                f"landed {entity.name} records lack the columns {missing}"
            )
        self.fallible = [
            name
            for name, dtype in self.declared.items()
            if dtype != "string" or name == self._key
        ]

    def parsed(self, keep: Sequence[str]) -> DataFrame:
        values = (self._value(name).alias(name) for name in self.declared)
        return self._landed.select(*keep, *values, F.struct("*").alias(REJECTED_RECORD))

    def text(self, name: str) -> Column:
        return F.col(REJECTED_RECORD)[self._sources[name]]

    def has_text(self, name: str) -> Column:
        return self.text(name) != self._marker

    def fails(self, name: str) -> Column:
        is_null = named(name).isNull()
        return is_null if name == self._key else is_null & self.has_text(name)

    def _value(self, name: str) -> Column:
        text = named(self._sources[name])
        is_lineage_id = name in ("run_id", "job_id")
        return (
            text
            if is_lineage_id
            else landed_text.parse(text, self.declared[name], self._marker)
        )

"""Validate and profile staged records: landed rows of many entities, as flat JSON of raw strings.

The functions expect the columns ``entity``, ``run_id``, ``file_path``, ``landed_at`` and the JSON
object in ``payload``. Column lists are keyed by entity name.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import literal_rows
from quayline.functions import landed_text
from quayline.functions.columns import (
    prevent_filter_pushdown,
    landed_name,
    named,
    target_name,
)
from quayline.functions.json_text import parse_record
from quayline.model import LINEAGE_COLUMNS, NULL_MARKER, Entity
from quayline.operators.shaping import (
    REJECT_REASON,
    REJECTED_RECORD,
    with_reject_reason,
)

ColumnLists = Mapping[str, Iterable[str]]

LINEAGE_KEYS = [landed_name(name) for name in LINEAGE_COLUMNS]

# Candidates for type inference, narrowest first.
CANDIDATE_TYPES = ("boolean", "bigint", "decimal(18,2)", "double", "date", "timestamp")


def with_fields(staged_df: DataFrame) -> DataFrame:
    """Parse the payload into a ``fields`` map column, which is null if the payload is malformed."""
    return staged_df.select(
        "*", prevent_filter_pushdown(parse_record(F.col("payload"))).alias("fields")
    )


def validate_payloads(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse one entity's payloads into typed columns, retaining ``run_id`` and ``file_path``.

    Invalid records are flagged as in ``validate_records``. Fields are matched by name, so field
    order and extra fields are ignored.
    """
    column_specs = dict(
        zip(_unique_target_names(entity.columns), entity.columns.items())
    )
    raw_values = {
        name: F.col("fields")[landed_name(column)]
        for name, (column, _) in column_specs.items()
    }
    typed_cols = (
        landed_text.parse(raw_values[name], data_type, entity.null_marker).alias(name)
        for name, (_, data_type) in column_specs.items()
    )
    has_text = F.struct(
        *((raw != entity.null_marker).alias(n) for n, raw in raw_values.items())
    )
    parsed_df = with_fields(staged_df).select(
        *typed_cols,
        "run_id",
        "file_path",
        F.struct(*staged_df.columns).alias(REJECTED_RECORD),
        F.when(F.col("fields").isNotNull(), has_text).alias("_has_text"),
    )
    invalid_cols = (
        F.when(F.col("_has_text")[n] & named(n).isNull(), n) for n in column_specs
    )
    reason = F.when(F.col("_has_text").isNull(), "unreadable").otherwise(
        F.concat_ws(",", *invalid_cols)
    )
    return with_reject_reason(parsed_df, reason).drop("_has_text")


def _unique_target_names(columns: Iterable[str]) -> list[str]:
    """Return target column names, appending underscores to resolve name collisions."""
    names = []
    for name in map(target_name, columns):
        while name in (*names, "run_id", "file_path", REJECTED_RECORD, REJECT_REASON):
            name += "_"
        names.append(name)
    return names


def _with_expected_names(df: DataFrame, column_lists: ColumnLists) -> DataFrame:
    rows = [
        (entity, list(map(landed_name, names)))
        for entity, names in column_lists.items()
    ]
    expected_df = literal_rows(
        df.sparkSession, rows, "entity string, expected array<string>"
    )
    return df.join(expected_df, "entity", "left")


def compare_file_columns(staged_df: DataFrame, column_lists: ColumnLists) -> DataFrame:
    """Compare each file's column names and their order with its entity's column list.

    The ``verdict`` is ``match``, ``reordered``, ``different`` or ``no_config``. Records are
    counted per layout first, so names are normalised once per layout and not once per record.
    """
    layouts_df = (
        with_fields(staged_df)
        .filter(F.col("fields").isNotNull())
        .groupBy("entity", "file_path", F.map_keys("fields").alias("keys"))
        .count()
    )
    normalised_names = F.transform(
        "keys", lambda key: F.replace(F.upper(key), F.lit(" "))
    )
    found = F.col("found")
    expected = F.col("expected")
    files_df = (
        layouts_df.withColumn(
            "found", F.filter(normalised_names, lambda name: ~name.isin(LINEAGE_KEYS))
        )
        .groupBy("entity", "file_path", F.concat_ws(",", found).alias("found_columns"))
        .agg(F.sum("count").alias("record_count"), F.min(found).alias("found"))
    )
    verdict = (
        F.when(expected.isNull(), "no_config")
        .when(found == expected, "match")
        .when(F.sort_array(found) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return _with_expected_names(files_df, column_lists).select(
        "entity",
        "file_path",
        "found_columns",
        "record_count",
        verdict.alias("verdict"),
        format_difference(expected, found).alias("missing_columns"),
        format_difference(found, expected).alias("extra_columns"),
    )


def detect_schema_drift(
    staged_df: DataFrame,
    column_lists: ColumnLists,
    min_match_percent: int = 95,
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Profile each entity's landed fields: first and last seen times, counts and inferred type.

    ``fitting_type`` is the narrowest type that parses at least ``min_match_percent`` of the
    values. A sentinel entry per record provides the record count, so payloads are parsed once.
    """
    sentinel_entry = F.lit(None).cast("struct<key:string,value:string>")
    entries = F.inline(F.array_append(F.map_entries("fields"), sentinel_entry))
    value = F.col("value")
    match_count_cols = {
        data_type: f"fits_{i}" for i, data_type in enumerate(CANDIDATE_TYPES)
    }
    field_stats_df = (
        with_fields(staged_df)
        .select("entity", "landed_at", entries)
        .filter(F.col("key").isNull() | ~F.col("key").isin(LINEAGE_KEYS))
        .groupBy("entity", F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(value != null_marker).alias("value_count"),
            F.min("landed_at").alias("first_seen_at"),
            F.max("landed_at").alias("last_seen_at"),
            *(
                F.count(landed_text.parse(value, t, null_marker)).alias(n)
                for t, n in match_count_cols.items()
            ),
        )
        .withColumn(
            "records", F.max("present_count").over(Window.partitionBy("entity"))
        )
        .filter(F.col("field_name").isNotNull())
    )
    threshold = F.col("value_count") * min_match_percent
    matching_types = (
        F.when(F.col(n) * 100 >= threshold, t) for t, n in match_count_cols.items()
    )
    inferred_type = F.coalesce(*matching_types, F.lit("string"))
    return _with_expected_names(field_stats_df, column_lists).select(
        "entity",
        "field_name",
        "present_count",
        (F.col("records") - F.col("present_count")).alias("absent_count"),
        (F.col("present_count") - F.col("value_count")).alias("null_count"),
        "first_seen_at",
        "last_seen_at",
        F.array_contains("expected", F.col("field_name"))
        .eqNullSafe(True)
        .alias("in_contract"),
        F.when(F.col("value_count") > 0, inferred_type).alias("fitting_type"),
    )

"""Readers and writers for files of string columns, configured for lossless round trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayline.errors import ConfigError
from quayline.functions.columns import unique_column_name, landed_name, named
from quayline.sources.locations import without_wildcards

SOURCE_FILE = "source_file"

# RFC 4180 with LF line endings. Setting lineSep explicitly preserves carriage returns in values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "quoteAll": "true"},
    "json": {},
    "parquet": {},
}

# JSON is written as JSON Lines, which is splittable. Reading one array per file is also
# supported because other extractors write that layout.
_READERS = {
    "csv": (
        "csv",
        {
            **_CSV_OPTIONS,
            "multiLine": "true",
            "enforceSchema": "false",
            "mode": "FAILFAST",
        },
    ),
    "json": ("json", {"mode": "FAILFAST"}),
    "json_lines": ("json", {"mode": "FAILFAST"}),
    "json_array": ("json", {"multiLine": "true", "mode": "FAILFAST"}),
    "parquet": ("parquet", {}),
}

# Cap the file size: multiline CSV is not splittable, so a single task reads each file.
ROWS_PER_FILE = 2_000_000


def write_text_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Write a DataFrame of string columns without a shuffle. ``path`` must not already exist."""
    if file_format not in _WRITE_OPTIONS:
        raise ConfigError(f"cannot write file type {file_format!r}")
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*partition_by).save(
        path
    )


def read_text_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` as strings and add each row's ``source_file``.

    Only the given directories are scanned, with no schema inference. A corrupt file fails the
    read. If ``source_file`` collides with an input column, the added column gets a trailing
    underscore.
    """
    reader = _configure(spark.read, file_format, columns).options(**(options or {}))
    df = reader.load([without_wildcards(path) for path in paths])
    with_source_df = df.withColumn(
        unique_column_name(SOURCE_FILE, columns), F.col("_metadata.file_path")
    )
    return _restore_empty_strings(with_source_df, file_format, columns)


def stream_text_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str],
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream files arriving anywhere under ``path``, reading all columns as strings.

    Every file is ingested, so the directory must be append-only. A ``LandingArea`` also contains
    superseded and incomplete files; use ``stream_landed_runs`` for it instead.
    """
    reader = _configure(spark.readStream, file_format, columns)
    df = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).load(path)
    return _restore_empty_strings(df, file_format, columns)


def text_schema(columns: Sequence[str]) -> StructType:
    """Return the all-string schema for landed files with the given columns."""
    return StructType(
        [StructField(landed_name(name), StringType()) for name in columns]
    )


def _configure(reader, file_format: str, columns: Sequence[str]):
    if file_format not in _READERS:
        raise ConfigError(f"cannot read file type {file_format!r}")
    spark_format, options = _READERS[file_format]
    return reader.format(spark_format).options(**options).schema(text_schema(columns))


def _restore_empty_strings(
    df: DataFrame, file_format: str, columns: Sequence[str]
) -> DataFrame:
    """Convert nulls in CSV input back to empty strings.

    Spark reads empty CSV fields as null, but landed files always encode nulls with the null marker.
    """
    if file_format != "csv":
        return df
    landed_columns = map(landed_name, columns)
    return df.withColumns(
        {name: F.coalesce(named(name), F.lit("")) for name in landed_columns}
    )

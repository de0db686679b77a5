"""Readers for JSON document files with no declared schema."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.functions.columns import prevent_filter_pushdown
from quayline.functions.json_text import as_array, parse_document, parse_value
from quayline.operators.documents import DOCUMENT
from quayline.operators.shaping import REJECT_REASON
from quayline.sources.formats import SOURCE_FILE
from quayline.sources.locations import uri_to_path, without_wildcards

REJECTED_TEXT = "rejected_text"

_JSON_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"


def read_json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON Lines files into one row per non-blank line. Large files are split across tasks.

    Each row has a ``source_file`` and either a ``document`` variant or a ``reject_reason`` and
    ``rejected_text``. Malformed records are never dropped.
    """
    lines_df = _read_raw_text(spark, paths, lineSep="\n").filter(
        F.col("text").rlike(r"\S")
    )
    return _parse_documents(lines_df)


def read_json_values(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files that each contain one JSON value, which may span multiple lines.

    Returns the columns of ``read_json_lines`` plus ``position``. Arrays are exploded into one row
    per element; ``position`` is null for a top-level object. A single task reads each file because
    element boundaries cannot be found from an arbitrary offset.
    """
    files_df = _read_raw_text(spark, paths, wholetext="true")
    files_df = files_df.select(
        "*", prevent_filter_pushdown(parse_value(F.col("text"))).alias("content")
    )
    is_malformed = F.col("content").isNull()
    exploded = F.posexplode(F.coalesce(as_array(F.col("content")), F.array("content")))
    elements_df = files_df.select(
        SOURCE_FILE,
        F.when(is_malformed, F.col("text")).alias("unreadable"),
        F.col("text").rlike(r"\A\s*+\[").alias("is_array"),
        "content",
    ).select(
        SOURCE_FILE, "unreadable", "is_array", exploded.alias("position", "element")
    )
    element_json = F.to_json("element")
    is_object = element_json.startswith("{")
    return elements_df.select(
        SOURCE_FILE,
        F.when(F.col("is_array"), F.col("position")).alias("position"),
        F.when(is_object, F.col("element")).alias(DOCUMENT),
        F.when(element_json.isNull(), "unreadable")
        .when(~is_object, "no_object")
        .alias(REJECT_REASON),
        F.when(~is_object, element_json)
        .otherwise(F.col("unreadable"))
        .alias(REJECTED_TEXT),
    )


def read_json_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory that may mix JSON Lines and single-value JSON files.

    An initial scan detects each file's layout: it is treated as JSON Lines if its first or last
    non-blank line looks like a complete object. If the layout is known, use ``read_json_lines``
    or ``read_json_values`` to avoid the extra scan.
    """
    lines_df = spark.read.text(
        without_wildcards(directory), lineSep="\n", recursiveFileLookup=True
    )
    line_order = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines_df = lines_df.filter(F.col("value").rlike(r"\S")).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(
            line_order, F.col("value").rlike(_JSON_OBJECT_PATTERN).alias("whole")
        ).alias("line"),
    )
    layouts_df = lines_df.groupBy("file").agg(
        F.min("line")["whole"] | F.max("line")["whole"]
    )
    paths = {True: [], False: []}
    for file_uri, is_json_lines in layouts_df.toLocalIterator():
        paths[is_json_lines].append(unquote(file_uri))
    document_dfs = read_json_values(spark, paths[False]), read_json_lines(
        spark, paths[True]
    )
    return union_all(document_dfs, fill_missing=True)


def list_non_empty_files(spark: SparkSession, directories: list[str]) -> DataFrame:
    """Recursively list non-empty files as ``source_file`` rows without opening them."""
    paths = list(map(without_wildcards, directories))
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    file_path = uri_to_path(F.col("_metadata.file_path"))
    return files_df.filter("length > 0").select(file_path.alias(SOURCE_FILE))


def _read_raw_text(spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
    reader = spark.read.format("text").options(recursiveFileLookup=True, **options)
    file_path = uri_to_path(F.col("_metadata.file_path")).alias(SOURCE_FILE)
    raw_df = reader.load(list(map(without_wildcards, paths)))
    return raw_df.select(file_path, F.col("value").alias("text"))


def _parse_documents(lines_df: DataFrame) -> DataFrame:
    is_malformed = F.col(DOCUMENT).isNull()
    return lines_df.select(
        "*", prevent_filter_pushdown(parse_document(F.col("text"))).alias(DOCUMENT)
    ).select(
        SOURCE_FILE,
        DOCUMENT,
        F.when(is_malformed, "unreadable").alias(REJECT_REASON),
        F.when(is_malformed, F.col("text")).alias(REJECTED_TEXT),
    )

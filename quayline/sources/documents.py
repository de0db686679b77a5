"""Document collections: typed tables, exported JSON text, and live document stores."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from quayline.config import DocumentSelection
from quayline.errors import ConfigError
from quayline.functions import json_text
from quayline.functions.columns import prevent_filter_pushdown
from quayline.functions.extended_json import (
    ID_FIELD,
    parse_tagged_date,
    to_extended_json,
)
from quayline.functions.times import to_timestamp_ntz
from quayline.operators.documents import DOCUMENT, with_document, with_fields
from quayline.operators.slicing import is_selected


class Collection(Protocol):
    """Interface for document sources."""

    def select(self, selection: DocumentSelection) -> DataFrame:
        """Return the documents matching ``selection``, along with any malformed rows.

        ``text`` holds single-line Extended JSON, ``times`` holds the date field values, and
        ``is_readable`` is false for malformed rows. Filters are Columns or Spark SQL strings.
        Only live stores also accept dictionaries in their native query language.
        """


def _get_filter_conditions(selection: DocumentSelection) -> tuple[Column | str, ...]:
    if any(isinstance(cond, Mapping) for cond in selection.filters):
        raise ConfigError(
            "only a live document store takes filters in its query language"
        )
    return selection.filters


def _time_at(schema: StructType, path: str) -> Column:
    """Return the field at ``path`` as a UTC timestamp.

    A missing or non-temporal field yields null, so it never matches a date range.
    """
    dtype = schema
    for key in path.split("."):
        dtype = dtype[key].dataType if key in getattr(dtype, "names", ()) else None
    is_temporal = isinstance(dtype, (DateType, TimestampNTZType, TimestampType))
    return (
        to_timestamp_ntz(F.col(path), dtype)
        if is_temporal
        else F.lit(None).cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class TypedCollection:
    """Documents with a known schema, one per row. Date fields are dotted column paths."""

    rows: DataFrame
    id_column: str

    @property
    def text(self) -> Column:
        return to_extended_json(self.rows.schema, self.id_column)

    def select(self, selection: DocumentSelection) -> DataFrame:
        text = self.text
        time_cols = [_time_at(self.rows.schema, path) for path in selection.date_fields]
        return self.rows.filter(
            is_selected(time_cols, selection.dates, _get_filter_conditions(selection))
        ).select(
            text.alias("text"),
            F.array(*time_cols).alias("times"),
            F.lit(True).alias("is_readable"),
        )


@dataclass(frozen=True)
class JsonCollection:
    """Schemaless Extended JSON documents, landed with their original text and key order.

    Filters can reference the ``document`` variant column. SQL filters can also reference its
    fields by name.
    """

    rows: DataFrame
    text_column: str

    def select(self, selection: DocumentSelection) -> DataFrame:
        document = F.col(DOCUMENT)
        parsed_dates = (
            parse_tagged_date(json_text.get_field(document, name))
            for name in selection.date_fields
        )
        time_cols = [F.col("times")[i] for i in range(len(selection.date_fields))]
        # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
        single_line_json = F.regexp_replace(self.text_column, r"[\r\n]", " ")
        row_json = F.to_json(
            F.struct(*self.rows.columns), {"ignoreNullFields": "false"}
        )
        matches_selection = is_selected(
            time_cols, selection.dates, _get_filter_conditions(selection)
        )
        filter_sql = " ".join(
            cond for cond in selection.filters if isinstance(cond, str)
        )
        return (
            with_fields(
                with_document(self.rows, self.text_column),
                re.findall(r"\w+", filter_sql),
            )
            .withColumn("times", prevent_filter_pushdown(F.array(*parsed_dates)))
            .filter(document.isNull() | matches_selection)
            .select(
                F.when(document.isNull(), row_json)
                .otherwise(single_line_json)
                .alias("text"),
                "times",
                document.isNotNull().alias("is_readable"),
            )
        )


@dataclass(frozen=True)
class DocumentStore:
    """A live collection, read in parallel through the store's Spark connector.

    ``options`` are passed to the connector, e.g. ``connection.uri``, ``database``, ``collection``.
    ``schema`` is required because the connector's sample-based inference can miss rare fields.
    """

    spark: SparkSession = field(repr=False)
    options: Mapping[str, str] = field(repr=False)
    schema: StructType | str
    connector: str = "mongodb"

    def __post_init__(self) -> None:
        if not self.schema:
            raise ConfigError("a live collection needs a document_schema")

    def select(self, selection: DocumentSelection) -> DataFrame:
        pipeline = json.dumps([{"$match": build_store_query(selection)}])
        reader = self.spark.read.options(**self.options).option(
            "aggregation.pipeline", pipeline
        )
        df = reader.load(format=self.connector, schema=self.schema)
        spark_filters = tuple(
            cond for cond in selection.filters if not isinstance(cond, Mapping)
        )
        return TypedCollection(df, ID_FIELD).select(
            replace(selection, filters=spark_filters)
        )


def build_store_query(selection: DocumentSelection) -> dict:
    """Build one native query for the full date range, passing native filters through unchanged."""

    def to_utc_midnight(day: date) -> dict:
        return {"$date": f"{day.isoformat()}T00:00:00Z"}

    in_range = {
        "$gte": to_utc_midnight(selection.dates.start),
        "$lt": to_utc_midnight(selection.dates.end),
    }
    date_filter = {"$or": [{name: in_range} for name in selection.date_fields]}
    return {
        "$and": [
            date_filter,
            *(cond for cond in selection.filters if isinstance(cond, Mapping)),
        ]
    }

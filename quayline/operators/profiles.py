"""Column profiling for relational tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from quayline.frames import literal_rows, union_all
from quayline.functions.columns import named, zero_if_null
from quayline.model import NULL_MARKER


def profile_columns(
    dfs_by_side: Mapping[str, DataFrame], marker: str = NULL_MARKER
) -> DataFrame:
    """Return exact row, null and distinct counts for each side and column.

    ``lossy_count`` counts the values that become null on landing, and ``max_length`` is the
    longest string's length in code points. Comparing the sides reveals nulls introduced and
    strings truncated during the load.
    """
    return union_all(
        _profile_side(df, side, marker) for side, df in dfs_by_side.items()
    )


def _is_float(column: StructField) -> bool:
    return isinstance(column.dataType, (FloatType, DoubleType))


def _to_canonical_string(column: StructField) -> Column:
    """Cast to strings that are equal exactly when the values are. Adding 0 turns -0.0 into 0.0."""
    value = named(column.name)
    return (value + 0 if _is_float(column) else value).cast("string")


def _profile_side(df: DataFrame, side: str, marker: str) -> DataFrame:
    def describe_column(position: int, column: StructField) -> tuple:
        is_text = isinstance(column.dataType, StringType)
        return position, side, column.name, is_text, _is_float(column)

    value = F.col("col")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    stats_df = (
        df.select(F.posexplode(F.array(*map(_to_canonical_string, df.schema))))
        .groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            count_rows_where(value == marker).alias("markers"),
            count_rows_where(value == "NaN").alias("nans"),
            F.max(F.length(value)).cast("bigint").alias("longest"),
        )
    )
    metadata_df = literal_rows(
        df.sparkSession,
        (
            describe_column(position, column)
            for position, column in enumerate(df.schema)
        ),
        "pos int, side string, column_name string, is_text boolean, is_float boolean",
    )
    lossy_count = F.when(F.col("is_text"), F.col("markers")).when(
        F.col("is_float"), F.col("nans")
    )
    return metadata_df.join(stats_df, "pos", "left").select(
        "side",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        zero_if_null(lossy_count).alias("lossy_count"),
        F.when(F.col("is_text"), F.col("longest")).alias("max_length"),
    )

"""General DataFrame helpers with explicit bounds on data movement and memory use."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.sources.locations import scratch, without_wildcards

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_columns = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in _to_struct_type(schema)
    )
    return spark.range(1).select(*null_columns).where(F.lit(False))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting a Python worker."""
    struct_type = _to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle], fill_missing)
    right_df = union_all(dfs[middle:], fill_missing)
    return left_df.unionByName(right_df, allowMissingColumns=fill_missing)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame and a row count getter to call after writing it."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


class MaterializedFrame:
    """A DataFrame that is computed once, counted, and written to shared scratch space.

    This truncates lineage: readers no longer depend on the original query plan or executors.
    """

    def __init__(
        self, rows: DataFrame, write_options: Mapping[str, str] | None = None
    ) -> None:
        self.folder = scratch(rows.sparkSession, "staged")
        observed_df, get_row_count = observe_row_count(rows)
        observed_df.write.options(**write_options or {}).parquet(self.folder.path)
        self.folder.remove_later()
        reader = rows.sparkSession.read.schema(rows.schema)
        self.rows = reader.parquet(without_wildcards(self.folder.path))
        self.row_count = get_row_count()


class LookupTable(MaterializedFrame):
    """The smaller side of a join whose larger side may have a heavily skewed join key.

    Its size is measured rather than estimated: it is staged without compression or dictionary
    encoding, so file size reflects raw data size. Within the broadcast limits it is broadcast,
    which avoids shuffling the large side. Otherwise the join shuffles two plain scans, the plan
    shape that lets adaptive query execution (AQE) split a skewed key across tasks.
    """

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(
            rows, {"compression": "none", "parquet.enable.dictionary": "false"}
        )
        self.is_small = fits_broadcast(self.row_count, self.folder.size())

    def join(
        self, large_df: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``large_df`` (left) with the lookup table (right)."""
        return large_df.join(
            F.broadcast(self.rows) if self.is_small else self.rows, on, how
        )


def fits_broadcast(row_count: int, size_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast limits."""
    return row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def add_row_index(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group, for groups of any size.

    Rows are range-partitioned on the full sort key and numbered within each partition. The window
    runs only over per-partition counts, so no task has to hold an entire group.
    """
    sorted_df = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    numbered_df = MaterializedFrame(
        sorted_df.select(
            F.struct("*").alias("row"),
            F.struct(*within).alias("group"),
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("place"),
        )
    ).rows
    partition_stats_df = numbered_df.groupBy("group", "range").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("size")
    offsets = LookupTable(
        partition_stats_df.select(
            "group", "range", (preceding_count - F.col("first")).alias("shift")
        )
    )
    row_index = F.col("place") + F.col("shift")
    return offsets.join(numbered_df, ["group", "range"]).select(
        "row.*", row_index.alias(name)
    )

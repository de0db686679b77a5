"""Shared test helpers and a small sample entity."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline import Entity, Run

FIXED_NOW = datetime(2024, 1, 31)
RUN = Run("run-1", "job-1", FIXED_NOW)

ITEMS = Entity("items", {"id": "bigint", "name": "string"}, key="id", server="erp")
ITEM_SCHEMA = "id bigint, name string"
LANDED_SCHEMA = (
    "id string, name string, run_id string, job_id string, job_run_at string"
)

LOG_SCHEMA = (
    "table_id bigint, environment string, run_id string, job_id string, "
    "log_datetime timestamp_ntz, total bigint, max_datetime timestamp_ntz"
)
CATALOG_SCHEMA = (
    "table_id bigint, table_type string, server_name string, enabled boolean, "
    "row_count_threshold_percent double, data_freshness_threshold bigint, "
    "database_name string, schema_name string, table_name string, sql_statement string"
)

# Synthetic strings that exercise edge cases in various file formats.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "ends in \\",
    '\\"',
    "line\nbreak",
    "carriage\r\nreturn",
    "\r",
    "#hash",
    "\ufeffmark",
    "nul\x00",
    "é 📦 жук",
    "null",
    " NULL_VALUE",
    "x" * 100_000,
]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def landed(key: object, name: str = "n", run_id: str = "a", job_id: str = "j") -> tuple:
    """Build a row matching ``LANDED_SCHEMA``."""
    return str(key), name, run_id, job_id, "2024-01-01 00:00:00"


def make_catalog_row(table_id: int, table_type: str, **overrides: object) -> tuple:
    """Build a row matching ``CATALOG_SCHEMA``."""
    defaults = {
        "server": "warehouse" if table_type == "target" else "erp",
        "enabled": True,
        "percent": 5.0,
        "minutes": 60,
        "database": "db",
        "schema": "dbo",
        "table": f"{table_type}_items",
        "sql": None,
    }
    return table_id, table_type, *(defaults | overrides).values()


def list_data_files(folder: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).rglob("part-*"))


def make_failing_source(source_df: DataFrame, key: int) -> DataFrame:
    """Simulate a lost connection by raising an error when a row with ``id >= key`` is read."""
    error_expr = F.when(F.col("id") >= key, F.raise_error("connection lost"))
    return source_df.withColumn("name", error_expr.otherwise(F.col("name")))


def get_query_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = node.children()
        metrics = node.metrics()
        counts = [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(metrics.apply("shuffleRecordsWritten").value())
        return counts

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())

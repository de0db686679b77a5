"""Batch single-row queries that differ only in their literals into one join per query template.

The literals become columns, and the rest of the SQL runs unchanged as a lateral subquery. Spark
decorrelates it into one grouped scan, which it joins to the literal values.
"""

import json
import logging
import re
import sys
from collections.abc import Callable
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayline.frames import MaterializedFrame, union_all
from quayline.functions.columns import named
from quayline.session import run_concurrently
from quayline.sources.sql import SparkSql, SqlEngine

logger = logging.getLogger(__name__)

# Pickle this module by value so that executors can run its code without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_COLUMN = "__entry"

_NUMBER_COLUMN = "__number"
_LITERAL_PATTERN = r"'[^'\\]*'|[0-9]{1,18}\b"
_QUOTED_OR_COMMENT_PATTERN = (
    r"""r'[^']*'|'(?:\\.|[^\\'])*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
# A label is an aliased literal in the SELECT list, and a key is a literal in an equality predicate.
_TOKEN_PATTERN = re.compile(
    rf"(?P<lead>SELECT\s|,)\s*(?P<label>{_LITERAL_PATTERN})\s+AS\s+(?P<name>\w+)\b(?=\s*(?:,|FROM\b))"
    rf"|(?<![<>!=])=\s*(?P<key>{_LITERAL_PATTERN})(?=\s*(?:AND\b|GROUP\b|\)|\Z))"
    rf"|{_QUOTED_OR_COMMENT_PATTERN}|\w+|[()]|\|>",
    re.IGNORECASE | re.DOTALL,
)
# With these keywords, a label may not apply to every row, or one key's rows depend on other keys.
_UNBATCHABLE_KEYWORDS = {"WITH", "UNION", "INTERSECT", "EXCEPT", "MINUS", "|>"}
_UNBATCHABLE_KEYWORDS |= {"HAVING", "LIMIT", "OFFSET", "TABLESAMPLE"}


def run_batched_queries(
    engine: SqlEngine,
    entries_df: DataFrame,
    get_query: Callable[[Row], str | None],
    transform_results: Callable[[DataFrame], DataFrame],
    min_batch_size: int,
) -> tuple[list[DataFrame], DataFrame]:
    """Batch queries that share a template, and return their results and the remaining entries.

    A template needs at least ``min_batch_size`` entries. ``get_query`` runs on the executors.
    ``transform_results`` maps a query's columns to the output columns, and must preserve the
    ``ENTRY_COLUMN`` struct. An entry also remains if its join fails or does not yield exactly one
    row for it. Database engines have indexes, so all their entries are returned unprocessed.
    """
    if not isinstance(engine, SparkSql) or entries_df.count() < min_batch_size:
        return [], entries_df

    @F.udf(returnType="form string, values array<string>", useArrow=False)
    def parameterize(entry: Row) -> tuple | None:
        query = get_query(entry)
        return _parameterize_query(query) if query else None

    entry_struct = F.struct(
        "*", F.monotonically_increasing_id().alias(_NUMBER_COLUMN)
    ).alias(ENTRY_COLUMN)
    queries_df = MaterializedFrame(
        entries_df.select(entry_struct, parameterize(F.struct("*")).alias("query"))
    ).rows
    counts_df = queries_df.groupBy("query.form").count().dropna()
    templates = (
        row.form
        for row in counts_df.filter(F.col("count") >= min_batch_size).toLocalIterator()
    )

    def run_batch(template: str) -> DataFrame | None:
        try:
            return MaterializedFrame(
                _get_single_row_results(
                    transform_results(
                        _join_template_results(engine, queries_df, template)
                    )
                )
            ).rows
        except Exception as error:
            logger.info("queries of the form %s run one by one: %s", template, error)
            return None

    batch_results = [
        df for df in run_concurrently(run_batch, templates) if df is not None
    ]
    if not batch_results:
        return [], entries_df
    results_df = union_all(batch_results)
    remaining_df = (
        queries_df.select(f"{ENTRY_COLUMN}.*")
        .join(results_df, _NUMBER_COLUMN, "left_anti")
        .drop(_NUMBER_COLUMN)
    )
    return [results_df.select("answer.*")], remaining_df


def _parameterize_query(query: str) -> tuple[str, list[str]] | None:
    """Split a query into a template and its label and key values, or return None if unbatchable.

    The template is JSON: the SQL text, then each parameter's type and, for a label, its alias.
    """
    values, parameters, tokens, top_level_tokens, depth = [], [], set(), set(), 0

    def add_parameter(literal: str, alias: str | None = None) -> int:
        is_string = literal.startswith("'")
        parameters.append(
            (
                "string" if is_string else "int" if int(literal) < 2**31 else "bigint",
                alias,
            )
        )
        values.append(literal.strip("'"))
        return len(values) - 1

    def replace_token(token: re.Match) -> str:
        nonlocal depth
        if token["label"] and depth == 0 and "FROM" not in top_level_tokens:
            return f"{token['lead']} '' AS __label_{add_parameter(token['label'], token['name'])}"
        if token["key"] and "WHERE" in tokens:
            return f"= __value_{add_parameter(token['key'])} "
        if depth >= 0:
            depth += {"(": 1, ")": -1}.get(token[0], 0)
        tokens.add(token[0].upper())
        if depth == 0:
            top_level_tokens.add(token[0].upper())
        return token[0]

    sql = _TOKEN_PATTERN.sub(replace_token, query.rstrip("; \t\r\n"))
    return (
        None
        if depth or tokens & _UNBATCHABLE_KEYWORDS
        else (json.dumps([sql, parameters]), values)
    )


def _join_template_results(
    engine: SparkSql, queries_df: DataFrame, template: str
) -> DataFrame:
    """Lateral join each entry that uses this template to the result rows of its query."""
    (sql, parameters), view_name = json.loads(template), f"entries_{uuid4().hex}"
    value_columns = (
        F.col("query.values")[index].cast(data_type).alias(f"__value_{index}")
        for index, (data_type, _) in enumerate(parameters)
    )
    batch_df = queries_df.filter(F.col("query.form") == template).select(
        ENTRY_COLUMN, *value_columns
    )
    engine.register(view_name, batch_df)
    joined_df = engine.query(f"SELECT * FROM {view_name}, LATERAL ({sql}\n)")
    label_columns = {
        f"__label_{index}": F.col(f"__value_{index}").alias(alias)
        for index, (_, alias) in enumerate(parameters)
        if alias
    }
    result_columns = joined_df.columns[len(batch_df.columns) :]
    return joined_df.select(
        ENTRY_COLUMN, *(label_columns.get(name, named(name)) for name in result_columns)
    )


def _get_single_row_results(results_df: DataFrame) -> DataFrame:
    """Return an ``answer`` struct for each entry that has exactly one result row."""
    result_struct = F.struct(*map(named, results_df.drop(ENTRY_COLUMN).columns))
    by_entry = results_df.groupBy(
        F.col(ENTRY_COLUMN)[_NUMBER_COLUMN].alias(_NUMBER_COLUMN)
    )
    aggregated_df = by_entry.agg(
        F.first(result_struct).alias("answer"), F.count("*").alias("row_count")
    )
    return aggregated_df.filter(F.col("row_count") == 1).drop("row_count")

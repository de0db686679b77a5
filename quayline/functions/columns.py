"""Column naming helpers and small expression builders."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def landed_name(name: str) -> str:
    """Normalize a column name for landed files: uppercase, with spaces removed."""
    return name.upper().replace(" ", "")


def target_name(name: str) -> str:
    """Normalize a column name for warehouse tables: the landed name in lowercase."""
    return landed_name(name).lower()


def unique_column_name(candidate: str, columns: Iterable[str]) -> str:
    """Return a helper column name, appending underscores until its landed name is unique."""
    existing_names = set(map(landed_name, columns))
    while landed_name(candidate) in existing_names:
        candidate += "_"
    return candidate


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested constant from a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or intervals using exact arithmetic, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer using exact arithmetic, rounding down."""
    return truncating_divide(dividend, F.lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def money_sum(amount: Column) -> Column:
    """Sum amounts as exact two-place decimals, with enough precision to avoid overflow."""
    return F.sum(amount.cast("decimal(28,2)"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Stop later filters from recomputing an expensive value. Use at the top level of a ``select``.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate. It does not push a filter below a generator it depends on.
    """
    return F.explode(F.array(value))

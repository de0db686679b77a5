from datetime import datetime

import pytest
from quayline.errors import ConfigError
from quayline.sources.sql import SqlFragment, SqlIdentifier, SparkSql, render
from tests.support import rows

# Synthetic values that would alter a SQL statement if interpolated without escaping.
SQL_INJECTION_STRINGS = [
    "it's",
    "x' OR '1'='1",
    "\\",
    "\\'; DROP VIEW t; --",
    '"',
    "${env:HOME}",
    "{v}",
    ":v",
]


@pytest.mark.parametrize(
    ("template", "value", "expected"),
    [
        ("a = '{v}%'", "it's", "a = 'it''s%'"),
        ("FROM {v:name}", "dbo.items", "FROM dbo.items"),
        ("FROM {v}", SqlIdentifier("dbo.items"), "FROM dbo.items"),
        ("FROM {v}", SqlIdentifier('odd "name'), 'FROM "odd ""name"'),
        ("country = {v}", "country", "country = 'country'"),
        ("{v} LIMIT {v:number}", "007", "'007' LIMIT 007"),
        ("IN ({v})", ["a", 1, None], "IN ('a', 1, NULL)"),
        ("a = {v}", "1 OR true", "a = '1 OR true'"),
        ("a = 1-{v}", -1, "a = 1- -1"),
        ('"{v}"', 'a"b', '"a""b"'),
        ("{v}", SqlFragment("a, b"), "a, b"),
        ("'{v}'", datetime(2024, 1, 1, 0, 0, 10, 500000), "'2024-01-01 00:00:10.5'"),
        (
            "-- it's {x}\n{v} {{x}} '[0-9]{2}'",
            "a b",
            "-- it's {x}\n'a b' {x} '[0-9]{2}'",
        ),
    ],
)
def test_render_escapes_values_by_sql_context(template, value, expected):
    assert render(template, {"v": value}) == expected


def test_render_rejects_missing_parameters_and_invalid_identifiers():
    with pytest.raises(ConfigError, match="missing"):
        render("SELECT {missing}", {})
    with pytest.raises(ConfigError, match="plain name"):
        render("FROM {v:name}", {"v": "a; DROP VIEW a"})


def test_spark_query_parameters_prevent_sql_injection(spark):
    engine = SparkSql(spark)
    for value in SQL_INJECTION_STRINGS:
        assert rows(engine.query("SELECT '{v}', {v}, :v", {"v": value})) == [
            (value,) * 3
        ]


def test_temp_views_are_isolated_per_engine(spark):
    engine = SparkSql(spark, {"given": lambda: spark.range(2)})
    other_engine = SparkSql(spark)
    engine.execute("CREATE TEMPORARY VIEW made AS FROM given")
    assert engine.query("FROM made").count() == 2
    assert not spark.catalog.tableExists("made") and not spark.catalog.tableExists(
        "given"
    )
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        other_engine.query("FROM made")


def test_query_rejects_ddl_statements(spark):
    engine = SparkSql(spark, {"items": lambda: spark.range(2)})
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        engine.query("DROP VIEW items")
    assert engine.query("FROM items").count() == 2

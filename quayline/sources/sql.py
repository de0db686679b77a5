"""Rendering and execution of parameterized user SQL."""

import re
from collections.abc import Callable, Mapping
from datetime import datetime
from decimal import Decimal
from threading import Lock
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayline.errors import ConfigError

Values = Mapping[str, object]

# Maps table names to lazy loaders, because loading a table lists all of its files.
Views = Mapping[str, Callable[[], DataFrame]]

_PLACEHOLDER = re.compile(r"\{\{|\}\}|\{([A-Za-z_]\w*)(?::(name|number))?\}")
_PLACEHOLDER_VALUE_PATTERNS = {
    "number": r"-?[0-9]+(\.[0-9]+)?",
    "name": r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*",
}
_COMMENT = r"--[^\n]*|/\*.*?\*/"

# User SQL is parsed as ANSI SQL and uses timezone-naive timestamps to match the tables.
_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.variable.substitute": "false",
}


class SqlFragment(str):
    """Raw SQL that is inserted into a statement verbatim rather than as a literal."""


class SqlIdentifier(str):
    """A table or other object name, rendered outside quotes as an identifier, not a literal."""


class SqlEngine(Protocol):
    """Interface for executing SQL on Spark or an external database."""

    def render(self, statement: str, params: Values | None) -> str:
        """Substitute the statement's placeholders using this engine's escaping rules."""

    def execute(self, statement: str, params: Values | None = None) -> None:
        """Execute a statement for its side effects."""

    def query(self, statement: str, params: Values | None = None) -> DataFrame:
        """Return the result of a query. Other statements are rejected without being executed."""


def render(template: str, params: Values, backslash_escapes: bool = False) -> str:
    """Substitute ``{name}`` placeholders, escaping values to prevent SQL injection.

    Inside quotes, values are escaped. Outside quotes, numbers are inserted as is, lists become
    comma-separated items, and strings become literals unless they are a ``SqlIdentifier`` or the
    placeholder specifies a type: ``{table:name}``, ``{limit:number}``. ``{{`` and ``}}`` are
    literal braces.
    """
    char_pattern = r"\\.|[^\\{0}]" if backslash_escapes else "[^{0}]"
    quoted_pattern = "|".join(
        f"{quote}(?:{char_pattern.format(quote)})*{quote}" for quote in "'\""
    )

    def escape(text: str, quote: str) -> str:
        escaped = text.replace(quote, quote * 2)
        return escaped.replace("\\", "\\\\") if backslash_escapes else escaped

    def render_value(value: object, kind: str | None) -> str:
        if isinstance(value, list):
            return ", ".join(render_value(item, kind) for item in value)
        text = _as_text(value)
        if isinstance(value, SqlFragment) or value is None:
            return "NULL" if value is None else text
        if isinstance(value, SqlIdentifier) and not re.fullmatch(
            _PLACEHOLDER_VALUE_PATTERNS["name"], text
        ):
            return '"' + text.replace('"', '""') + '"'
        if kind and not re.fullmatch(_PLACEHOLDER_VALUE_PATTERNS[kind], text):
            raise ConfigError(f"{text!r} is not a plain {kind}")
        if not kind and not isinstance(value, (SqlIdentifier, int, float, Decimal)):
            return "'" + escape(text, "'") + "'"
        # Pad negative numbers so that a preceding minus sign cannot form a "--" comment.
        return f" {text}" if text.startswith("-") else text

    def substitute(match: re.Match, quote: str) -> str:
        name, kind = match.groups()
        if name is None:
            return match.group()[0]
        if name not in params:
            raise ConfigError(f"no value for the placeholder {{{name}}}")
        value = params[name]
        return escape(_as_text(value), quote) if quote else render_value(value, kind)

    def render_segment(segment: str, is_delimited: bool) -> str:
        quote = segment[0] if is_delimited else ""
        is_comment = quote in ("-", "/")
        return (
            segment
            if is_comment
            else _PLACEHOLDER.sub(lambda match: substitute(match, quote), segment)
        )

    segments = re.split(f"({quoted_pattern}|{_COMMENT})", template, flags=re.DOTALL)
    return "".join(
        render_segment(segment, i % 2 == 1) for i, segment in enumerate(segments)
    )


def _as_text(value: object) -> str:
    if isinstance(value, datetime):
        # Strip trailing zeros because some databases reject more than three fractional digits.
        return (
            value.isoformat(" ").rstrip("0")
            if value.microsecond
            else value.isoformat(" ")
        )
    return str(value)


class SparkSql:
    """Runs SQL in an isolated Spark session, loading each table on first reference.

    Views created by a statement are visible only to later statements in the same session, so the
    configs of multiple entities can run concurrently. In addition to ``{name}`` placeholders,
    statements may use Spark's ``:name`` and ``IDENTIFIER(:name)`` parameter markers.
    """

    def __init__(self, spark: SparkSession, views: Views | None = None) -> None:
        self.views = {name.lower(): loader for name, loader in (views or {}).items()}
        self._unopened = dict(self.views)
        self._dotted = {name for name in self._unopened if "." in name}
        self._opening = Lock()
        self._session = spark.newSession()
        inherited_conf = self._session.conf.getAll
        for key, value in (spark.conf.getAll | _SESSION_SETTINGS).items():
            if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
                self._session.conf.set(key, value)

    def register(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a temp view, passing it across sessions via a global temp view."""
        global_view = f"carrier_{uuid4().hex}"
        database = self._session.conf.get("spark.sql.globalTempDatabase")
        df.createGlobalTempView(global_view)
        self._session.table(f"{database}.{global_view}").createOrReplaceTempView(
            f"`{name}`"
        )
        self._session.catalog.dropGlobalTempView(global_view)
        self._unopened.pop(name.lower(), None)
        if "." in name:
            self._dotted = self._dotted | {name}

    def render(self, statement: str, params: Values | None) -> str:
        return (
            statement
            if params is None
            else render(statement, params, backslash_escapes=True)
        )

    def run(self, statement: str, params: Values | None = None) -> DataFrame:
        """Run any SQL statement. Commands execute eagerly; queries are evaluated lazily."""
        sql = self.render(statement, params)
        # Temp views cannot be schema-qualified, so quote each dotted name as a single identifier.
        for name in self._dotted:
            literal_or_name = (
                rf"(?is)('(?:\\.|[^\\'])*')|(?<![\w.`]){re.escape(name)}(?![\w`])"
            )
            sql = re.sub(
                literal_or_name, lambda match: match[1] or f"`{match[0]}`", sql
            )
        bind_params = {
            name: _as_text(value) if isinstance(value, (datetime, str)) else value
            for name, value in (params or {}).items()
            if f":{name}" in statement
        }
        search_text = f"{sql} {bind_params}".lower()
        with self._opening:
            for name in [name for name in self._unopened if name in search_text]:
                self.register(name, self._unopened[name]())
        return self._session.sql(sql, bind_params or None)

    def execute(self, statement: str, params: Values | None = None) -> None:
        self.run(statement, params)

    def query(self, statement: str, params: Values | None = None) -> DataFrame:
        self.run(f"DESCRIBE QUERY {statement}", params)
        return self.run(statement, params)

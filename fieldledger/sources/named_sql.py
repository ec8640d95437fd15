"""Load and run named reports stored as SQL files."""

import os
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fieldledger.errors import UnknownNameError
from fieldledger.sources.postgresql import translate_to_spark_sql
from fieldledger.sources.relations import SCHEMA_PREFIX, Source
from fieldledger.sources.schemas import SCHEMAS

View = Callable[[Source], DataFrame]

# Match quoted strings and comments first, so identifiers and semicolons inside them are left unchanged.
_TOKEN_PATTERN = re.compile(
    r"""(?P<verbatim>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/)"""
    rf"|(?<![\w.])(?:`?{SCHEMA_PREFIX.rstrip('.')}`?\.)?(?P<spelt>(?P<tick>`?)(?P<name>\w+)(?P=tick))"
    r"|`[^`]*`|(?P<end>;)",
    re.IGNORECASE | re.DOTALL,
)

# A file that starts with this line is always treated as PostgreSQL dialect.
POSTGRESQL_DIALECT_MARKER = "-- spelling: postgresql"


def load_sql(name: str, folder: str | os.PathLike) -> str:
    """Return the contents of ``<folder>/<name>.sql``."""
    report_paths = {path.stem: path for path in Path(folder).glob("*.sql")}
    if name not in report_paths:
        raise UnknownNameError(
            f"unknown report {name!r}; known are {', '.join(sorted(report_paths))}"
        )
    return report_paths[name].read_text(encoding="utf-8")


def run_sql(
    source: Source,
    sql_text: str,
    views: Mapping[str, View] | None = None,
    postgresql: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Plan a single query over ``views`` and the relations of ``source``, either unqualified or ``core.``-qualified.

    Referenced relations and views are bound as CTEs, so the session's own views are not modified.
    With ``postgresql`` the query is translated from that dialect, and ``strict`` makes its casts fail on invalid input.
    """
    referenced_dfs: dict[str, DataFrame] = {}

    def bind_relation(token: re.Match) -> str:
        name = (token["name"] or "").lower()
        if name not in SCHEMAS and name not in (views or {}):
            return "" if token["end"] else token[0]
        if name not in referenced_dfs:
            referenced_dfs[name] = (
                source.as_stored(name) if name in SCHEMAS else views[name](source)
            )
        return token["spelt"]

    if postgresql or sql_text.lstrip().startswith(POSTGRESQL_DIALECT_MARKER):
        sql_text = translate_to_spark_sql(sql_text, strict)
    query = _TOKEN_PATTERN.sub(bind_relation, sql_text)
    if referenced_dfs:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_dfs
        )
        query = f"WITH {ctes} (\n" + query.replace("{", "{{").replace("}", "}}") + "\n)"
    try:
        return source.spark.sql(query, **referenced_dfs)
    except AnalysisException as exc:
        if exc.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise UnknownNameError(
            f"unknown relation {exc.getMessageParameters()['relationName']}"
        ) from exc

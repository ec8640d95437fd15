"""Reference SQL definitions of the queries.

Each definition is stored as ``<function name>.sql`` next to the query's module. It expresses the same logic
as simply as possible, without regard for scale, and the tests run it on DuckDB to validate the Spark plan.
Shared definitions, such as ``attends`` and ``belongs``, are in ``definitions.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def definition_path(query: Callable) -> Path:
    """Return the path to the SQL definition of ``query``; the file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def get_sql_definition(query: Callable) -> str:
    """Return a single DuckDB statement equivalent to ``query`` that references the source relations by name."""
    shared_sql = Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{definition_path(query).read_text(encoding='utf-8')})"

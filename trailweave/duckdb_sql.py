"""Load the ``.sql`` files next to the jobs: DuckDB reference queries that cross-check job results.

The queries favour readability over speed. In a file, ``$name`` includes the file of that name in
parentheses. A CTE with the same name as an input table shadows that table in the included query.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

"""Independent DuckDB reference SQL that defines each query's expected result over the snapshot tables.

There is one directory per query module, plus ``shared`` for common subqueries. A ``${other}`` placeholder expands
to ``other.sql`` as a subquery. The session time zone must be UTC.
"""

from functools import cache
from pathlib import Path
from string import Template


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its references."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each placeholder in ``sql`` with the referenced statement as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

"""Reference implementations of the queries in plain DuckDB SQL. Tests compare each query with its reference.

`sql/<query>.sql` reads the input tables through views of the same names. A `$name` placeholder expands to the
contents of `sql/shared/<name>.sql`, falling back to `sql/<name>.sql`.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_duckdb_sql(name: str) -> str:
    """Load a query as a single, self-contained SELECT, expanding placeholders recursively."""
    shared = _SQL_DIR / "shared" / f"{name}.sql"
    template = Template(
        (shared if shared.is_file() else _SQL_DIR / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    return template.substitute(
        {
            identifier: load_duckdb_sql(identifier)
            for identifier in template.get_identifiers()
        }
    )

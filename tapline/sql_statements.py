"""Plain SQL statements (DuckDB dialect) that state what some queries return.

Each statement reads the tables as views named after them and is kept beside
the query it describes (``operators/sql``, ``sources/sql``); the tests compare
the Spark result with it on small tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators/sql", "sources/sql", "plans/sql")


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql``."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))

"""Plain-SQL statements of what the jobs return, for checking them with another engine.

Each statement is a ``.sql`` file beside the module whose job it describes.  Statements
over the published tables are written against ``pub_buyer``, ``pub_vendor``,
``pub_product``, ``pub_invoice`` and ``pub_inv_line``; ``statement()`` prefixes them with
the load rules of ``operators/published_tables.sql`` stated over the raw tables
``buyer``, ``vendor``, ``product``, ``invoice`` and ``inv_line``.  The SQL uses the
DuckDB dialect and is written in the plain relational form (outer joins with null tests,
separate passes) so that it checks the DataFrame plans independently.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PREFIX_FILE = _ROOT / "operators" / "published_tables.sql"


def _find(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0]


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if p != _PREFIX_FILE)


def with_load_rules(body: str) -> str:
    """A statement over the published tables, prefixed with the load rules."""
    prefix = _PREFIX_FILE.read_text()
    return f"WITH\n{prefix}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result"


def statement(name: str) -> str:
    """The full SQL statement for the job ``name``, load rules included."""
    return with_load_rules(_find(name).read_text())

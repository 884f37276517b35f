"""Unoptimized DuckDB reference SQL that defines the expected result of each query.

A query's SQL file is named after the query function and lives in its package's `sql` directory. It references
the data directory's tables by name, and `$name` placeholders expand to the contents of other such files. The
tests compare each query against its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def plain_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None for estimates and models, which have no fixed result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_template(path) if path.exists() else None


def _render_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8").strip())
    fragments = {
        name: _render_template(next(_SQL_DIR.glob(f"*/sql/{name}.sql")))
        for name in template.get_identifiers()
    }
    return template.substitute(fragments)

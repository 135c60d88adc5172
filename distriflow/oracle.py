"""Reference SQL for DuckDB stating what some queries return.

Each file in ``plans/sql`` is named after the query it checks and reads the raw tables as views of the
same names. A file may use another statement by writing ``{{name}}`` where a subquery goes; the marker
is replaced by that query's SQL or by a shared block from ``plans/sql/parts``. The SQL is a second, independent statement of the rules, used by
the tests.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_MARKER = re.compile(r"\{\{(\w+)\}\}")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, with ``{{name}}`` markers expanded."""
    queries = {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
    raw = {**{path.stem: path.read_text() for path in sorted((SQL_DIR / "parts").glob("*.sql"))}, **queries}

    def expand(name: str, seen: tuple[str, ...] = ()) -> str:
        if name in seen:
            raise ValueError(f"reference SQL of {name} refers to itself")
        return _MARKER.sub(lambda m: expand(m.group(1), (*seen, name)), raw[name])

    return {name: expand(name) for name in queries}

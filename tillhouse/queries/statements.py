"""Reference DuckDB SQL that the tests use to verify query results.

``sql/<query>.sql`` defines a query over views named after the dataset's tables. A ``{name}``
placeholder refers to another statement in ``sql`` or ``sql/parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder with the referenced statement as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(lambda match: f"(\n{statement(match[1])}\n)", sql)


def statement(name: str) -> str:
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = _SQL_DIR / "parts" / path.name
    return expand_placeholders(path.read_text(encoding="utf-8").strip())

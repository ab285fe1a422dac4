"""Reference SQL statements for validating query results in DuckDB.

Each statement is stored in the ``sql`` folder of its query's package and reads the tables of a data
folder as views. A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _statement_files()


def statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand(_statement_files()[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)

"""Reference implementations of each query in plain DuckDB SQL, not optimized for scale.

Statements are stored in the `sql` directory next to each query's code and read the input tables as
views. A `{{name}}` placeholder inlines another statement as a subquery. The tests compare every
query with its reference statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its subquery placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )

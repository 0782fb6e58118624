"""Independent DuckDB SQL reference queries for cross-checking job output.

Each query lives in the `sql` directory of its job's package and reads the input tables by name.
They favour readability over speed. `{{name}}` includes another file, such as a shared selection.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("functions", "operators", "services", "plans", "reports", "streaming")


def load_expected_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its includes."""
    for package in _PACKAGES:
        sql_file = files(f"ledgermend.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: load_expected_sql(match[1]), sql
            )
    raise KeyError(f"there is no {name}.sql")

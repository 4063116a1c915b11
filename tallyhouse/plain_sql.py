"""Reference implementations of the jobs in plain DuckDB SQL over the raw feeds.

The statements are stored in the `sql` folder next to each job. They ignore scale and incremental state, which keeps
them short enough to read as a specification and independent enough to test the jobs against. A statement can select
from another by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def _resolve_dependencies(name: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name]):
        if has_plain_sql(table_name):
            dependencies |= _resolve_dependencies(table_name)
    return dependencies | {name: _load_statements()[name]}


def build_plain_sql(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

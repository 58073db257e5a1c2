"""Reference queries in DuckDB SQL, used to independently validate the Spark plans.

Each statement reads the input tables through views of the same name. The ``-- uses: a, b``
directive exposes ``a.sql`` and ``b.sql`` as CTEs. The ``-- include: c`` directive inlines the text
of ``c.sql``, so several statements can apply the same step to different inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\w+)$", re.MULTILINE)


def build_sql(name: str) -> str:
    """Build a self-contained query from ``<name>.sql``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name not in ctes:
        sql = _read_sql_file(name)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _collect_dependencies(dependency, ctes)
        ctes[name] = sql


def _read_sql_file(name: str) -> str:
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL is stated for {name}")
    return _INCLUDE_PATTERN.sub(
        lambda match: _read_sql_file(match.group(1)), path.read_text(encoding="utf-8")
    )

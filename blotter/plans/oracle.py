"""Reference SQL for the jobs, for checking them against an independent engine.

The ``sql/`` folder holds one DuckDB query per job over views named after the
landed tables.  A query may use another file as a subquery by writing
``@name@``, or ``@name(expr)@`` to pass an expression that replaces
``@arg@`` inside it.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"@(\w+)(?:\(([^@()]*)\))?@")


def _raw(name: str) -> str:
    text = (files("blotter.plans") / "sql" / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _expand(text: str) -> str:
    def include(m: re.Match) -> str:
        body = _raw(m.group(1))
        if m.group(2) is not None:
            body = body.replace("@arg@", m.group(2))
        return "(" + _expand(body) + ")"

    return _INCLUDE.sub(include, text)


def reference_sql(name: str, tables: dict[str, str] | None = None) -> str:
    """The complete DuckDB query for job ``name``, with the views in ``tables``
    read in place of the ones that they replace."""
    sql = _expand(_raw(name)).strip()
    for old, new in (tables or {}).items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return sql


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in (files("blotter.plans") / "sql").iterdir()
                  if p.name.endswith(".sql"))

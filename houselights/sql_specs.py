"""Reference implementations in plain SQL, which the tests run in DuckDB and compare with the Spark jobs.

Each package keeps its statements in ``sql/<name>.sql``. They favor obvious correctness over scalability, and may
select from the raw tables and from one another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in statements()
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(statements()[dep]), dep)
        )
    )


def build_standalone_sql(sql: str) -> str:
    """Prepend the query's dependencies as CTEs, so that it needs only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_spec_sql(name: str) -> str:
    """Return the named statement as a standalone query over the raw tables."""
    return build_standalone_sql(statements()[name])

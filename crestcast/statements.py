"""Reference DuckDB SQL that defines each job's output independently of the Spark implementation.

The statements are stored in ``sql`` folders next to the jobs, one file per result. A first line
such as ``-- uses: observations, fill_daily_series`` declares dependencies on other statements.
``{{name}}`` inlines a statement, which then reads the tables defined in the enclosing scope.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.*)")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, covering both jobs and their shared steps."""
    return sorted(_load_sql_templates())


def render_statement(name: str) -> str:
    """Render a statement and its dependencies as one self-contained query over the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        step = pending.pop()
        header = _USES_PATTERN.match(_load_sql_templates()[step])
        dependencies[step] = header[1].split(", ") if header else []
        pending += dependencies[step]
    ctes = [
        f"{step} AS (\n{_load_sql_templates()[step]})"
        for step in TopologicalSorter(dependencies).static_order()
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INCLUDE_PATTERN.sub(lambda match: render_statement(match[1]), query)


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("crestcast.plans", "crestcast.streaming")
        for path in (files(package) / "sql").iterdir()
    }

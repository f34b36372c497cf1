"""Reference implementations of the jobs in plain DuckDB SQL.

Each `.sql` file sits next to the job of the same name, and the tests compare their results. The SQL
favors obvious correctness over scalability. Files reference each other through two comment directives:

* `-- uses: a, b` declares dependencies whose results are read as tables;
* `-- include: a` inlines that file's SQL, so several plans can apply a shared step to their own rows.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE = re.compile(r"-- include: (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def render_query(name: str) -> str:
    """Return a file's query with its includes expanded.

    The query reads the input tables and those listed by `resolve_dependencies`.
    """
    return _INCLUDE.sub(lambda match: render_query(match[1]), _load_sql_files()[name])


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str | None:
    """Build a job's reference query with its dependencies as CTEs, or return None if the job has no SQL."""
    if name not in _load_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{render_query(cte)})"
        for cte in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

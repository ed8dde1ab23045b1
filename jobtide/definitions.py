"""Reference implementations of the jobs, written as DuckDB SQL queries over the input tables.

They favor clarity over speed, and the tests compare the Spark results against them. Each query lives in the
``sql`` directory of its job's package and may reference the shared views in ``jobtide/sql`` by name.
"""

import re
from importlib import resources

_JOB_PACKAGES = ("jobtide.plans", "jobtide.streaming")


def _files(package: str) -> dict[str, str]:
    sql_dir = resources.files(package) / "sql"
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8"))
            for file in sql_files
        )
    )


def prepend_views(statement: str) -> str:
    """Prepend the shared views a statement depends on, directly or transitively, as CTEs."""
    views, ctes = _files("jobtide"), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql, re.IGNORECASE):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Load all reference queries with their shared views prepended, keyed by result name."""
    return {
        name: prepend_views(sql)
        for package in _JOB_PACKAGES
        for name, sql in _files(package).items()
    }

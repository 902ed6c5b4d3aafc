"""Reference DuckDB SQL statements for validating query results.

Input tables must be registered as views. A file in ``sql/`` can depend on other files' results by
declaring them on its first line, e.g. ``-- uses: a, b_over_c``. Here ``b_over_c`` means statement ``b``
run against the result of ``c`` instead of the raw reports.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses: "


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the named statement and its transitive dependencies in topological order."""
    model, _, source = name.partition("_over_")
    if source:
        return _load_with_dependencies(source) | {
            name: build_statement(model).replace("ais_reports", source)
        }
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    statements: dict[str, str] = {}
    for dependency in (
        header.removeprefix(_DEPENDENCY_PREFIX).split(", ")
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    ):
        statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

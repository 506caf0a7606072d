"""Loader for the DuckDB SQL definitions stored alongside the jobs.

A definition can reference another by its file stem, as if it were a view.
"""

import re
from functools import cache
from pathlib import Path


def statement_names() -> list[str]:
    return sorted(_load_definitions())


def build_statement(name: str) -> str:
    """Return the named definition as a self-contained query over the input tables."""
    return prepend_definitions(_load_definitions()[name])


def prepend_definitions(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in _load_definitions() and name not in ctes:
                collect_dependencies(_load_definitions()[name])
                ctes[name] = f"{name} AS (\n{_load_definitions()[name]})"

    collect_dependencies(sql)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each ``sql/NAME.sql`` next to a query's code defines its expected result and is not optimised for scale. Tests
compare the two. A ``-- uses: A, B`` line declares dependencies on other definitions.
``-- uses: A as B`` substitutes ``A`` for ``B``, including in dependencies listed after it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def read_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the source tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _find_sql_files()[file_stem].read_text(encoding="utf-8")
        dependencies = ", ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", dependencies):
            add_cte(dependency, alias or dependency)
        ctes[cte_name] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

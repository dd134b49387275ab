"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package has a `sql` directory that defines its expected query results independently of the Spark code.
A definition can reference any other by file name. Tests compare the SQL and Spark results.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the SQL definition files in this library and in packages under `extra_roots`, keyed by name."""
    roots = [Path(__file__).parent, *extra_roots]
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    files = find_definition_files(extra_roots)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _RELATION.findall(sql):
            if dependency in files and dependency not in sql_by_name:
                add_cte(dependency)
        sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

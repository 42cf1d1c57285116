"""DuckDB SQL reference implementations of selected jobs, used to validate the Spark output.

Each file contains one query, which can reference the input tables and other query files by name.
"""

import re
from importlib.resources import files


def has_query(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if has_query(table) and table not in ctes:
            definition = (files(__name__) / f"{table}.sql").read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", definition):
                add_cte(dependency)
            ctes[table] = f"{table} AS MATERIALIZED (\n{definition})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the `sql` folder next to each query's code and read the input tables by name.
They favour clear correctness over performance, and the tests validate the Spark jobs against them.
A statement can select from another by name, or inline it with a `{name}` placeholder.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_statements() -> list[str]:
    """Return the names of all statements, including helpers used only by other statements."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = re.sub(
            r"\{([a-z_]+)\}",
            lambda match: _load_sql_files()[match[1]],
            _load_sql_files()[cte_name],
        )
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _load_sql_files() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

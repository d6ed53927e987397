"""DuckDB reference queries that define the exact results independently of the Spark code.

Each ``NAME.sql`` file contains one SELECT over the raw tables. A ``-- uses: a, b`` line declares
dependencies on other files, whose results become available as CTEs of the same name.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "plans" / "sql"


def build_sql_query(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build a self-contained query for ``name``, with its transitive dependencies as CTEs."""
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"

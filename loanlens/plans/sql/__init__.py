"""Reference DuckDB SQL for the queries, run against views named after the tables.

The statements favour readability over speed. The files in `common/` define shared CTEs, each of
which is included in any statement that references its name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(_read_sql_files(files(__name__)))


def build_statement(query_name: str) -> str:
    """Build a query's SQL statement, including the shared CTEs it depends on."""
    shared_ctes = _read_sql_files(files(__name__) / "common")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub("--.*", "", sql)):
            if token in shared_ctes and token not in required_ctes:
                collect_dependencies(shared_ctes[token])
                required_ctes[token] = shared_ctes[token]

    query_sql = (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
    collect_dependencies(query_sql)
    if not required_ctes:
        return query_sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query_sql})"


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }

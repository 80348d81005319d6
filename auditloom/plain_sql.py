"""Load the DuckDB SQL reference implementations of the jobs.

Each package stores these queries in its ``sql`` folder. They use the jobs' default arguments, favor
clarity over scalability, and share no code with the jobs, so tests can compare the results. A query
can reference any common table expression (CTE) defined in a ``sql/terms`` folder as a table.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_query(package: str, name: str) -> str:
    """Load a query with the CTEs it depends on. Each input table must exist as a same-name view."""
    cte_paths = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/terms/*.sql")}
    ctes: dict[str, str] = {}

    def resolve_ctes(statement: str) -> None:
        for token in re.findall(r"\w+", statement):
            if token in cte_paths and token not in ctes:
                definition = cte_paths[token].read_text()
                resolve_ctes(definition)
                ctes[token] = definition

    query = (_PACKAGE_DIR / package / "sql" / f"{name}.sql").read_text()
    resolve_ctes(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"

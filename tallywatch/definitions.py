"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a report's expected
output and favour clarity over scalability; the tests validate the Spark code against them. A file
may select from the raw tables and from any other file by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over views of the raw tables, with its dependencies as CTEs."""
    statements, ctes = _load_sql_statements(), {}

    def collect_ctes(query_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[query_name]):
            if table in statements and table not in ctes:
                collect_ctes(table)
        ctes[query_name] = statements[query_name]

    collect_ctes(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

"""Reference SQL statements in DuckDB's dialect, used to verify job results on small datasets.

Each file in `sql/` is a single SELECT that may reference input tables and other files. The statements favour clarity
over performance, and compare all pairs wherever that is simplest.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_QUERIES = {
    path.name.removesuffix(".sql"): path.read_text("utf-8")
    for path in (files(__package__) / "sql").iterdir()
}

# Per-statement overrides that replace an input table with another statement.
_TABLE_OVERRIDES = {
    "build_warehouse_from_files": {
        "left_products": "delivered_left_products",
        "right_products": "delivered_right_products",
    },
}


def list_statement_names() -> list[str]:
    """Return all statement names. Most are named after a job; the rest are shared subqueries."""
    return sorted(_SQL_QUERIES)


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with the statement's dependencies as CTEs."""
    queries = _SQL_QUERIES | {
        table: _SQL_QUERIES[override]
        for table, override in _TABLE_OVERRIDES.get(name, {}).items()
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[current])) & set(queries)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

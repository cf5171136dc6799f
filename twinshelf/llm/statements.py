"""DuckDB reference SQL for the queries, to the extent SQL can express them, run against a `documents` view."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the SQL from `sql/<name>.sql`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")

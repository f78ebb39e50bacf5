"""DuckDB reference implementations of the queries with the same names, used in tests."""

from importlib.resources import files


def get_sql_statement(query_name: str) -> str:
    """Return the SQL for the named query. The statement references the corpus tables by name."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")

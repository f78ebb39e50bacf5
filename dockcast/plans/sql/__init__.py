"""DuckDB reference queries for the plans, each in a file named after its plan.

The queries favor simplicity over scalability, and the tests check each plan against its query.
They read the six input tables by name and return timezone-naive UTC timestamps.
"""

from importlib.resources import files

_SHARED_CTES = "_shared_steps"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def prepend_shared_ctes(query: str) -> str:
    """Prepend the CTEs in ``_shared_steps.sql`` to make ``query`` self-contained."""
    return f"{_text(_SHARED_CTES)}SELECT * FROM (\n{query})"


def load_plan_sql(plan_name: str) -> str:
    """Return the complete reference query for the given plan."""
    return prepend_shared_ctes(_text(plan_name))


def list_sql_plans() -> list[str]:
    """Return the sorted names of all plans that have a reference query."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in filenames} - {_SHARED_CTES})

"""Reference DuckDB queries over the input tables, used by the tests to verify each job's result.

``<job>.sql`` is written for readability, runs on a single machine and shares no code with the job.
The placeholder ``${name}`` expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named query, recursively expanding its placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)

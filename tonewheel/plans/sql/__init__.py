"""DuckDB SQL equivalents of the queries, written against views named after the standard tables.

A ``{{name}}`` placeholder expands to the statement in ``name.sql``, as a subquery.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", template
    )

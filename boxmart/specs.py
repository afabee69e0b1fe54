"""Reference DuckDB SQL that the tests use to verify each query's output.

Each spec is stored next to its query, in ``<package>/sql/<name>.sql``. A ``{{other}}`` placeholder inlines another
spec as a subquery. The landing and staging tables must be registered as views under their table names.
"""

import re
from importlib.resources import files


def load_spec(name: str) -> str:
    """Return the SQL of the named spec with all placeholders expanded."""
    for package in files("boxmart").iterdir():
        sql_file = package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec(match[1])})", template
            )
    raise LookupError(f"no SQL states {name}")

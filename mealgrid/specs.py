"""Load the DuckDB reference queries that specify each job's output for its default arguments.

The ``.sql`` files favor readability over performance, and the tests validate the jobs against them.
A ``{{name}}`` placeholder expands to the query in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every ``.sql`` file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load a query and recursively expand its placeholders. It reads from views named after the input tables."""
    template = spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)

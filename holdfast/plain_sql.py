"""Reference queries in plain DuckDB SQL, used to document and verify the results of the Spark jobs.

Each `.sql` file is stored next to the job it describes and reads the input tables by name. Within a
file, `{{other}}` expands to the contents of `other.sql` in parentheses, and `{{other x}}` also
substitutes x for the included file's `{{input}}` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\w+))?\}\}")


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str, input_table: str | None = None) -> str:
    """Load the named query, substituting `input_table` and recursively expanding includes."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    if input_table is not None:
        sql = sql.replace("{{input}}", input_table).replace(
            " input}}", f" {input_table}}}}}"
        )
    return INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(*match.groups())})", sql)

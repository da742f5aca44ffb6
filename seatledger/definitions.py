"""Reference SQL definitions for each query, in the DuckDB dialect.

The definitions live in the `sql` directory next to each query. They specify the expected results
and are not tuned for scale; tests compare the Spark output against them. `${name}` expands to the
contents of `name.sql`.
"""

import re
from functools import cache
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_sql_definitions(*more_folders: Path) -> set[str]:
    """Return the names of the SQL definitions in this package and in `more_folders`."""
    return set(_files(*more_folders))


def load_sql_definition(name: str, *more_folders: Path) -> str:
    """Load the SQL definition `name`, recursively expanding its includes."""
    sql = _files(*more_folders)[name].read_text(encoding="utf-8").strip()
    return INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1], *more_folders)}\n)", sql
    )


@cache
def _files(*more_folders: Path) -> dict[str, Path]:
    folders = (Path(__file__).parent, *more_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}

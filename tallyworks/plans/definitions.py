"""Reference SQL implementations of the queries, for single-node execution.

The statements live in each domain's `sql` folder. They run on DuckDB with the raw tables as views
and favour readability over scalability. The tests validate the Spark results against them.
"""

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))

_USES_PREFIX = "-- uses:"


def load_sql_definition(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Return the query in `NAME.sql`, with its `-- uses:` dependencies prepended as CTEs."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql_file(cte_name, folders)
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        statements.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str, folders: Sequence[Path]) -> str:
    for folder in folders:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition of {name}")

"""Load the reference SQL (DuckDB dialect) that defines each query's expected result.

The statements live in the ``sql`` folder next to each ``queries`` module. They favour clarity
over performance, which makes them an independent check. A first line such as
``-- uses: bulk_records`` declares dependencies on other statements, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs. It expects views named after the input tables."""
    statements = _resolve_dependencies(name)
    if len(statements) == 1:
        return statements[name]
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items())
        + f"\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: sql}

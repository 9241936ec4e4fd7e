"""DuckDB reference SQL used to independently verify the results of the named queries.

Each statement reads the input tables as views. A first line of the form ``-- uses: a, b`` declares dependencies on
other statements, here or in ``shared``, which it also reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (_ROOT, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }


def build_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Build the SQL for ``name``, with its transitive dependencies as common table expressions."""
    paths = find_sql_files(*extra_dirs)
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8").strip()
        header = sql.splitlines()[0]
        if header.startswith(_DEPENDENCY_PREFIX):
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each file in `sql/` is a single SELECT over the input tables. A `-- uses: a, b` header on the first
line declares dependencies on other files, which become available as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return each SQL statement by name, with its dependencies included as CTEs."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for file in folder.glob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        header = re.match(r"-- uses: (.*)", sql_by_name[name])
        direct_deps = header[1].split(", ") if header else []
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}

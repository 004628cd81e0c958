"""Assemble DuckDB reference queries from the ``.sql`` files that define each result.

The jobs never run these queries; tests compare job output against them. A file may start with
``-- uses: a, b`` to declare dependencies on other files, which are included as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent.parent


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for ``<name>.sql``, over views named after the input tables."""
    sql_files = {
        file.stem: file
        for root in (_PACKAGE_ROOT, *extra_dirs)
        for file in root.rglob("*.sql")
    }
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{body})" for table, body in cte_bodies.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""Load the ``.sql`` files that define expected job results in DuckDB SQL over the landing tables.

These reference queries favour clarity over speed; the tests compare job output against them. A file's
``-- uses:`` line lists the other files it reads as tables, each with an optional ``as`` alias.
"""

from __future__ import annotations

import re
from pathlib import Path

FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_definition(name: str) -> str:
    """Return the named query with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        query = FILES[file_stem].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in dependencies.split(", "):
                dependency_name, _, alias = dependency.partition(" as ")
                add_cte(dependency_name, alias or dependency_name)
        ctes[cte_name] = query

    add_cte(name, name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

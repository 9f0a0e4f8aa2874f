"""Expected job output, defined as DuckDB SQL over the input tables.

``sql/<job>.sql`` contains the query for one job. It may reference the CTEs in
``sql/shared``, such as the typed and hashed feeds.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_expected_sql() -> dict[str, str]:
    """Return a self-contained query for each job that has a SQL file, keyed by job name."""
    sql_dir = files(__package__) / "sql"
    ctes = _read_sql_files(sql_dir / "shared")

    def resolve_dependencies(query: str) -> list[str]:
        referenced = [
            name for name in ctes if re.search(rf"(FROM|JOIN) {name}\b", query)
        ]
        return list(
            dict.fromkeys(
                dep
                for name in referenced
                for dep in (*resolve_dependencies(ctes[name]), name)
            )
        )

    def prepend_ctes(query: str) -> str:
        definitions = ",\n".join(
            f"{name} AS (\n{ctes[name]})" for name in resolve_dependencies(query)
        )
        return (
            f"WITH {definitions}\nSELECT * FROM (\n{query})" if definitions else query
        )

    return {
        name: prepend_ctes(query) for name, query in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in sql_dir.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }

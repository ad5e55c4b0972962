"""Unoptimised reference SQL (DuckDB dialect) that defines each job's expected output.

Each ``.sql`` file is a single SELECT over the input tables and other SQL files, which it references
like tables. A comment line ``-- a := b`` resolves every reference to ``a`` to file ``b``, so one
feature query can be reused with different histories and key sets.
"""

from __future__ import annotations

import re
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION = re.compile(r"^-- (\w+) := (\w+)$", re.MULTILINE)


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Map names to paths for the SQL files in this package and in ``extra_folders``."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def build_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query from the named file, with its dependencies as CTEs."""
    files = find_sql_files(*extra_folders)
    substitutions = dict(_SUBSTITUTION.findall(files[name].read_text()))
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[substitutions.get(cte_name, cte_name)].read_text()
        for dependency in _RELATION.findall(body):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{body})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

"""Reference implementations of the jobs in plain DuckDB SQL.

The files in ``sql/`` implement the rules as directly as possible and are not optimized for speed. They
document the expected results, and the tests compare every job against them. A file can query the input
tables and reference the results of other files by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# ``{{rule: input}}`` expands to the file ``rule`` as a subquery, with its ``given`` table replaced by ``input``.
_MACRO_REFERENCE = re.compile(r"\{\{(\w+): (\w+)\}\}")


def load_sql_definitions(*folders: Path) -> dict[str, str]:
    """Build a self-contained query for each SQL file in ``folders``, defaulting to the built-in job definitions."""
    raw_sql = {
        path.stem: path.read_text().strip()
        for folder in folders or [SQL_FOLDER]
        for path in folder.glob("*.sql")
    }

    def expand_macros(sql: str) -> str:
        return _MACRO_REFERENCE.sub(
            lambda match: "(\n"
            + expand_macros(re.sub(r"\bgiven\b", match[2], raw_sql[match[1]]))
            + "\n)",
            sql,
        )

    expanded_sql = {name: expand_macros(sql) for name, sql in raw_sql.items()}
    direct_deps = {
        name: sorted(set(_TABLE_REFERENCE.findall(sql)) & expanded_sql.keys())
        for name, sql in expanded_sql.items()
    }
    topological_order = list(TopologicalSorter(direct_deps).static_order())
    transitive_deps: dict[str, set[str]] = {}
    for name in topological_order:
        transitive_deps[name] = set(direct_deps[name]).union(
            *(transitive_deps[dep] for dep in direct_deps[name])
        )

    def build_query(name: str) -> str:
        ctes = [
            f"{cte} AS MATERIALIZED (\n{expanded_sql[cte]}\n)"
            for cte in topological_order
            if cte in transitive_deps[name] | {name}
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(expanded_sql)}

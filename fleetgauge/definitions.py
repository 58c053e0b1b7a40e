"""Reference implementations of the reports in DuckDB SQL, used by the tests to validate Spark's results.

Each query is a file in the ``sql`` directory next to its report, written for clarity rather than scale. A query
selects from source tables and from other queries, which it references by file name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map query names to files in the ``sql`` directories under this package and ``extra_roots``."""
    return {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in sorted(root.glob("**/sql/*.sql"))
    }


def load_definition(name: str, *extra_roots: Path) -> str:
    """Return the named query with its dependencies prepended as CTEs, so it needs only the source tables."""
    files = find_definition_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"

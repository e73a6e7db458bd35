"""Reference implementations of the plans in plain DuckDB SQL, not designed to scale.

The tests compare each plan with its reference query. A SQL file can declare dependencies on other files in a
``-- uses:`` line, and references the input tables by name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_statement(name: str, *extra_dirs: Path) -> bool:
    return any(
        (sql_dir / f"{name}.sql").exists() for sql_dir in (*extra_dirs, _SQL_DIR)
    )


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` with its transitive dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [sql_dir / f"{cte_name}.sql" for sql_dir in (*extra_dirs, _SQL_DIR)]
        sql = next(filter(Path.exists, paths), paths[-1]).read_text(encoding="utf-8")
        for line in re.findall("^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

"""Single-node reference implementations of the queries in DuckDB SQL.

Each statement lives in the `sql` directory next to the code it mirrors. Dependencies are declared
in a comment such as `-- uses: dim_date, fact_sales as wh_sales`, where `as` substitutes a result
for one of the dataset's tables.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_sql(name: str) -> str:
    """Build the named query with its dependencies as CTEs, to run on views of dataset tables."""
    sql_files = list_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dep in (
            dep
            for line in _USES_DIRECTIVE_PATTERN.findall(sql)
            for dep in line.split(", ")
        ):
            dep_name, _, alias = dep.partition(" as ")
            add_cte(dep_name)
            if alias:
                ctes[alias] = f"SELECT * FROM {dep_name}"
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql.strip()}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

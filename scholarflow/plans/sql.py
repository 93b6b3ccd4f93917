"""SQL statements kept beside the jobs, stating in plain relational terms what each returns.

Each `<name>.sql` file in this package computes what the job `name` returns,
in DuckDB SQL over the source tables registered as views under their table
names. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )

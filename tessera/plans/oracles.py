"""Reference SQL for the queries whose result SQL can state.

Each ``<query>.sql`` file sits beside the code of its query and is written
for DuckDB over views named like the tables. Queries with random or
approximate results, or without a fixed output, have no file.
"""
from importlib import resources

# Packages holding query code and its reference SQL.
PACKAGES = (
    "tessera.plans.airports",
    "tessera.plans.books",
    "tessera.plans.broadcast",
    "tessera.plans.candy",
    "tessera.plans.numbers",
    "tessera.plans.weblogs",
    "tessera.streaming",
)


def sql_files() -> dict[str, tuple[str, str]]:
    """``{query: (package, sql)}`` for every reference SQL file."""
    found = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = (package, entry.read_text())
    return found


def all_reference_sql() -> dict[str, str]:
    return {name: sql for name, (_, sql) in sql_files().items()}

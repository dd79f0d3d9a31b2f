"""Reference implementations of the jobs in plain SQL, for DuckDB.

Every job with an exact result has a file ``sql/<job>.sql`` in its package. The files use ordinary
joins and windows and share no code with the Spark plans, so the tests compare the two.

Besides the source tables, a file may select from

* any other file, by its name;
* ``clean_<table>``, a source table with empty strings replaced by null;
* ``<file>_at_census``, that file's query run on the history rows as of the census date.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path

from rollbook.plans.extract.record import DEFAULT_CENSUS_DATE, HISTORY_TABLES
from rollbook.sources.schemas import SCHEMAS, get_string_columns

_AT_CENSUS = "_at_census"


def has_sql(name: str) -> bool:
    """Return whether the named job has a SQL implementation."""
    return name in _load_sql_files()


def sql_for(name: str, census_date: date | None = None) -> str:
    """Build a single query that computes the job from the source tables with the default rules."""
    views = _load_sql_files() | {
        f"clean_{table}": _build_cleaned_table_sql(table, census_date)
        for table in SCHEMAS
    }
    ctes: dict[str, str] = {}

    def add_cte(view: str) -> None:
        if view.endswith(_AT_CENSUS):
            ctes[view] = sql_for(view.removesuffix(_AT_CENSUS), DEFAULT_CENSUS_DATE)
        elif view in views and view not in ctes:
            for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", views[view]):
                add_cte(dependency)
            ctes[view] = views[view]

    add_cte(name)
    definitions = ",\n".join(
        f"{view} AS (\n{query.strip()}\n)" for view, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_cleaned_table_sql(table: str, census_date: date | None) -> str:
    string_columns = get_string_columns(SCHEMAS[table])
    columns = ", ".join(
        f"nullif({c}, '') AS {c}" if c in string_columns else c
        for c in SCHEMAS[table].names
    )
    if census_date is None or table not in HISTORY_TABLES:
        return f"SELECT {columns} FROM {table}"
    return f"SELECT {columns} FROM {table} WHERE coalesce(activity_date < '{census_date}', true)"

"""Helpers for building small tables and comparing results."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.sources.schemas import SCHEMAS
from rollbook.sql import sql_for

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}
INJECTED_FAILURE_MESSAGE = "stopped by the test"


def write_rows(path, table, rows):
    """Write dict rows to a Parquet file with the table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    parquet.write_table(arrow_table, path, row_group_size=25_000)


def write_tables(folder, **rows_by_table):
    """Write all source tables to a folder and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(
            Path(folder) / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def make_rows(columns, *rows):
    """Build dict rows from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_student_rows(*person_ids):
    """Build the cohort and name rows needed for these persons to count as students."""
    return {
        "study_cohort": [
            {"list_no": p, "person_id": p, "study_id": 1000 + p} for p in person_ids
        ],
        "person_names": [
            {"person_id": p, "last_name": f"Student{p}"} for p in person_ids
        ],
    }


def make_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(folder, query):
    """Run a DuckDB query over a source folder and return its Spark-style dtypes and rows."""
    with duckdb.connect() as conn:
        for file in Path(folder).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = conn.sql(query)
        duckdb_types = [str(t).lower() for t in result.types]
        dtypes = [
            (name, SPARK_TYPES.get(t, t))
            for name, t in zip(result.columns, duckdb_types)
        ]
        return dtypes, result.fetchall()


def assert_same_as_sql(result_df, job_name, folder):
    """Assert that a job's columns, types and rows match its reference SQL."""
    dtypes, rows = run_sql(folder, sql_for(job_name))
    assert result_df.dtypes == dtypes, f"{result_df.dtypes} instead of {dtypes}"
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        actual == expected
    ), f"{folder}: unexpected rows {extra}, missing rows {missing}"


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def inject_failure_before(owner, function, path_fragment):
    """Inject and expect a failure just before `function` is called with a matching path."""

    def fail_before_call(original, *args):
        if path_fragment in str(args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args)

    return _inject_failure(owner, function, fail_before_call)


def inject_failure_after(owner, function):
    """Inject and expect a failure just after `function` returns."""

    def fail_after_call(original, *args):
        original(*args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return _inject_failure(owner, function, fail_after_call)


@contextlib.contextmanager
def _inject_failure(owner, function, stop):
    original = getattr(owner, function)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, function, lambda *args: stop(original, *args))
        yield

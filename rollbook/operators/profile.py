"""Profile all columns of a table in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField


def profile_columns(
    df: DataFrame, get_metrics: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Return one row of metrics per column, even for an empty table.

    ``get_metrics`` returns a column's metrics as a mapping of names to SQL aggregates or constants.
    All metrics run in one global aggregation, to which each task contributes a single row.
    """
    structs = [
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in get_metrics(field).items())})"
        for field in df.schema
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS profile").selectExpr(
        "inline(profile)"
    )

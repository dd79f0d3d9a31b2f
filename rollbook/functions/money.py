"""Monetary aggregations, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from rollbook.functions.codes import fill_null
from rollbook.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(22,2)"


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum a group's amounts with an optional filter condition, returning 0 if there are none."""
    filtered_amount = (
        amount if condition is None else when(condition, as_column(amount))
    )
    return fill_null(F.sum(filtered_amount), 0).cast(TOTAL_TYPE)

"""Calendar date expressions that are independent of time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, lit, month, year

from rollbook.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_valid_after(expiry: ColumnOrName, cutoff: date) -> Column:
    """Check whether the expiry is strictly after the cutoff. A null expiry yields null."""
    return as_column(expiry) > timestamp_literal(cutoff)


def is_known_before(entered_at: ColumnOrName, cutoff: date) -> Column:
    """Check whether a row was entered strictly before the cutoff. A null date yields true."""
    entered_at = as_column(entered_at)
    return entered_at.isNull() | (entered_at < timestamp_literal(cutoff))


def date_parts(date_col: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Split a date into ``<prefix>_month``, ``<prefix>_day`` and ``<prefix>_year`` columns."""
    return {
        f"{prefix}_month": month(date_col),
        f"{prefix}_day": dayofmonth(date_col),
        f"{prefix}_year": year(date_col),
    }

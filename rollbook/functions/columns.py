"""Helpers for referencing, aliasing and hashing columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def row_fingerprint(column_names: Sequence[str]) -> tuple[Column, Column]:
    """Hash the given columns into a 128-bit fingerprint (two longs) for row comparison.

    Shuffling the fingerprint instead of a wide row greatly reduces shuffle size. ``xxhash64``
    skips nulls, so a null indicator is also hashed for each column.
    """
    hash_args = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, column_names)
    )
    return expr(f"xxhash64(1, {hash_args})"), expr(f"xxhash64(2, {hash_args})")

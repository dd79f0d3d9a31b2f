"""Projecting rows onto a fixed record layout."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from rollbook.functions.columns import quoted


class Field(NamedTuple):
    """One field of a layout, with the SQL expression that fills it."""

    name: str
    kind: DataType
    expression: str
    origin: Literal["copied", "constant", "blank"]


def source_field(name: str, kind: DataType, source: str | None = None) -> Field:
    """A field filled from the column ``source``, or else from the column of the same name."""
    return Field(name, kind, quoted(source or name), "copied")


def constant_field(name: str, value: int) -> Field:
    """A field that holds the same number in every record."""
    return Field(name, IntegerType(), f"{value:d}", "constant")


def blank_field(name: str) -> Field:
    """A text field for which there is no data."""
    return Field(name, StringType(), "NULL", "blank")


def apply_layout(rows: DataFrame, fields: Sequence[Field], *extra: str) -> DataFrame:
    """The layout's fields, in its order and of its types, followed by any extra columns."""
    typed = (
        f"CAST({f.expression} AS {f.kind.simpleString()}) AS {quoted(f.name)}"
        for f in fields
    )
    return rows.selectExpr(*typed, *map(quoted, extra))


def layout_schema(fields: Sequence[Field]) -> StructType:
    """The names and types of a layout."""
    return StructType([StructField(field.name, field.kind) for field in fields])

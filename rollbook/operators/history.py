"""Select the latest record per key from history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, desc_nulls_last, expr, when

from rollbook.functions.columns import quoted


@dataclass(frozen=True)
class RecencyOrder:
    """Sort order that determines which record is the latest.

    Attributes:
        by: The primary sort column. The greatest value is the latest.
        ties: Tiebreaker columns in priority order, sorted descending with nulls last. Listing
            every column read from the selected record makes the result deterministic.
        nulls_first: Whether a null in ``by`` ranks as the latest value rather than the earliest.
    """

    by: str
    ties: Sequence[str] = ()
    nulls_first: bool = True

    @property
    def columns(self) -> list[str]:
        """The primary sort column followed by the tiebreakers."""
        return [self.by, *self.ties]

    def sort_order(self) -> list[Column]:
        """Return sort expressions that put the latest record first."""
        sort_desc = desc_nulls_first if self.nulls_first else desc_nulls_last
        return [sort_desc(self.by), *map(desc_nulls_last, self.ties)]

    def row(self) -> Column:
        """Return the sort columns as a struct that is greatest for the latest record.

        Taking its ``max`` selects all fields from the same record. Unlike a window function, this
        also works on streams and supports merging partial aggregates.
        """
        fields = [quoted(name) for name in self.columns]
        if self.nulls_first:
            fields.insert(0, f"{fields[0]} IS NULL AS _undated")
        return expr(f"struct({', '.join(fields)})")


def get_latest_records(
    df: DataFrame, key: Sequence[str], recency: RecencyOrder
) -> DataFrame:
    """Return the key and sort columns of the latest record per key, preserving nulls."""
    latest_df = df.groupBy(*key).agg(F.max(recency.row()).alias("_row"))
    return latest_df.select(*key, *(f"_row.{quoted(name)}" for name in recency.columns))


def get_latest_by_type(
    df: DataFrame,
    key: str,
    type_column: str,
    types: Mapping[str, str],
    recency: RecencyOrder,
) -> DataFrame:
    """Pivot the latest record per key and type into ``<prefix>_<column>`` columns.

    ``types`` maps prefixes to types. Rows of any other type are ignored.
    """
    row_type, row = col(type_column), recency.row()
    aggs = [
        F.max(when(row_type == code, row)).alias(prefix)
        for prefix, code in types.items()
    ]
    latest_df = df.filter(row_type.isin(*types.values())).groupBy(key).agg(*aggs)
    fields = [
        f"{quoted(prefix)}.{quoted(name)} AS {quoted(f'{prefix}_{name}')}"
        for prefix in types
        for name in recency.columns
    ]
    return latest_df.selectExpr(quoted(key), *fields)

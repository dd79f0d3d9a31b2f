"""Pivot and unpivot operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, inline, lit, struct, when

from rollbook.functions.codes import CodeBitmask


def pivot_codes(
    df: DataFrame,
    key: str,
    code_column: str,
    value_column: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot the given codes into columns, with one row per key that has any of them.

    ``aliases`` maps codes to column names. This takes one shuffle where ``pivot`` takes two.
    """
    row_code = col(code_column)
    value = col(value_column)
    aggs = [
        F.max(when(row_code == code, value)).alias(name)
        for code, name in aliases.items()
    ]
    return df.filter(row_code.isin(*aliases)).groupBy(key).agg(*aggs)


def count_codes(
    df: DataFrame, key: str, column: str, codes: Sequence[str], name: str
) -> DataFrame:
    """Count the distinct values of ``column`` per key, considering only those in ``codes``."""
    bitmask = CodeBitmask(codes)
    return df.groupBy(key).agg(
        bitmask.count(bit_or(bitmask.of(column)), codes).alias(name)
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``select`` generator that emits one row per mapping of names to columns or values."""
    structs = (struct(*(lit(v).alias(name) for name, v in row.items())) for row in rows)
    return inline(array(*structs))


def diff_structs(df: DataFrame, key: str, old: str, new: str) -> DataFrame:
    """Return one row per field that differs between two structs of the same type.

    The comparison is null-safe. The output columns are the key, ``field``, and both values as
    strings in ``<old>_value`` and ``<new>_value``.
    """
    field_pairs = ", ".join(
        f"struct('{name}' AS field, string({old}.{name}) AS {old}_value,"
        f" string({new}.{name}) AS {new}_value)"
        for name in df.schema[old].dataType.names
    )
    unpivoted_df = df.selectExpr(key, f"inline(array({field_pairs}))")
    return unpivoted_df.filter(f"{old}_value IS DISTINCT FROM {new}_value")

"""Column expressions for recoding and classifying values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from rollbook.functions.columns import ColumnOrName, as_column


def classify(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the first matching rule's value, or the default. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_codes(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a code in the mapping, returning null for null or unmapped codes."""
    code = as_column(code)
    return classify((code == old, new) for old, new in mapping.items())


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the default value."""
    return coalesce(value, lit(default))


def presence_flag(value: ColumnOrName) -> Column:
    """Return 1 for non-null values and null (never 0) otherwise."""
    return when(isnotnull(value), 1)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer-valued string such as ``02`` or ``2.0``, returning null otherwise.

    A plain cast would also accept ``2.4`` and truncate it to 2.
    """
    integer_part = regexp_extract(text, r"\A *([+-]?[0-9]+)(?:\.0*)? *\z", 1)
    return nullif(integer_part, lit("")).try_cast("bigint")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in ascending order."""
    return array_compact(array(*(when(conditions[n], n) for n in sorted(conditions))))


@dataclass(frozen=True)
class CodeBitmask:
    """Encodes subsets of a short code list as integer bitmasks.

    Masks are unioned with ``bit_or``, a fixed-width aggregate, so flattening a multi-valued
    attribute takes a single hash aggregation regardless of duplicate codes.
    """

    codes: Sequence[str]

    def of(self, code: ColumnOrName) -> Column:
        """Return the bitmask for a single code, or null if the code is not listed."""
        return map_codes(
            code, {known_code: self._bits([known_code]) for known_code in self.codes}
        )

    def holds(self, mask: ColumnOrName, code: str) -> Column:
        """Check whether the mask contains the code. A null mask is treated as empty."""
        return self._among(mask, [code]) != 0

    def count(self, mask: ColumnOrName, codes: Sequence[str]) -> Column:
        """Count how many of the given codes are set. A null mask is treated as empty."""
        return bit_count(self._among(mask, codes))

    def _among(self, mask: ColumnOrName, codes: Sequence[str]) -> Column:
        return fill_null(mask, 0).bitwiseAND(self._bits(codes))

    def _bits(self, codes: Sequence[str]) -> int:
        return sum(1 << self.codes.index(code) for code in set(codes))

"""Aggregate multiple tables to one row per key with a single shuffle and no joins.

Each source row contributes candidate values for some facts. Candidates from all tables are unioned
and merged per key, with partial aggregation before the shuffle. Each task therefore shuffles at
most one row per key, however many rows that key has. Aggregated rows are themselves valid
candidates, so the same facts work for batch jobs, incremental loads and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from rollbook.functions.codes import any_of
from rollbook.operators.joins import union_all

# Reads a table by name, applying an optional filter condition.
Reader = Callable[[str, Column | None], DataFrame]


@dataclass(frozen=True, eq=False)
class Fact:
    """The definition of a per-key aggregate. Its value is null for keys with no candidates.

    Attributes:
        name: Output column name. Facts from different tables that share a name are merged.
        table: Source table name.
        value: Expression for a row's candidate value.
        where: Filter selecting the contributing rows. Defaults to all rows.
        merge: An aggregate that can be reapplied to its own results, such as max, sum or bit_or.
    """

    name: str
    table: str
    value: Column
    where: Column | None = None
    merge: Callable[[str], Column] = F.max

    def among(self, condition: Column, name: str) -> Fact:
        """Return a copy of this fact with a new name and an additional filter condition."""
        return replace(
            self,
            name=name,
            where=condition if self.where is None else self.where & condition,
        )


def any_row(name: str, table: str, where: Column | None = None) -> Fact:
    """Define a fact that is true if the key has a matching row, and null otherwise."""
    return Fact(name, table, lit(True), where)


def row_count(name: str, table: str, where: Column | None = None) -> Fact:
    """Define a fact that counts a key's matching rows, or is null if there are none."""
    return Fact(name, table, lit(1), where, F.sum)


def read_fact_candidates(
    read_table: Reader, key: str, facts: Sequence[Fact]
) -> DataFrame:
    """Return the key and one column per fact for each contributing row, scanning each table once."""
    facts_by_table: dict[str, dict[str, Fact]] = {}
    for fact in facts:
        facts_by_table.setdefault(fact.table, {})[fact.name] = fact
    return union_all(
        _read_table_candidates(read_table, key, [*table_facts.values()])
        for table_facts in facts_by_table.values()
    )


def merge_offers(offered: DataFrame, key: str, facts: Sequence[Fact]) -> DataFrame:
    """Aggregate candidate values to one row per key using each fact's merge function."""
    merge_fns = {fact.name: fact.merge for fact in facts}
    return offered.groupBy(key).agg(
        *(merge_fn(name).alias(name) for name, merge_fn in merge_fns.items())
    )


def aggregate_facts(read_table: Reader, key: str, facts: Sequence[Fact]) -> DataFrame:
    """Return one row per key that has at least one fact, with one column per fact."""
    return merge_offers(read_fact_candidates(read_table, key, facts), key, facts)


def _read_table_candidates(
    read_table: Reader, key: str, facts: Sequence[Fact]
) -> DataFrame:
    conditions = [fact.where for fact in facts if fact.where is not None]
    scan_filter = any_of(conditions) if len(conditions) == len(facts) else None

    def build_candidate_column(fact: Fact) -> Column:
        applies_to_all_rows = fact.where is None or len(facts) == 1
        return (
            fact.value if applies_to_all_rows else when(fact.where, fact.value)
        ).alias(fact.name)

    return read_table(facts[0].table, scan_filter).select(
        key, *map(build_candidate_column, facts)
    )

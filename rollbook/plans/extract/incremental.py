"""Incremental upserts that keep a stored extract up to date as new source rows arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from rollbook.functions.dates import is_known_before
from rollbook.operators.facts import (
    Fact,
    aggregate_facts,
    merge_offers,
    read_fact_candidates,
)
from rollbook.operators.joins import build_key_prefilter, union_all
from rollbook.operators.layout import apply_layout, layout_schema
from rollbook.plans import students
from rollbook.plans.extract import record, sections
from rollbook.plans.extract.layout import STUDENT_ID, record_layout
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON, get_tables_with_column
from rollbook.sources.stored_table import Compactor, StoredTable
from rollbook.sources.tables import Source, Tables, bindings
from rollbook.storage import create_temp_folder

LAST_DELIVERY = "last_delivery"
DELIVERED_TABLES = get_tables_with_column("activity_date")
DEFAULT_DELIVERY_STARTS = (date(2016, 7, 1), date(2016, 10, 1), date(2017, 1, 1))


class StoredExtract:
    """A persisted extract that is updated incrementally, one delivery at a time.

    ``<output>/records`` holds the 80 fields and ``last_delivery``. The sibling tables ``facts`` and
    ``names`` hold intermediate state for each delivery: one row per person, and the current names.
    Source rows are therefore read only once, and changing the rules requires a new ``output``.
    Stored state is filtered at scan time to the persons affected by a delivery.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark, self._output = spark, output
        self._section = sections.full_record_section(rules)
        self._layout = record_layout(rules)
        schema = layout_schema(self._layout).add(LAST_DELIVERY, IntegerType())
        self._records = StoredTable(spark, f"{output}/records", schema, [STUDENT_ID])

    def deliveries(self) -> list[int]:
        """Return the delivery numbers that have been applied."""
        return self._records.batches()

    def read(self) -> DataFrame:
        """Read the stored records."""
        return self._records.read()

    def changes(self, number: int) -> DataFrame:
        """Return the records inserted or updated by the given delivery."""
        return self._records.changes(number)

    def apply(self, number: int, delivery: Source) -> None:
        """Upsert the records of the students affected by a delivery. No-op if already applied.

        Tables with an ``activity_date`` contain only the delivery's new rows. The other three are
        full snapshots; changes to them are picked up the next time a student's record is upserted.
        Deliveries must be numbered consecutively from 0.
        """
        applied = self.deliveries()
        if number in applied:
            return
        if number != len(applied):
            raise ValueError(
                f"delivery {len(applied)} has to be applied before delivery {number}"
            )
        tables = Tables(self._spark, delivery)
        facts = [students.in_cohort(), *self._section.facts]
        facts += [Fact(LAST_DELIVERY, table, lit(number)) for table in DELIVERED_TABLES]
        candidates, affected_persons = self._offers_so_far(number, tables, facts)
        names = self._append("names", record.name_fields(tables), number).read()

        if applied:
            candidates, names = map(
                build_key_prefilter(affected_persons, PERSON), (candidates, names)
            )
        merged_facts = merge_offers(candidates, PERSON, facts)
        affected_facts = merged_facts.filter(f"sampled AND {LAST_DELIVERY} = {number}")
        fields_df = self._section.evaluate(affected_facts, tables, LAST_DELIVERY)
        records = record.with_names(fields_df, names)
        self._records.apply(apply_layout(records, self._layout, LAST_DELIVERY), number)

    def _offers_so_far(
        self, number: int, tables: Tables, facts: Sequence[Fact]
    ) -> tuple[DataFrame, DataFrame]:
        """Store a delivery's facts and return all fact candidates and the affected persons."""
        incremental_facts = [fact for fact in facts if fact.table in DELIVERED_TABLES]
        snapshot_facts = [fact for fact in facts if fact.table not in DELIVERED_TABLES]
        compactor = partial(merge_offers, key=PERSON, facts=incremental_facts)
        fact_log = self._append(
            "facts",
            aggregate_facts(tables.read, PERSON, incremental_facts),
            number,
            compactor,
        )
        return union_all(
            [fact_log.read(), read_fact_candidates(tables.read, PERSON, snapshot_facts)]
        ), fact_log.changes(number)

    def _append(
        self, name: str, df: DataFrame, number: int, condense: Compactor | None = None
    ) -> StoredTable:
        path = f"{self._output}/{name}"
        table = StoredTable(
            self._spark, path, df.schema, condense=condense, order=[PERSON]
        )
        table.apply(df, number)
        return table


def apply_delivery(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    *,
    output: str,
    number: int,
) -> DataFrame:
    """Merge one delivery of new rows into a stored extract and return the upserted records."""
    stored_extract = StoredExtract(spark, output, rules)
    stored_extract.apply(number, source)
    return stored_extract.changes(number)


def extract_incremental_upsert(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    delivery_starts: Sequence[date] = DEFAULT_DELIVERY_STARTS,
) -> DataFrame:
    """Load a stored extract incrementally, one period at a time, and return its records.

    Delivery 0 contains rows that are undated or older than the earliest of ``delivery_starts``.
    Each of those dates starts a new delivery. A rerun resumes from the first unapplied delivery.
    """
    tables = Tables(spark, source)
    stored_extract = StoredExtract(
        spark, output or create_temp_folder(spark, "incremental"), rules
    )
    for number, period_filter in enumerate(
        _delivery_period_filters(sorted(delivery_starts))
    ):
        delivery_tables = {
            name: tables.raw(name).filter(period_filter) for name in DELIVERED_TABLES
        }
        stored_extract.apply(number, bindings(source) | delivery_tables)
    return record.encode_extract(stored_extract.read(), LAST_DELIVERY)


def _delivery_period_filters(start_dates: Sequence[date]) -> list[Column]:
    """Build one ``activity_date`` filter per delivery. Every row matches exactly one."""
    cutoff_filters = [
        lit(False),
        *(is_known_before("activity_date", d) for d in start_dates),
        lit(True),
    ]
    return [
        before_end & ~before_start
        for before_start, before_end in zip(cutoff_filters, cutoff_filters[1:])
    ]

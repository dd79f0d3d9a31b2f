"""Build the student extract from the source tables.

All tables are aggregated to one row per sampled person in a single shuffle. Names are joined last
because that is the only join that can fan out to multiple records per person.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import is_known_before
from rollbook.operators.joins import salted_join
from rollbook.operators.layout import apply_layout
from rollbook.plans import students
from rollbook.plans.extract import sections
from rollbook.plans.extract.layout import NAME_FIELDS, STUDENT_ID, record_layout
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.delimited import encode_record
from rollbook.sources.schemas import PERSON, get_tables_with_column
from rollbook.sources.tables import Source, Tables, bindings, with_cohort

DEFAULT_CENSUS_DATE = date(2016, 7, 1)

# Names are excluded because the census date applies to student attributes, not identity.
HISTORY_TABLES = [
    name for name in get_tables_with_column("activity_date") if name != "person_names"
]


def build_extract(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    person_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build the extract as 80 named and typed columns.

    Returns one row per current name row of a sampled person; no other table affects the row count.
    If provided, ``person_ids`` overrides the cohort.
    """
    tables = Tables(spark, with_cohort(spark, source, person_ids))
    return apply_layout(
        record_fields(tables, sections.full_record_section(rules)), record_layout(rules)
    )


def student_extract(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    person_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build the extract as comma-separated records, each with its ``StudentID``."""
    return encode_extract(build_extract(spark, source, rules, person_ids))


def extract_as_of(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    census_date: date = DEFAULT_CENSUS_DATE,
) -> DataFrame:
    """Build a point-in-time extract as of a census date.

    History rows created or updated on or after that date are filtered out before the latest row
    is selected, so an older row is used instead.
    """
    tables = Tables(spark, source)
    before_census = is_known_before("activity_date", census_date)
    filtered_tables = {
        name: tables.raw(name).filter(before_census) for name in HISTORY_TABLES
    }
    return student_extract(spark, bindings(source) | filtered_tables, rules)


def record_fields(tables: Tables, section: sections.Section) -> DataFrame:
    """Return one row per record with the person id, name fields and the section's fields."""
    fields_df = section.evaluate(
        students.collect_cohort_facts(tables, section.facts), tables
    )
    return with_names(fields_df, name_fields(tables))


def name_fields(tables: Tables) -> DataFrame:
    """Return the person id and the record's name fields for each current name row."""
    names = tables.read("person_names", students.is_current_name())
    return names.selectExpr(
        PERSON, *(f"{c} AS {field}" for field, c in NAME_FIELDS.items())
    )


def with_names(persons: DataFrame, names: DataFrame) -> DataFrame:
    """Join persons to their names, returning one row per name row without deduplicating."""
    return salted_join(names, persons, [PERSON], "inner")


def encode_extract(extract: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize the layout's fields into ``record``, keeping ``StudentID`` and extra columns."""
    record = encode_record(extract.drop(*extra_columns).schema)
    return extract.select(STUDENT_ID, record.alias("record"), *extra_columns)

"""Steps that read a table, apply the record layout and write the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.layout import apply_layout
from rollbook.plans.extract.layout import NAME_FIELDS, STUDENT_ID, record_layout
from rollbook.plans.extract.record import name_fields
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.delimited import read_records, write_records
from rollbook.sources.tables import Source, Tables
from rollbook.storage import create_temp_folder


def cleaned_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the addresses as every job reads them: validated, with empty strings set to null."""
    return Tables(spark, source).read("addresses")


def address_file(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all addresses to ``<output>/addresses`` in the submission format and read them back.

    Addresses exercise the CSV edge cases: embedded commas, quotes and line breaks.
    """
    path = f"{output or create_temp_folder(spark, 'addresses')}/addresses"
    addresses = cleaned_addresses(spark, source)
    write_records(addresses, path)
    return read_records(spark, path, addresses.schema)


def record_names(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the record's ID and name fields for each current name row."""
    return _apply_partial_layout(Tables(spark, source), rules, *NAME_FIELDS)


def record_constants(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the record's constant fields for each current name row."""
    field_names = [
        field.name for field in record_layout(rules) if field.origin == "constant"
    ]
    return _apply_partial_layout(Tables(spark, source), rules, *field_names)


def record_blanks(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the record's blank fields, which have no source data, for each current name row."""
    field_names = [
        field.name for field in record_layout(rules) if field.origin == "blank"
    ]
    return _apply_partial_layout(Tables(spark, source), rules, *field_names)


def _apply_partial_layout(tables: Tables, rules: Rules, *field_names: str) -> DataFrame:
    fields = [
        field
        for field in record_layout(rules)
        if field.name in (STUDENT_ID, *field_names)
    ]
    return apply_layout(name_fields(tables), fields)

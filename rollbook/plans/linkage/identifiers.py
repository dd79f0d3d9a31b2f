"""Extract and normalize the identifiers used to link persons.

Each extractor returns rows of identifier ``kind``, normalized ``value`` and person id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    length,
    lit,
    size,
    sort_array,
    substring,
    when,
)

from rollbook.functions.text import digits, normalize_text
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Tables

IDENTIFIER_COLUMNS = ["kind", "value"]


def extract_ssns(tables: Tables) -> DataFrame:
    """Return SSNs that have exactly nine digits, with non-digit characters stripped."""
    return _select_identifiers(tables.read("person_bio"), "ssn", digits("ssn")).filter(
        "length(value) = 9"
    )


def extract_emails(tables: Tables) -> DataFrame:
    """Return normalized email addresses that contain an ``@``, regardless of status."""
    emails = tables.read("emails", col("email").contains("@"))
    return _select_identifiers(emails, "mailbox", normalize_text("email"))


def extract_addresses(tables: Tables, condition: Column | None = None) -> DataFrame:
    """Return street lines that have a house number, each combined with its five-digit ZIP code."""
    return _select_identifiers(
        tables.read("addresses", condition).filter(is_valid_address()),
        "home",
        normalize_address(),
    )


def is_valid_address() -> Column:
    """Return whether an address has a house number and a ZIP code."""
    return (col("zip") != "") & col("line1").rlike("[0-9]")


def normalize_address() -> Column:
    """Build a normalized address key from the ZIP code and street line."""
    zip5 = substring("zip", 1, 5)
    # The length prefix keeps the boundary between a short ZIP code and the house number unambiguous.
    return concat(length(zip5), zip5, normalize_text("line1"))


def extract_phone_numbers(tables: Tables, condition: Column | None = None) -> DataFrame:
    """Return phone numbers that have exactly ten digits, including the area code."""
    number = digits("area_code", "phone_number")
    return _select_identifiers(
        tables.read("phones", condition), "phone", number
    ).filter("length(value) = 10")


def find_shared_identifiers(
    person_identifiers: DataFrame, max_holders: int
) -> DataFrame:
    """Return identifiers shared by multiple persons, with their ids sorted in ``holders``.

    ``holders`` is null if more than ``max_holders`` persons share the value. One row over the
    limit is enough to detect this, so each task sends at most ``max_holders + 1`` rows per value
    through the window shuffle, even for a placeholder shared by a third of all persons.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTIFIER_COLUMNS).orderBy(PERSON)
    )
    capped = (
        person_identifiers.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= max_holders + 1)
    )
    grouped = capped.groupBy(*IDENTIFIER_COLUMNS).agg(
        sort_array(collect_list(PERSON)).alias("holders")
    )
    holders_within_limit = when(size("holders") <= max_holders, col("holders"))
    return grouped.filter("size(holders) > 1").withColumn(
        "holders", holders_within_limit
    )


def _select_identifiers(df: DataFrame, kind: str, value: Column) -> DataFrame:
    return df.select(lit(kind).alias("kind"), value.alias("value"), PERSON)

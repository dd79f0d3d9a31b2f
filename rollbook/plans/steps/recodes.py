"""Recode steps that show source values alongside the values the extract derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lower

from rollbook.functions.codes import presence_flag
from rollbook.functions.dates import date_parts, is_valid_after
from rollbook.functions.text import concat_text
from rollbook.plans import coding
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def citizenship_recodes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recode each person's stated citizenship code. Unmapped codes become null."""
    codes = _read_columns(spark, source, "person_bio", "citizen_code")
    return codes.withColumn(
        "citizenship", coding.stated_citizenship("citizen_code", rules)
    )


def sex_and_marital_recodes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recode sex and marital status. Unmapped or null codes become the missing-value code."""
    recodes = {
        "sex_status": coding.sex_status("sex", rules),
        "marital_status": coding.marital_status("marital_code", rules),
    }
    return _read_columns(
        spark, source, "person_bio", "sex", "marital_code"
    ).withColumns(recodes)


def ethnicity_recodes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recode each ethnicity code, parsed as a number, to the Hispanic indicator."""
    codes = _read_columns(spark, source, "person_bio", "ethnicity_code")
    return codes.withColumn("hispanic", coding.hispanic_flag("ethnicity_code", rules))


def residency_recodes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify every term record as in state, out of state, missing or unmapped."""
    codes = _read_columns(spark, source, "student_terms", "term_code", "residency_code")
    return codes.withColumn(
        "residency", coding.residency_status("residency_code", rules)
    )


def address_line_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each street line of an address with 1 if it is populated, otherwise null."""
    lines = ("line1", "line2", "line3")
    addresses = _read_columns(spark, source, "addresses", "addr_type", "seq_no", *lines)
    return addresses.withColumns(
        {f"has_{line}": presence_flag(line) for line in lines}
    ).drop(*lines)


def birth_date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Split each birth date into month, day and year."""
    dates = _read_columns(spark, source, "person_bio", "birth_date")
    return dates.withColumns(date_parts("birth_date", "birth"))


def visa_validity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each visa expires after the cutoff; null if it has no expiry date."""
    visas = _read_columns(spark, source, "visas", "seq_no", "expire_date")
    return visas.withColumn(
        "outlasts_cutoff", is_valid_after("expire_date", rules.visa_cutoff)
    )


def joined_phone_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each phone's area code and number, skipping missing parts."""
    phones = _read_columns(spark, source, "phones", "area_code", "phone_number")
    return phones.withColumn("full_number", concat_text("area_code", "phone_number"))


def lowercase_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Lowercase each email address without trimming it."""
    return _read_columns(spark, source, "emails", "email").withColumn(
        "lowercase", lower("email")
    )


def surname_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the length of each surname in Unicode code points."""
    names = _read_columns(spark, source, "person_names", "last_name")
    return names.withColumn("code_points", length("last_name"))


def _read_columns(
    spark: SparkSession, source: Source, table: str, *columns: str
) -> DataFrame:
    return Tables(spark, source).read(table).select(PERSON, *columns)

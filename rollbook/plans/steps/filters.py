"""Filter steps, each returning the rows that match one of the extract's predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.text import in_domain, is_unsuppressed
from rollbook.plans import coding, picks
from rollbook.plans.students import is_current_name
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.tables import Source, Tables


def active_preferred_emails(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the email addresses that are both active and preferred."""
    return Tables(spark, source).read("emails", picks.preferred_email(rules).eligible)


def granted_exemptions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ledger rows that grant a veteran exemption with a positive amount."""
    return Tables(spark, source).read("account_txns", coding.grants_exemption(rules))


def attended_schools(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the school records, excluding those with a home-school or missing school code."""
    code = col("school_code")
    return Tables(spark, source).read(
        "high_schools", (code != rules.home_school) & (code != "")
    )


def veteran_certifications(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the benefit certifications whose code indicates veteran status."""
    return Tables(spark, source).read("person_codes", coding.is_certification(rules))


def current_name_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name rows that have not been superseded."""
    return Tables(spark, source).read("person_names", is_current_name())


def listed_phones(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the phone rows that may be disclosed."""
    is_listed = is_unsuppressed("unlisted_ind", rules.listed_phone)
    return Tables(spark, source).read("phones", is_listed)


def campus_domain_emails(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the email addresses in the campus domain, regardless of case or status."""
    return Tables(spark, source).read("emails", in_domain("email", rules.campus_domain))

"""Standalone jobs for each record section. Each job reads only the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.extract import sections
from rollbook.plans.extract.record import record_fields
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.tables import Source, Tables


def student_fields(tables: Tables, section: sections.Section, *facts: str) -> DataFrame:
    """Return one row per student with the section's fields and any requested fact columns."""
    return section.evaluate(
        collect_student_facts(tables, section.facts), tables, *facts
    )


def study_id_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each student to the study id of their first cohort entry."""
    return student_fields(Tables(spark, source), sections.study_id())


def demographics(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the name, SSN, birth date, sex and marital status for each record."""
    return record_fields(Tables(spark, source), sections.biography_section(rules))


def citizenship_status(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive citizenship from each student's latest visa, falling back to their citizen code."""
    return student_fields(Tables(spark, source), sections.citizenship(rules))


def veteran_status(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each student who has an exemption, a certification or the veteran attribute."""
    return student_fields(Tables(spark, source), sections.veteran(rules))


def high_school_status(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's high school completion type and graduation year."""
    return student_fields(Tables(spark, source), sections.high_school(rules))


def race_ethnicity_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a Hispanic indicator and five race flags for each student."""
    return student_fields(Tables(spark, source), sections.race_and_ethnicity(rules))


def state_residency(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's in-state residency status for their latest term."""
    return student_fields(Tables(spark, source), sections.residency(rules))


def permanent_address(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest permanent address."""
    return student_fields(Tables(spark, source), sections.permanent_address(rules))


def mailing_address(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest mailing address."""
    return student_fields(Tables(spark, source), sections.mailing_address(rules))


def local_phone(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest local phone number, excluding unlisted numbers."""
    return student_fields(Tables(spark, source), sections.local_phone(rules))


def permanent_phone(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest permanent phone number, excluding unlisted numbers."""
    return student_fields(Tables(spark, source), sections.permanent_phone(rules))


def campus_email(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest active email address in the campus domain."""
    return student_fields(Tables(spark, source), sections.campus_email_section(rules))


def preferred_email(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each student's latest active preferred email address."""
    return student_fields(Tables(spark, source), sections.preferred_email(rules))

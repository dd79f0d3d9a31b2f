"""Data quality checks for issues that would cause the recipient to reject a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnull

from rollbook.functions.codes import true_condition_names
from rollbook.plans.coding import UNMAPPED
from rollbook.plans.extract import sections
from rollbook.plans.extract.layout import STUDENT_ID
from rollbook.plans.extract.parts import student_fields
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def detect_issues() -> Column:
    """Return the names of failed checks, based on the record's fields and ``current_names``."""
    is_race_missing = coalesce(*sections.RACE_FLAGS).isNull()
    return true_condition_names(
        {
            "duplicate_student": col("current_names") > 1,
            "hispanic_without_race": (col("Ethnicity") == 1) & is_race_missing,
            "missing_graduation_year": isnull("GraduationYear"),
            "missing_study_id": isnull("StudyID"),
            "unmapped_residency": col("ResidentofState") == UNMAPPED,
        }
    )


def extract_audit(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the issues in each student's record so they can be fixed before submission."""
    audit_section = sections.combine_sections(
        sections.study_id(),
        sections.high_school(rules),
        sections.race_and_ethnicity(rules),
        sections.residency(rules),
    )
    fields_df = student_fields(Tables(spark, source), audit_section, "current_names")
    return fields_df.select(
        col(PERSON).alias(STUDENT_ID), explode(detect_issues()).alias("issue")
    )

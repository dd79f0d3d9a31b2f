"""Worklists that help the records office locate and correct data issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, year

from rollbook.functions.codes import classify, fill_null
from rollbook.operators.facts import Fact, row_count
from rollbook.plans import coding, picks
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def missing_graduation_worklist(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List students missing a graduation year, with the reason and any other year on file."""
    tables = Tables(spark, source)
    facts = [
        picks.school_selector(rules).fact(),
        row_count("school_records", "high_schools"),
        Fact("other_year", "high_schools", year("graduation_date")),
    ]
    missing_date_df = collect_student_facts(tables, facts).filter(
        "school.graduation_date IS NULL"
    )
    reason = classify(
        [
            (isnull("school_records"), "no_record"),
            (isnull("other_year"), "never_dated"),
        ],
        "dated_elsewhere",
    )
    return coding.with_school_name(
        missing_date_df, tables, "school.school_code"
    ).select(
        PERSON,
        reason.alias("reason"),
        fill_null("school_records", 0).alias("school_records"),
        "school.school_code",
        "school_name",
        "other_year",
    )

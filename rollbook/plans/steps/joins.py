"""Join and union steps that combine source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.history import RecencyOrder, get_latest_records
from rollbook.operators.joins import (
    crosswalk,
    left_join_all,
    flag_members,
    semi_join,
    salted_join,
    union_keys,
)
from rollbook.plans import coding, picks
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def names_with_biography(spark: SparkSession, source: Source) -> DataFrame:
    """Put the biographical record beside each name row; nulls for a person who has none."""
    tables = Tables(spark, source)
    return salted_join(tables.read("person_names"), tables.read("person_bio"), [PERSON])


def picked_versions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return, per student, the sequence number, term or date of the row each selector chose."""
    tables = Tables(spark, source)

    def get_version(selector: picks.LatestRecordSelector) -> DataFrame:
        latest_df = get_latest_records(
            tables.read(selector.table, selector.eligible),
            [PERSON],
            RecencyOrder(selector.recency.by),
        )
        return latest_df.withColumnRenamed(selector.recency.by, selector.name)

    return left_join_all(
        collect_student_facts(tables).select(PERSON),
        map(get_version, picks.all_selectors(rules)),
        PERSON,
    )


def named_school_records(spark: SparkSession, source: Source) -> DataFrame:
    """Add the school name to each school record, or null if the code has no name."""
    tables = Tables(spark, source)
    return coding.with_school_name(tables.read("high_schools"), tables, "school_code")


def veteran_ids(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct IDs of persons with evidence of veteran status in any source."""
    tables = Tables(spark, source)
    evidence_dfs = [
        tables.read("account_txns", coding.grants_exemption(rules)),
        tables.read("person_codes", coding.is_veteran_code(rules)),
    ]
    return union_keys(evidence_dfs, PERSON)


def cohort_veteran_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each cohort row with 1 if the person is a veteran, otherwise 0."""
    cohort = Tables(spark, source).read("study_cohort")
    return flag_members(cohort, veteran_ids(spark, source, rules), PERSON, "veteran")


def sampled_ledger_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Semi join the ledger to the cohort, so duplicate cohort entries do not multiply rows."""
    tables = Tables(spark, source)
    return semi_join(tables.read("account_txns"), tables.read("study_cohort"), PERSON)


def names_with_study_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Add the study ID to each name row, or null if the person is not in the cohort."""
    tables = Tables(spark, source)
    names = tables.read("person_names")
    cohort = tables.read("study_cohort")
    return crosswalk(names, cohort, PERSON, "study_id", position="list_no")

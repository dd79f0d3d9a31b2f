"""Submission reports derived from duplicate-person and household clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from rollbook.operators.facts import Fact, aggregate_facts
from rollbook.operators.joins import attach
from rollbook.plans import coding
from rollbook.plans.linkage.clusters import (
    duplicate_person_clusters,
    household_clusters,
)
from rollbook.plans.students import (
    current_name_count,
    first_cohort_entry,
    in_cohort,
    collect_student_facts,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables

# A household member who is at least this many years older than the student may be a parent.
MIN_PARENT_AGE_GAP_YEARS = 16


def doubly_sampled_students(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List students who would be submitted more than once under different ids."""
    students = collect_student_facts(Tables(spark, source), [first_cohort_entry()])
    duplicates = duplicate_person_clusters(spark, source, rules).filter(
        "cluster_size > 1"
    )
    members = duplicates.join(students, PERSON).select(
        "cluster_id", PERSON, "listing.study_id"
    )
    sampled_counts = members.groupBy("cluster_id").agg(count("*").alias("sampled_ids"))
    return attach(
        members, sampled_counts.filter("sampled_ids > 1"), ["cluster_id"], "inner"
    )


def household_contact_leads(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest the oldest member of each student's household for the blank contact fields.

    The oldest member is chosen among those with a known birth date and gets no lead of their own.
    ``years_older`` is in whole years; it and ``may_be_parent`` are null if the student's birth
    date is unknown.
    """
    birth_timestamp = coding.birthday("birth_date", rules).cast("timestamp_ntz")
    facts = [
        in_cohort(),
        current_name_count(),
        Fact("born", "person_bio", birth_timestamp),
    ]
    households = household_clusters(spark, source, rules).filter("household_size > 1")
    members = households.join(
        aggregate_facts(Tables(spark, source).read, PERSON, facts), PERSON
    )
    by_household = members.filter("born IS NOT NULL").groupBy("household_id")
    oldest_members = by_household.agg(F.min(struct("born", PERSON)).alias("eldest"))
    students = members.filter("sampled AND current_names > 0")
    leads = attach(students, oldest_members, ["household_id"], "inner")
    years_older = expr("int(timestampdiff(YEAR, eldest.born, born))")
    return leads.filter(f"{PERSON} != eldest.{PERSON}").select(
        PERSON,
        col(f"eldest.{PERSON}").alias("contact_id"),
        years_older.alias("years_older"),
        (years_older >= MIN_PARENT_AGE_GAP_YEARS).alias("may_be_parent"),
    )

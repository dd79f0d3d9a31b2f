"""Student population criteria and per-person fact aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from rollbook.functions.text import is_blank
from rollbook.operators.facts import (
    Fact,
    any_row,
    aggregate_facts,
    merge_offers,
    read_fact_candidates,
    row_count,
)
from rollbook.operators.joins import prefilter_if_large
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Tables


def is_current_name() -> Column:
    """Return a predicate for ``person_names`` rows that have not been superseded."""
    return is_blank("change_ind")


def in_cohort() -> Fact:
    """Define ``sampled``: whether the person is in the cohort."""
    return any_row("sampled", "study_cohort")


def current_name_count() -> Fact:
    """Define ``current_names``: the person's number of current name rows (one record each)."""
    return row_count("current_names", "person_names", is_current_name())


def first_cohort_entry() -> Fact:
    """Define ``listing``: the person's first cohort entry, which determines their study ID."""
    return Fact("listing", "study_cohort", struct("list_no", "study_id"), merge=F.min)


def has_bio() -> Fact:
    """``has_bio``: whether the person has a biographical record."""
    return any_row("has_bio", "person_bio")


def bio_facts(*columns: str) -> list[Fact]:
    """Columns of the person's one biographical record, under their own names."""
    return [Fact(column, "person_bio", col(column)) for column in columns]


def collect_cohort_facts(tables: Tables, facts: Sequence[Fact]) -> DataFrame:
    """Return one row per person in the cohort, with the given facts."""
    facts = [in_cohort(), *facts]
    candidates = prefilter_if_large(
        read_fact_candidates(tables.read, PERSON, facts),
        tables.raw("study_cohort"),
        PERSON,
    )
    return merge_offers(candidates, PERSON, facts).filter("sampled")


def collect_student_facts(tables: Tables, facts: Sequence[Fact] = ()) -> DataFrame:
    """Return one row per student, with the given facts and ``current_names``."""
    return collect_cohort_facts(tables, [current_name_count(), *facts]).filter(
        "current_names > 0"
    )


def build_population(tables: Tables, attributes: Mapping[str, Column]) -> DataFrame:
    """One row per biographical record, with traits derived from it and ``is_student``."""
    facts = [Fact(name, "person_bio", expr) for name, expr in attributes.items()]
    persons = aggregate_facts(
        tables.read, PERSON, [in_cohort(), current_name_count(), has_bio(), *facts]
    )
    is_student = isnotnull("sampled") & isnotnull("current_names")
    return persons.filter("has_bio").select(
        PERSON, *attributes, is_student.alias("is_student")
    )

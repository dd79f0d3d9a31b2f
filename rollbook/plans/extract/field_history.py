"""Field-level history of each student's record, stored as validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnull, struct

from rollbook.functions.dates import timestamp_literal
from rollbook.operators.facts import Fact, merge_offers, read_fact_candidates
from rollbook.operators.joins import prefilter_if_large, semi_join
from rollbook.operators.ranking import (
    with_running_aggregates,
    apply_with_skew_split,
    with_previous,
)
from rollbook.operators.reshape import diff_structs
from rollbook.plans.extract import sections
from rollbook.plans.extract.layout import STUDENT_ID
from rollbook.plans.extract.record import HISTORY_TABLES
from rollbook.plans.students import in_cohort, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize, get_overwrite_writer, create_temp_folder


def extract_field_history(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the history of each student's coded and contact fields to ``<output>/history``.

    Each row covers a maximal period in which a field had the same non-null value, from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is open-ended. Undated rows
    are treated as valid from the start, and rows with the same timestamp take effect together.
    """
    path = f"{output or create_temp_folder(spark, 'history')}/history"
    tables = Tables(spark, source)
    section = sections.combine_sections(
        sections.coded_status_section(rules), sections.contact_details(rules)
    )
    # The cohort membership fact gives every student an initial version with default values.
    section = replace(section, facts=[in_cohort(), *section.facts])
    updates = _collect_fact_updates(tables, section.facts)
    periods = apply_with_skew_split(
        updates, [PERSON], partial(_build_validity_periods, tables, section)
    )
    get_overwrite_writer(periods, path).save(format="parquet")
    return spark.read.schema(periods.schema).parquet(path)


def filter_history_as_of(history: DataFrame, census_date: date) -> DataFrame:
    """Filter a field history to the periods that an extract as of the census date would show."""
    has_started = isnull("valid_from") | (
        col("valid_from") < timestamp_literal(census_date)
    )
    not_expired = isnull("valid_to") | (
        col("valid_to") >= timestamp_literal(census_date)
    )
    return history.filter(has_started & not_expired)


def _collect_fact_updates(tables: Tables, facts: Sequence[Fact]) -> DataFrame:
    """Aggregate fact updates by person and ``valid_from`` timestamp."""

    def read_versioned(table_name: str, where: Column | None) -> DataFrame:
        valid_from_expr = (
            "activity_date"
            if table_name in HISTORY_TABLES
            else "CAST(NULL AS timestamp_ntz)"
        )
        version_expr = f"struct({PERSON}, {valid_from_expr} AS valid_from) AS version"
        return tables.read(table_name, where).selectExpr("*", version_expr)

    candidates = read_fact_candidates(read_versioned, "version", facts).withColumn(
        PERSON, col("version")[PERSON]
    )
    updates = merge_offers(
        prefilter_if_large(candidates, tables.raw("study_cohort"), PERSON),
        "version",
        facts,
    )
    return materialize(updates.select("version.*", "*").drop("version"), "gains")


def _build_validity_periods(
    tables: Tables, section: sections.Section, gains: DataFrame, crowded: bool
) -> DataFrame:
    """Build validity periods from the fact updates in ``gains``, for students only.

    Fact merges are associative, so a running aggregate of the updates gives the field values at
    each timestamp. A period runs from one change to the next.
    """

    def materialize_if_skewed(df: DataFrame, label: str) -> DataFrame:
        """Materialize only for skewed keys, whose rows the next step reads more than once."""
        return materialize(df, label) if crowded else df

    earliest_first = [asc("valid_from")]
    latest_first = [desc("valid_from")]
    # With a shuffle hash join, each task holds only its own student ids. A sort-merge join would
    # sort all updates.
    students = collect_student_facts(tables).hint("shuffle_hash")
    gains = materialize_if_skewed(semi_join(gains, students, PERSON), "gains")
    merge_funcs = {fact.name: fact.merge for fact in section.facts}
    cumulative_facts = with_running_aggregates(
        gains, [PERSON], earliest_first, merge_funcs, crowded
    )
    versions = section.add_as_struct(cumulative_facts, tables, "field").select(
        PERSON, "valid_from", "field"
    )
    versions = materialize_if_skewed(versions, "versions")

    version_pairs = with_previous(
        versions, [PERSON], earliest_first, "field", "earlier", crowded
    )
    version_pairs = version_pairs.filter("field IS DISTINCT FROM earlier")
    version_pairs = version_pairs.withColumn("version", struct(PERSON, "valid_from"))
    changes = diff_structs(version_pairs, "version", "earlier", "field")
    changes = materialize_if_skewed(
        changes.select("version.*", "field", "field_value"), "changes"
    )

    periods = with_previous(
        changes, [PERSON, "field"], latest_first, "valid_from", "valid_to", crowded
    )
    return periods.filter("field_value IS NOT NULL").selectExpr(
        f"{PERSON} AS {STUDENT_ID}", "field", "valid_from", "valid_to", "field_value"
    )

"""Impact analysis of data and rule changes on submitted values.

The baseline and alternative versions of a record are computed in one pass over the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif, struct, trim, upper

from rollbook.functions.codes import fill_null
from rollbook.operators.facts import Fact
from rollbook.operators.reshape import diff_structs
from rollbook.plans import picks
from rollbook.plans.extract import sections
from rollbook.plans.extract.layout import STUDENT_ID
from rollbook.plans.students import (
    collect_cohort_facts,
    current_name_count,
    collect_student_facts,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables

# Manually entered code columns that the extract depends on.
MANUAL_CODE_COLUMNS = {
    "person_names": ["change_ind"],
    "person_bio": ["sex", "marital_code", "citizen_code"],
    "visas": ["visa_type"],
    "account_txns": ["detail_code"],
    "person_codes": ["code_type", "code"],
    "high_schools": ["school_code", "admit_code"],
    "student_terms": ["term_code", "residency_code"],
    "addresses": ["addr_type", "state_code", "nation_code"],
    "phones": ["phone_type", "unlisted_ind"],
    "emails": ["status_ind", "preferred_ind"],
}
REDACTED = "(withheld)"


def null_order_impact(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the fields affected by the null ordering of dates, terms and sequence numbers."""
    tables = Tables(spark, source)
    nulls_first_rules, nulls_last_rules = (
        replace(rules, undated_rows_win=flag) for flag in (True, False)
    )
    coded_builders = (sections.citizenship, sections.high_school, sections.residency)
    section = sections.combine_sections(
        *(
            build(nulls_first_rules)
            for build in (*coded_builders, sections.contact_details)
        )
    )
    alternative_facts = [
        selector.fact() for selector in picks.all_selectors(nulls_last_rules)
    ]

    facts_df = collect_student_facts(
        tables, [*section.facts, *_as_alternative_facts(alternative_facts)]
    )
    versions_df = _add_section_versions(
        section, facts_df, tables, alternative_facts, "null_wins", "null_loses"
    )
    diff_df = diff_structs(
        versions_df.filter("null_wins != null_loses"), PERSON, "null_wins", "null_loses"
    )
    return diff_df.withColumnRenamed(PERSON, STUDENT_ID)


def miskeyed_code_impact(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the fields that would change if codes were trimmed and uppercased.

    The extract matches codes exactly, so it silently skips an address of type ``pr``. This report
    shows each value as submitted and after code normalization. A phone number is redacted if it
    would only be released by normalizing its opt-out flag. A miskeyed change indicator drops an
    entire record, which is reported as a change in the ``records`` field.
    """
    tables = _TablesWithNormalizedCodes(spark, source)
    name_count = current_name_count()
    count_section = sections.Section(
        [name_count], {"records": fill_null(name_count.name, 0)}
    )
    full_section = sections.combine_sections(
        sections.full_record_section(rules), count_section
    )
    phone_selectors = {
        "Phone1Number": picks.local_phone(rules),
        "Phone2Number": picks.permanent_phone(rules),
    }
    opt_out_unchanged = col("is_tidy") & col("stored.unlisted_ind").eqNullSafe(
        col("unlisted_ind")
    )
    facts = [
        *(fact.among(col("is_stored"), fact.name) for fact in full_section.facts),
        *_as_alternative_facts(
            [fact.among(col("is_tidy"), fact.name) for fact in full_section.facts]
        ),
        *(
            selector.fact().among(opt_out_unchanged, f"open_{selector.name}")
            for selector in phone_selectors.values()
        ),
    ]
    facts_df = collect_cohort_facts(tables, facts)
    versions_df = _add_section_versions(
        full_section, facts_df, tables, full_section.facts, "submitted", "repaired"
    )

    repaired = col("repaired")
    for field, selector in phone_selectors.items():
        can_disclose = f"submitted.{field} <=> repaired.{field} OR {selector.name} <=> open_{selector.name}"
        repaired = repaired.withField(
            field, expr(f"if({can_disclose}, repaired.{field}, '{REDACTED}')")
        )
    changed_df = versions_df.filter("submitted != repaired").withColumns(
        {"repaired": repaired, "owner": struct(PERSON, "submitted.records")}
    )
    diff_df = diff_structs(changed_df, "owner", "submitted", "repaired")
    diff_df = diff_df.filter("owner.records > 0 OR field = 'records'")
    return diff_df.select(f"owner.{PERSON}", *diff_df.columns[1:])


class _TablesWithNormalizedCodes(Tables):
    """Table reader that adds a normalized copy of each row with a miskeyed code.

    ``is_stored`` marks the original and ``is_tidy`` the normalized copy. Both are true for rows
    that need no normalization. ``stored`` holds the original codes.
    """

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        df = super().read(name)
        if code_columns := MANUAL_CODE_COLUMNS.get(name):
            normalized_codes = (
                nullif(upper(trim(c)), lit("")).alias(c) for c in code_columns
            )
            versions_df = df.withColumns(
                {"stored": struct(*code_columns), "tidy": struct(*normalized_codes)}
            )
            explode_expr = (
                "explode(if(stored = tidy, array(tidy), array(stored, tidy))) AS codes"
            )
            flag_exprs = ["codes = stored AS is_stored", "codes = tidy AS is_tidy"]
            df = (
                versions_df.drop(*code_columns)
                .selectExpr("*", explode_expr)
                .selectExpr("*", "codes.*", *flag_exprs)
            )
        else:
            df = df.selectExpr("*", "true AS is_stored", "true AS is_tidy")
        return df if where is None else df.filter(where)


def _as_alternative_facts(facts: Sequence[Fact]) -> list[Fact]:
    return [replace(fact, name=f"rival_{fact.name}") for fact in facts]


def _add_section_versions(
    section: sections.Section,
    facts_df: DataFrame,
    tables: Tables,
    alternative_facts: Sequence[Fact],
    baseline_column: str,
    alternative_column: str,
) -> DataFrame:
    """Add the section's fields as two structs, built from the baseline and alternative facts."""
    overrides = {fact.name: col(f"rival_{fact.name}") for fact in alternative_facts}
    baseline_df = section.add_as_struct(facts_df, tables, baseline_column)
    return section.add_as_struct(
        baseline_df.withColumns(overrides), tables, alternative_column
    )

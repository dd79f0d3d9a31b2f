"""Row-level lineage from a student's extract record to its source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when

from rollbook.functions.codes import any_of, classify
from rollbook.operators.joins import salted_join, union_all
from rollbook.plans import coding, picks
from rollbook.plans.students import has_bio, is_current_name, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.delimited import encode_record
from rollbook.sources.schemas import PERSON, get_tables_with_column
from rollbook.sources.tables import Source, Tables, with_cohort


def student_source_trace(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    person_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List each student's history rows, showing whether the extract used them and, if not, why.

    ``verdict`` is ``used``; ``lost_tie`` if another row with the same date, term or sequence
    number was selected; ``outranked`` if a later row was selected; or ``ineligible``.
    ``source_row`` holds the remaining columns in the submission format. Pass ``person_ids`` to
    override the cohort and spot-check specific persons.
    """
    tables = Tables(spark, with_cohort(spark, source, person_ids))
    selectors = picks.all_selectors(rules)
    races = coding.Races(rules)
    history_df = union_all(
        _format_source_rows(tables, name, rules)
        for name in get_tables_with_column("activity_date")
    )
    selected_df = collect_student_facts(
        tables, [has_bio(), *(selector.fact() for selector in selectors)]
    )
    joined_df = races.with_labels(
        salted_join(history_df, selected_df, [PERSON], "inner"), tables
    )

    eligible_conditions = []
    tie_conditions = []
    selected_conditions = []
    for selector in selectors:
        candidate = col(f"offer_{selector.name}")
        selected = col(selector.name)
        eligible_conditions.append(candidate.isNotNull())
        tie_conditions.append(
            candidate.isNotNull()
            & candidate[selector.recency.by].eqNullSafe(selected[selector.recency.by])
        )
        selected_conditions.append(candidate == selected)
    sets_race_flag = col("has_bio") & any_of(map(races.described, rules.races))
    verdict_conditions = {
        "used": any_of([col("counts"), sets_race_flag, *selected_conditions]),
        "lost_tie": any_of(tie_conditions),
        "outranked": any_of(eligible_conditions),
    }
    verdict = classify(
        ((condition, name) for name, condition in verdict_conditions.items()),
        "ineligible",
    )
    output_columns = (PERSON, "table_name", "activity_date", "source_row")
    return joined_df.select(*output_columns, verdict.alias("verdict"))


def _format_source_rows(tables: Tables, table_name: str, rules: Rules) -> DataFrame:
    """Serialize a table's rows as text and add their candidate values for the extract."""
    df = tables.read(table_name)
    candidate_columns = {
        f"offer_{selector.name}": when(
            _or_true(selector.eligible), selector.recency.row()
        )
        for selector in picks.all_selectors(rules)
        if selector.table == table_name
    }
    # Rows matching these conditions are used regardless of the person's other rows.
    always_used_conditions = {
        "person_names": is_current_name(),
        "account_txns": coding.grants_exemption(rules),
        "person_codes": coding.is_veteran_code(rules),
    }
    candidate_columns["counts"] = always_used_conditions.get(table_name, lit(False))
    if (race_fact := coding.Races(rules).fact()).table == table_name:
        candidate_columns[race_fact.name] = when(race_fact.where, race_fact.value)

    truncated_timestamps = {
        column: substring_index(col(column).cast("string"), ".", 1)
        for column, dtype in df.drop("activity_date").dtypes
        if dtype == "timestamp_ntz"
    }
    encoded_row = encode_record(df.drop(PERSON, "activity_date").schema).alias(
        "source_row"
    )
    formatted_df = df.withColumns(candidate_columns).withColumns(truncated_timestamps)
    return formatted_df.select(
        PERSON,
        lit(table_name).alias("table_name"),
        "activity_date",
        encoded_row,
        *candidate_columns,
    )


def _or_true(condition: Column | None) -> Column:
    return lit(True) if condition is None else condition

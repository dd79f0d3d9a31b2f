"""Reports on residency over time. A term record is effective until the person's next one.

Rows are aggregated to one per person and term before any window function runs, so a window
partition holds at most one row per calendar term, however many source rows the person has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    row_number,
    when,
)

from rollbook.functions.codes import fill_null
from rollbook.functions.money import total
from rollbook.operators.joins import union_all
from rollbook.plans import coding
from rollbook.plans.ledger import read_distinct_transactions
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def residency_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each person's term records into periods of unchanged residency."""
    window = _term_window()
    code = col("residency_code")
    position = col("position")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    records = _get_residency_by_term(Tables(spark, source)).withColumns(
        {
            "position": row_number().over(window),
            "end": count("*").over(unbounded_window) + 1,
            "unchanged": code.eqNullSafe(lag(code).over(window)),
        }
    )
    return records.filter("position = 1 OR NOT unchanged").select(
        PERSON,
        row_number().over(window).alias("spell_no"),
        code,
        col("term_code").alias("from_term"),
        lead("term_code").over(window).alias("until_term"),
        (coalesce(lead(position).over(window), "end") - position).alias(
            "recorded_terms"
        ),
    )


def residency_headcount_by_term(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count students by the residency in effect in each term.

    Each record is a status transition, so headcounts are running sums of the net change per term.
    This avoids a cross join of students and terms.
    """
    tables = Tables(spark, source)
    records = _get_residency_by_term(tables).join(
        collect_student_facts(tables), PERSON, "left"
    )
    status = when(col("sampled"), coding.residency_status("residency_code", rules))
    transitions = records.withColumns(
        {"entered": status, "left": lag(status).over(_term_window())}
    )
    status_codes = {
        "in_state": coding.IN_STATE,
        "out_of_state": coding.OUT_OF_STATE,
        "missing": coding.MISSING,
        "unmapped": coding.UNMAPPED,
    }

    def net_change(code: int) -> Column:
        return count_if(col("entered") == code) - count_if(col("left") == code)

    deltas = transitions.groupBy("term_code").agg(
        *(net_change(c).alias(n) for n, c in status_codes.items())
    )
    cumulative_window = Window.orderBy("term_code")
    return deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in status_codes}
    )


def postings_by_residency(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate postings by term and by the person's residency in that term.

    This is an as-of join, implemented by unioning ledger totals with term records and
    forward-filling the residency status.
    """
    tables = Tables(spark, source)
    transactions = read_distinct_transactions(
        tables, PERSON, "term_code", "detail_code", "amount", where=_has_term()
    )
    term_totals = transactions.groupBy(PERSON, "term_code").agg(
        count("*").alias("postings"),
        total("amount").alias("net_amount"),
        total("amount", coding.is_exemption(rules)).alias("exemption_amount"),
    )
    status = coding.residency_status("residency_code", rules).alias("status")
    timeline = union_all(
        [
            term_totals,
            _get_residency_by_term(tables).select(PERSON, "term_code", status),
        ]
    )
    effective_status = last("status", ignorenulls=True).over(_term_window())
    return (
        timeline.withColumn("residency", fill_null(effective_status, coding.MISSING))
        .filter("postings > 0")
        .groupBy("term_code", "residency")
        .agg(
            F.sum("postings").alias("postings"),
            count("*").alias("persons"),
            total("net_amount").alias("net_amount"),
            total("exemption_amount").alias("exemption_amount"),
        )
    )


def _get_residency_by_term(tables: Tables) -> DataFrame:
    """Return one row per person and term, with the maximum residency code."""
    records = tables.read("student_terms", _has_term())
    return records.groupBy(PERSON, "term_code").agg(
        F.max("residency_code").alias("residency_code")
    )


def _has_term() -> Column:
    return col("term_code") != ""


def _term_window() -> WindowSpec:
    return Window.partitionBy(PERSON).orderBy("term_code")

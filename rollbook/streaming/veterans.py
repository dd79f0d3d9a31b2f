"""Streaming jobs that track veterans and their exemptions from the ledger and person codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from rollbook.functions.money import total
from rollbook.operators.joins import salted_join, build_key_prefilter, union_all
from rollbook.plans import coding
from rollbook.plans.students import first_cohort_entry, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import Source, Tables
from rollbook.storage import create_temp_folder
from rollbook.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    write_stream_to_table,
    table_path,
)

# A posting is late if its activity date is more than this long after its effective date.
LATENESS_THRESHOLD = "INTERVAL 168 HOURS"


def stream_veteran_roster(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Add each student to the roster once, when their first exemption or veteran code arrives.

    The stream's table stores every veteran found, and each run appends those who are students to
    ``<output>/roster``. A veteran who becomes a student later is therefore added by a later run.
    """
    tables = Tables(spark, source)
    output = output or create_temp_folder(spark, "roster")
    streams = [
        tables.stream("account_txns", coding.grants_exemption(rules)),
        tables.stream("person_codes", coding.is_veteran_code(rules)),
    ]
    deduplicated_df = deduplicate_stream(
        union_all(stream_df.select(PERSON) for stream_df in streams)
    )
    veterans_df = write_stream_to_table(deduplicated_df, output)
    students_df = collect_student_facts(tables, [first_cohort_entry()]).select(
        PERSON, "listing.study_id"
    )
    roster_table = StoredTable(spark, f"{output}/roster", students_df.schema)
    unmatched_df = veterans_df.join(roster_table.read(), PERSON, "left_anti")
    roster_table.apply(
        unmatched_df.join(students_df, PERSON), len(roster_table.batches())
    )
    return roster_table.read()


def stream_exemption_daily_totals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily totals of veteran exemptions, handling late and duplicate postings."""
    output = output or create_temp_folder(spark, "daily-totals")
    is_dated_exemption = coding.is_exemption(rules) & isnotnull("effective_date")
    exemptions_df = Tables(spark, source).stream("account_txns", is_dated_exemption)
    postings_df = exemptions_df.selectExpr(
        "txn_id",
        "date(effective_date) AS effective_day",
        "amount",
        f"activity_date > effective_date + {LATENESS_THRESHOLD} AS is_late",
    )
    totals_table = StoredTable(
        spark,
        table_path(output),
        _aggregate_daily_totals(postings_df).schema,
        ["effective_day"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return totals_table.apply(
            _merge_daily_totals(totals_table.read(), _aggregate_daily_totals(batch_df)),
            batch_id,
        )

    process_available_batches(deduplicate_stream(postings_df), output, write_batch)
    return totals_table.read()


def _aggregate_daily_totals(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy("effective_day").agg(
        count("*").alias("postings"),
        total("amount", col("amount") > 0).alias("granted"),
        total("amount").alias("net_amount"),
        count_if("is_late").alias("late_postings"),
    )


def _merge_daily_totals(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Add increments to the existing totals and return only the days with new postings."""
    day_field, *measures = increments_df.schema
    sums = [F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures]
    combined_df = union_all(
        [existing_df, increments_df.withColumn("changed", lit(True))]
    )
    return (
        combined_df.groupBy(day_field.name)
        .agg(*sums, F.max("changed").alias("changed"))
        .filter("changed")
    )


def stream_certified_exemptions(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Join exemptions to benefit certifications by person and term, regardless of arrival order.

    Both sides are buffered in the stored table ``<output>/seen``, because a stream-stream join
    would keep all postings of a catch-all account in one task's state indefinitely. The table is
    sorted by term, and each batch reads only the terms and persons that it contains.
    """
    tables = Tables(spark, source)
    output = output or create_temp_folder(spark, "certified")
    exemptions_df = tables.stream("account_txns", coding.grants_exemption(rules))
    certifications_df = tables.stream("person_codes", coding.is_certification(rules))
    streams = [
        exemptions_df.select(PERSON, "term_code", "txn_id", "amount"),
        certifications_df.selectExpr(PERSON, "term_code", "code AS cert_code"),
    ]
    deduplicated_df = deduplicate_stream(
        union_all(streams).filter("term_code IS NOT NULL")
    )
    buffer_table = StoredTable(
        spark, f"{output}/seen", deduplicated_df.schema, order=["term_code", PERSON]
    )
    schema = deduplicated_df.select(
        "txn_id", "cert_code", PERSON, "term_code", "amount"
    ).schema
    matches_table = StoredTable(spark, table_path(output), schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        was_read = buffer_table.apply(batch_df, batch_id)
        old_df = buffer_table.read(before=batch_id)
        new_df = buffer_table.changes(batch_id)
        for column in buffer_table.order if batch_id else ():
            old_df = build_key_prefilter(new_df.select(column).distinct(), column)(
                old_df
            )
        matches_table.apply(
            _match_certifications(new_df, old_df.union(new_df)).union(
                _match_certifications(old_df, new_df)
            ),
            batch_id,
        )
        return was_read

    process_available_batches(deduplicated_df, output, write_batch)
    return matches_table.read()


def _match_certifications(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the exemptions in ``left_df`` to the certifications in ``right_df``."""
    join_keys = [PERSON, "term_code"]
    exemptions_df = left_df.filter("txn_id IS NOT NULL").drop("cert_code")
    certifications_df = right_df.filter("cert_code IS NOT NULL").select(
        *join_keys, "cert_code"
    )
    return salted_join(exemptions_df, certifications_df, join_keys, "inner")

"""Streaming jobs that maintain each person's latest contact details and race flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from rollbook.functions.codes import presence_flag
from rollbook.operators.facts import aggregate_facts
from rollbook.operators.history import get_latest_records
from rollbook.plans import coding, picks
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import create_temp_folder
from rollbook.streaming.runner import write_stream_to_table


def stream_latest_addresses(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Upsert each person's latest permanent and mailing addresses."""
    key = [PERSON, "addr_type"]
    type_filter = col("addr_type").isin(rules.permanent_address, rules.mailing_address)
    addresses_df = Tables(spark, source).stream("addresses", type_filter)
    latest_df = get_latest_records(
        addresses_df, key, picks.apply_null_ordering(rules, picks.ADDRESS_ORDER)
    )
    return write_stream_to_table(
        latest_df, output or create_temp_folder(spark, "addresses"), key
    )


def stream_student_emails(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Upsert each student's campus and preferred email addresses."""
    tables = Tables(spark, source)
    facts = [
        picks.campus_email_selector(rules).fact(),
        picks.preferred_email(rules).fact(),
    ]
    emails_df = aggregate_facts(tables.stream, PERSON, facts).select(
        PERSON, *(lower(f"{fact.name}.email").alias(fact.name) for fact in facts)
    )
    student_emails_df = emails_df.join(
        collect_student_facts(tables).select(PERSON), PERSON
    )
    return write_stream_to_table(
        student_emails_df, output or create_temp_folder(spark, "emails"), [PERSON]
    )


def stream_race_flags(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Pivot race codes into flag columns and upsert one row per person."""
    tables = Tables(spark, source)
    races = coding.Races(rules)
    person_races_df = races.with_labels(
        aggregate_facts(tables.stream, PERSON, [races.fact()]), tables
    )
    flags_df = person_races_df.select(
        PERSON,
        *(
            presence_flag(races.description(code)).alias(name)
            for code, name in coding.race_column_names(rules).items()
        ),
        races.count().alias("race_count"),
    )
    return write_stream_to_table(
        flags_df, output or create_temp_folder(spark, "races"), [PERSON]
    )

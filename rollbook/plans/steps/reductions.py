"""Per-person steps: deduplicate, pivot and count codes, rank records and select the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.text import is_unsuppressed
from rollbook.operators.history import get_latest_records, get_latest_by_type
from rollbook.operators.joins import attach
from rollbook.operators.ranking import number_rows
from rollbook.operators.reshape import count_codes, pivot_codes
from rollbook.plans import coding, picks
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def distinct_races(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's distinct race codes."""
    return _read_race_codes(Tables(spark, source)).select(PERSON, "code").distinct()


def race_descriptions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each person's race descriptions into one column per code."""
    tables = Tables(spark, source)
    labeled_codes = attach(
        _read_race_codes(tables), tables.read("code_labels"), ["code_type", "code"]
    )
    return pivot_codes(
        labeled_codes, PERSON, "code", "description", coding.race_column_names(rules)
    )


def race_counts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count how many of the five races each person with a race entry reports."""
    race_codes = _read_race_codes(Tables(spark, source))
    return count_codes(race_codes, PERSON, "code", rules.races, "race_count")


def visa_history_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each person's visas, latest first."""
    visas = (
        Tables(spark, source).read("visas").select(PERSON, *picks.VISA_ORDER.columns)
    )
    return number_rows(visas, [PERSON], picks.VISA_ORDER.sort_order(), "recency_rank")


def latest_visas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest visa."""
    return get_latest_records(
        Tables(spark, source).read("visas"), [PERSON], picks.VISA_ORDER
    )


def latest_preferred_emails(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's latest active, preferred email address."""
    selector = picks.preferred_email(rules)
    return get_latest_records(
        Tables(spark, source).read(selector.table, selector.eligible),
        [PERSON],
        selector.recency,
    )


def phones_side_by_side(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each person's latest listed local and permanent phones into one row."""
    is_listed = is_unsuppressed("unlisted_ind", rules.listed_phone)
    phones = Tables(spark, source).read("phones", is_listed)
    phone_types = {"local": rules.local_phone, "permanent": rules.permanent_phone}
    return get_latest_by_type(
        phones, PERSON, "phone_type", phone_types, picks.PHONE_ORDER
    )


def _read_race_codes(tables: Tables) -> DataFrame:
    return tables.read("person_codes", col("code_type") == coding.RACE)

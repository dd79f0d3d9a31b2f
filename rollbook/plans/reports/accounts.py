"""Ledger and veteran reports. The ledger is the largest and most skewed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rollbook.functions.codes import fill_null
from rollbook.functions.money import TOTAL_TYPE, total
from rollbook.operators.history import RecencyOrder, get_latest_records
from rollbook.operators.joins import union_all
from rollbook.plans import coding
from rollbook.plans.ledger import read_distinct_transactions
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def latest_account_posting(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's latest posting and posting count. Null dates rank last.

    Duplicates do not affect a maximum, so the latest posting is aggregated map-side. Only the
    person and transaction IDs are shuffled per row, to deduplicate postings for the count.
    """
    tables = Tables(spark, source)
    recency = RecencyOrder(
        "activity_date", ["txn_id", "detail_code", "amount", "term_code"], False
    )
    latest_df = get_latest_records(tables.read("account_txns"), [PERSON], recency)
    counts_df = (
        read_distinct_transactions(tables, PERSON)
        .groupBy(PERSON)
        .agg(count("*").alias("postings"))
    )
    return latest_df.join(counts_df, PERSON).select(
        PERSON, *recency.ties, recency.by, "postings"
    )


def veteran_evidence(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List all veterans, including those outside the cohort, with the evidence for their status."""
    tables = Tables(spark, source)
    exemptions_df = tables.read("account_txns", coding.grants_exemption(rules)).select(
        PERSON, "activity_date", lit(True).alias("by_exemption")
    )
    codes_df = tables.read("person_codes", coding.is_veteran_code(rules)).select(
        PERSON,
        "activity_date",
        coding.is_certification(rules).alias("by_certification"),
        coding.is_veteran_attribute(rules).alias("by_attribute"),
    )
    evidence_columns = ("by_exemption", "by_certification", "by_attribute")
    by_person = union_all([exemptions_df, codes_df]).groupBy(PERSON)
    return by_person.agg(
        *(fill_null(F.max(column), False).alias(column) for column in evidence_columns),
        F.min("activity_date").alias("first_seen"),
        F.max("activity_date").alias("last_seen"),
    )


def veteran_exemptions_by_term(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate veteran exemptions by term, with first-time recipient counts and a running total.

    Both windows run over aggregated data, so each window partition has at most one row per term.
    """
    is_term_exemption = coding.is_exemption(rules) & (col("term_code") != "")
    amount = col("amount")
    exemptions_df = read_distinct_transactions(
        Tables(spark, source), PERSON, "term_code", "amount", where=is_term_exemption
    )
    person_terms_df = exemptions_df.groupBy(PERSON, "term_code").agg(
        count("*").alias("postings"),
        total(amount, amount > 0).alias("granted"),
        total(amount, amount < 0).alias("reversed"),
    )
    is_recipient = col("granted") > 0
    running_term_count = count_if(is_recipient).over(
        Window.partitionBy(PERSON).orderBy("term_code")
    )
    term_totals_df = (
        person_terms_df.withColumn("is_new", is_recipient & (running_term_count == 1))
        .groupBy("term_code")
        .agg(
            F.sum("postings").alias("postings"),
            count_if(is_recipient).alias("recipients"),
            count_if("is_new").alias("new_recipients"),
            total("granted").alias("granted"),
            total("reversed").alias("reversed"),
        )
    )
    running_net = F.sum(col("granted") + col("reversed")).over(
        Window.orderBy("term_code")
    )
    return term_totals_df.withColumn("running_net", running_net.cast(TOTAL_TYPE))

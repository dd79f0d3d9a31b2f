"""Consistency checks for student records that follow the rules but conflict with other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, struct

from rollbook.functions.codes import true_condition_names, fill_null
from rollbook.functions.money import total
from rollbook.functions.text import digits, is_valid_number
from rollbook.operators.facts import Fact, any_row
from rollbook.operators.joins import attach
from rollbook.operators.reshape import explode_rows
from rollbook.plans import coding, picks
from rollbook.plans.ledger import read_distinct_transactions
from rollbook.plans.students import bio_facts, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def citizenship_conflicts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List students with conflicting visa and citizenship data or undetected permanent residency."""
    is_qualifying_visa = coding.is_permanent_resident_visa(
        struct("visa_type", "expire_date"), rules
    )
    facts = [
        picks.visa_selector(rules).fact(),
        Fact("any_qualifies", "visas", is_qualifying_visa),
    ]
    students = collect_student_facts(
        Tables(spark, source), [*facts, *bio_facts("citizen_code")]
    )

    visa = col("visa")
    citizen_code = col("citizen_code")
    is_resident = coding.is_permanent_resident_visa(visa, rules)
    is_resident_visa_type = visa["visa_type"] == rules.resident_visa
    conflicts = {
        "citizen_with_resident_visa": is_resident & (citizen_code == rules.citizen),
        "resident_visa_hidden": ~is_resident & col("any_qualifies"),
        "resident_visa_undated": is_resident_visa_type & visa["expire_date"].isNull(),
        "noncitizen_without_visa": (citizen_code == rules.noncitizen) & visa.isNull(),
    }
    return students.select(
        PERSON, explode(true_condition_names(conflicts)).alias("conflict")
    )


def veteran_reversed_exemptions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find students flagged as veterans by exemptions that were reversed in full.

    ``other_evidence`` indicates whether a certification or attribute still supports the flag.
    """
    tables = Tables(spark, source)
    exemptions = read_distinct_transactions(
        tables, PERSON, "amount", where=coding.is_exemption(rules)
    )
    balances = exemptions.groupBy(PERSON).agg(
        total("amount", col("amount") > 0).alias("granted"),
        total("amount").alias("net_amount"),
    )
    has_veteran_code = any_row("coded", "person_codes", coding.is_veteran_code(rules))
    return (
        balances.filter("granted > 0 AND net_amount <= 0")
        .join(collect_student_facts(tables, [has_veteran_code]), PERSON)
        .select(
            PERSON, "granted", "net_amount", isnotnull("coded").alias("other_evidence")
        )
    )


def unlisted_phone_exposure(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find phone numbers that would be submitted although another row marks them as unlisted."""
    tables = Tables(spark, source)
    selectors = {
        rules.local_phone: picks.local_phone(rules),
        rules.permanent_phone: picks.permanent_phone(rules),
    }
    numbers = explode_rows(
        {
            "phone_type": phone_type,
            "number": digits(f"{s.name}.area_code", f"{s.name}.phone_number"),
        }
        for phone_type, s in selectors.items()
    )
    submitted = collect_student_facts(
        tables, [s.fact() for s in selectors.values()]
    ).select(PERSON, numbers)

    unlisted_rows = tables.read("phones", col("unlisted_ind") == rules.unlisted_phone)
    unlisted_numbers = unlisted_rows.select(
        PERSON, digits("area_code", "phone_number").alias("number")
    )
    unlisted_numbers = unlisted_numbers.filter(is_valid_number("number", 10)).distinct()
    # Aggregate before joining to avoid many-to-many fan-out on widely shared numbers.
    exposed = attach(
        submitted, unlisted_numbers.groupBy("number").count(), ["number"], "inner"
    )
    return exposed.join(
        unlisted_numbers.withColumn("own", lit(1)), [PERSON, "number"], "left"
    ).select(
        PERSON,
        "phone_type",
        isnotnull("own").alias("marked_by_self"),
        (col("count") - fill_null("own", 0)).alias("other_persons"),
    )

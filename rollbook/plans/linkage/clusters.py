"""Cluster persons who are transitively linked by shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from rollbook.functions.codes import fill_null
from rollbook.operators.components import connected_components
from rollbook.operators.joins import union_all, union_keys
from rollbook.plans import picks
from rollbook.plans.linkage import identifiers
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables


def duplicate_person_clusters(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster ids that share an SSN or email address, so that no individual is reported twice."""
    tables = Tables(spark, source)
    persons = union_keys(map(tables.raw, ("person_bio", "emails")), PERSON)
    person_identifiers = union_all(
        [identifiers.extract_ssns(tables), identifiers.extract_emails(tables)]
    )
    return _assign_clusters(persons, person_identifiers, rules, "cluster")


def household_clusters(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster persons who share, or once shared, a permanent address or a listed phone number."""
    tables = Tables(spark, source)
    persons = union_keys(map(tables.raw, ("addresses", "phones")), PERSON)
    addresses = identifiers.extract_addresses(
        tables, picks.permanent_address(rules).eligible
    )
    phones = identifiers.extract_phone_numbers(
        tables, picks.permanent_phone(rules).eligible
    )
    return _assign_clusters(persons, union_all([addresses, phones]), rules, "household")


def _assign_clusters(
    persons: DataFrame, person_identifiers: DataFrame, rules: Rules, prefix: str
) -> DataFrame:
    """Assign each person a cluster id (the minimum member id) and size, including singletons."""
    shared = identifiers.find_shared_identifiers(person_identifiers, rules.max_holders)
    components = connected_components(
        shared.selectExpr("holders[0]", "explode(holders)")
    )
    return persons.join(
        components.withColumnRenamed("node", PERSON), PERSON, "left"
    ).select(
        PERSON,
        coalesce("component", PERSON).alias(f"{prefix}_id"),
        fill_null("size", 1).alias(f"{prefix}_size"),
    )

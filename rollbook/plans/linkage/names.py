"""Fuzzy matching of person names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from rollbook.functions.text import normalize_text
from rollbook.operators.joins import attach
from rollbook.operators.reshape import explode_rows
from rollbook.operators.similarity import find_two_part_fuzzy_pairs, find_fuzzy_pairs
from rollbook.plans.students import is_current_name
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize

MAX_NAME_EDITS = 2


def duplicate_person_pairs(
    spark: SparkSession, source: Source, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find all id pairs with the same birth date, one exact name match and one fuzzy name match."""
    tables = Tables(spark, source)
    names = tables.read("person_names", is_current_name()).select(
        PERSON,
        normalize_text("first_name").alias("first_name"),
        normalize_text("last_name").alias("last_name"),
    )
    birth_date_blocks = tables.read("person_bio", isnotnull("birth_date")).selectExpr(
        PERSON, "date(birth_date) AS block", f"struct({PERSON}, ssn) AS member"
    )
    persons = materialize(
        attach(names.dropna().distinct(), birth_date_blocks, [PERSON], "inner"), "names"
    )
    pairs = find_name_matches(persons, max_edits).selectExpr(
        f"least(a.{PERSON}, b.{PERSON}) AS person_a",
        f"greatest(a.{PERSON}, b.{PERSON}) AS person_b",
        "edits",
        "coalesce(a.ssn = b.ssn, false) AS same_ssn",
    )
    return (
        pairs.filter("person_a != person_b")
        .groupBy("person_a", "person_b")
        .agg(F.min("edits").alias("edits"), F.max("same_ssn").alias("same_ssn"))
    )


def find_name_matches(persons: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs in each block where one name is equal and the other is within ``max_edits``.

    Expects distinct rows of ``block``, ``member``, ``first_name`` and ``last_name``. The output
    has the same format as :func:`find_fuzzy_pairs`.
    """
    column_pairs = [("first_name", "last_name"), ("last_name", "first_name")]
    blocked_names = explode_rows(
        {
            "block": expr(
                f"struct(block, {index} AS reading, {exact_col} AS equal_name)"
            ),
            "text": col(fuzzy_col),
        }
        for index, (exact_col, fuzzy_col) in enumerate(column_pairs)
    )
    return find_fuzzy_pairs(persons.select(blocked_names, "member"), max_edits)


def find_fuzzy_name_matches(persons: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs in each block where the first and last names are each within ``max_edits``.

    Expects the same input as :func:`find_name_matches`. Returns the members ``a`` and ``b`` in
    either order, and may return duplicate pairs.
    """
    members = persons.selectExpr(
        "block", "first_name AS head", "last_name AS tail", "member"
    )
    return find_two_part_fuzzy_pairs(members, max_edits)

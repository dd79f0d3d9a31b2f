"""Value-level checks for unmapped codes and malformed identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.functions.text import is_blank, concat_text, is_full_match
from rollbook.operators.joins import attach, union_all
from rollbook.operators.reshape import explode_rows
from rollbook.plans import coding
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables

# Regex patterns that a valid value must match in full.
FORMATS = {
    "ssn": "[0-9]{9}",
    "zip": "[0-9]{5}(-[0-9]{4})?",
    "phone": "[0-9]{10}",
    "email": r"[^@ \t\r\n]+@[^@ \t\r\n]+",
}


def unmapped_code_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report row and person counts for local codes with no mapping rule or description."""
    tables = Tables(spark, source)
    residency_codes = (*rules.in_state, *rules.out_of_state)
    races_df = tables.read("person_codes", col("code_type") == coding.RACE)
    unmapped_dfs = [
        _find_unmapped_codes(
            tables.read("person_bio"),
            sex=col("sex").isin(rules.male, rules.female),
            marital_code=col("marital_code").isin(rules.single, rules.married),
            citizen_code=coding.stated_citizenship("citizen_code", rules).isNotNull(),
            ethnicity_code=coding.hispanic_flag("ethnicity_code", rules).isNotNull(),
        ),
        _find_unmapped_codes(
            tables.read("student_terms"),
            residency_code=col("residency_code").isin(*residency_codes),
        ),
    ]
    lookup_key_dfs = [
        _select_non_null_values(
            tables.read("high_schools"), "school_code", "school_code"
        ),
        _select_non_null_values(races_df, "race_code", "code"),
    ]
    labeled_df = _read_labeled_codes(tables, rules)
    unlabeled_df = attach(
        union_all(lookup_key_dfs), labeled_df, ["field", "raw_value"], "left_anti"
    )
    return (
        union_all([*unmapped_dfs, unlabeled_df])
        .groupBy("field", "raw_value")
        .agg(count("*").alias("row_count"), count_distinct(PERSON).alias("persons"))
    )


def _find_unmapped_codes(df: DataFrame, **mapped_conditions: Column) -> DataFrame:
    unmapped_values = explode_rows(
        {"field": name, "raw_value": when(~is_mapped, col(name))}
        for name, is_mapped in mapped_conditions.items()
    )
    return df.select(PERSON, unmapped_values).filter("raw_value IS NOT NULL")


def _read_labeled_codes(tables: Tables, rules: Rules) -> DataFrame:
    is_school = col("code_type") == coding.SCHOOL
    is_valid_label = (
        is_school | coding.is_code(coding.RACE, *rules.race_codes)
    ) & ~is_blank("description")
    field = when(is_school, "school_code").otherwise("race_code")
    labels_df = tables.read("code_labels", is_valid_label)
    return labels_df.select(field.alias("field"), col("code").alias("raw_value"))


def identifier_format_check(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find persons with a malformed SSN, ZIP code, phone number or email address.

    Only distinct counts are returned, so the values themselves are not exposed.
    """
    tables = Tables(spark, source)
    is_domestic = is_blank("nation_code") | (col("nation_code") == rules.home_nation)
    field_sources = {
        "ssn": (tables.read("person_bio"), "ssn"),
        "zip": (tables.read("addresses", is_domestic), "zip"),
        "phone": (tables.read("phones"), concat_text("area_code", "phone_number")),
        "email": (tables.read("emails"), "email"),
    }
    values_df = union_all(
        _select_non_null_values(df, field, value).withColumn(
            "good", is_full_match("raw_value", FORMATS[field])
        )
        for field, (df, value) in field_sources.items()
    )
    return (
        values_df.distinct()
        .groupBy("field", PERSON)
        .agg(
            expr("count_if(NOT good) AS bad_values"),
            count_if("good").alias("good_values"),
        )
        .filter("bad_values > 0")
    )


def _select_non_null_values(
    df: DataFrame, field: str, value: ColumnOrName
) -> DataFrame:
    values_df = df.select(
        PERSON, lit(field).alias("field"), as_column(value).alias("raw_value")
    )
    return values_df.filter("raw_value IS NOT NULL")

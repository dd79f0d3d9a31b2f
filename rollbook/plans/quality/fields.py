"""Column profiles of the extract. All records are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField

from rollbook.functions.codes import fill_null
from rollbook.operators.profile import profile_columns
from rollbook.plans.coding import MISSING, UNMAPPED
from rollbook.plans.extract import sections
from rollbook.plans.extract.parts import student_fields
from rollbook.plans.extract.record import build_extract
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.tables import Source, Tables

CODED_FIELDS = [
    "Sex",
    "MaritialStatus",
    "CitizenStatus",
    "VeteranStatus",
    "HighSchoolType",
    "GraduationYear",
    "Ethnicity",
    *sections.RACE_FLAGS,
    "ResidentofState",
]


def extract_field_completeness(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the null, missing and unmapped counts and the maximum length of each field."""
    extract_df = build_extract(spark, source, rules)
    positions = {
        name: position for position, name in enumerate(extract_df.columns, start=1)
    }

    def build_metrics(field: StructField) -> dict[str, str]:
        def count_code(code: int) -> str:
            return (
                f"count_if({field.name} = {code})"
                if field.dataType == IntegerType()
                else "0L"
            )

        return {
            "field_no": str(positions[field.name]),
            "field": f"'{field.name}'",
            "records": "count(*)",
            "null_count": f"count(*) - count({field.name})",
            "missing_count": count_code(MISSING),
            "unmapped_count": count_code(UNMAPPED),
            "max_length": f"max(length(string({field.name})))",
        }

    return profile_columns(extract_df, build_metrics)


def extract_code_frequencies(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the frequency distribution of each coded field for review."""
    coded_section = sections.combine_sections(
        sections.biography_section(rules), sections.coded_status_section(rules)
    )
    # A student's records differ only by name, so weight by name count instead of joining names.
    fields_df = student_fields(Tables(spark, source), coded_section, "current_names")
    unpivoted_df = fields_df.unpivot("current_names", CODED_FIELDS, "field", "code")
    counts_df = unpivoted_df.groupBy("field", "code").agg(
        F.sum("current_names").alias("records")
    )
    # Window partitions stay small: each field has only a few codes, or one per year.
    total_records = F.sum("records").over(Window.partitionBy("field"))
    return counts_df.select(
        "field",
        fill_null(col("code").cast("string"), "blank").alias("code"),
        "records",
        (col("records") / total_records).alias("share"),
    )

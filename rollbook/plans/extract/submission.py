"""Jobs that write submission files for the recipient.

Each job writes to fixed subdirectories of ``output`` and overwrites them on rerun, so an
interrupted run can safely be retried. If ``output`` is omitted, files go to a temporary directory
that lasts for the lifetime of the application, which is useful for dry runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rollbook.functions.dates import is_known_before
from rollbook.operators.joins import union_all
from rollbook.operators.layout import apply_layout, layout_schema
from rollbook.operators.reshape import diff_structs
from rollbook.plans.extract import record, sections
from rollbook.plans.extract.audit import detect_issues
from rollbook.plans.extract.layout import STUDENT_ID, record_layout
from rollbook.plans.extract.parts import student_fields
from rollbook.plans.students import collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.delimited import SubmissionError, read_records, write_records
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize, get_overwrite_writer, create_temp_folder


def submission_csv_export(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the extract to ``<output>/submission`` and return the records read back from it."""
    submission_path = f"{output or create_temp_folder(spark, 'export')}/submission"
    extract = record.build_extract(spark, source, rules)
    write_records(extract, submission_path)
    return record.encode_extract(read_records(spark, submission_path, extract.schema))


def validated_submission(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Submit valid records and quarantine the records of students with any issue.

    Valid records go to ``<output>/accepted``. Quarantined records are written in full, with their
    issues, to the Parquet table ``<output>/quarantine``. Both outputs are read back to build the
    result, which has one row per student.
    """
    output = output or create_temp_folder(spark, "validation")
    accepted_path = f"{output}/accepted"
    quarantine_path = f"{output}/quarantine"
    tables = Tables(spark, source)
    layout = record_layout(rules)
    fields = student_fields(
        tables, sections.full_record_section(rules), "current_names"
    )
    audited = fields.withColumn("issues", detect_issues())
    records = materialize(
        record.with_names(audited, record.name_fields(tables)), "records"
    )

    is_valid = size("issues") == 0
    accepted_count = write_records(
        apply_layout(records.filter(is_valid), layout), accepted_path
    )
    invalid_records = apply_layout(records.filter(~is_valid), layout, "issues")
    get_overwrite_writer(invalid_records, quarantine_path).save(format="parquet")

    quarantined = spark.read.schema(invalid_records.schema).parquet(quarantine_path)
    written_count = accepted_count + quarantined.count()
    expected_count = records.count()
    if written_count != expected_count:
        raise SubmissionError(
            f"{written_count} of {expected_count} records were accepted or held"
        )

    accepted = read_records(spark, accepted_path, layout_schema(layout))
    statuses = [
        accepted.selectExpr(STUDENT_ID, "'accepted' AS status"),
        quarantined.selectExpr(
            STUDENT_ID, "'held' AS status", "array_join(issues, ',') AS issues"
        ),
    ]
    record_counts = union_all(statuses).groupBy(STUDENT_ID, "status", "issues").count()
    return record_counts.selectExpr(STUDENT_ID, "status", "count AS records", "issues")


def extract_resubmission_changes(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    census_date: date = record.DEFAULT_CENSUS_DATE,
) -> DataFrame:
    """List the fields that changed since the submission for a census date.

    Updated records for the affected students are written to ``<output>/corrections``.
    """
    tables = Tables(spark, source)
    changed = materialize(_find_changed_students(tables, rules, census_date), "changes")
    corrections = record.with_names(
        changed.select(PERSON, "new.*"), record.name_fields(tables)
    )
    corrections_path = (
        f"{output or create_temp_folder(spark, 'resubmission')}/corrections"
    )
    write_records(apply_layout(corrections, record_layout(rules)), corrections_path)
    return diff_structs(changed, PERSON, "old", "new").withColumnRenamed(
        PERSON, STUDENT_ID
    )


def _find_changed_students(
    tables: Tables, rules: Rules, census_date: date
) -> DataFrame:
    """Return students whose record changed, with its fields in the ``old`` and ``new`` structs.

    Each history fact is aggregated twice in a single pass: once over all rows and once as of the
    census date. This avoids building two extracts and joining them.
    """
    section = sections.full_record_section(rules)
    known_at_census = is_known_before("activity_date", census_date)
    history_facts = [
        fact for fact in section.facts if fact.table in record.HISTORY_TABLES
    ]
    census_facts = [
        fact.among(known_at_census, f"earlier_{fact.name}") for fact in history_facts
    ]

    current = section.add_as_struct(
        collect_student_facts(tables, [*section.facts, *census_facts]), tables, "new"
    )
    as_of_census = current.withColumns(
        {fact.name: col(f"earlier_{fact.name}") for fact in history_facts}
    )
    versions = section.add_as_struct(as_of_census, tables, "old")
    return versions.filter("old != new").select(PERSON, "old", "new")

"""The declared schemas of the twelve source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERSON = "person_id"

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "study_cohort": _build_schema(list_no=_LONG, person_id=_LONG, study_id=_LONG),
    "person_names": _build_schema(
        person_id=_LONG,
        first_name=_TEXT,
        middle_name=_TEXT,
        last_name=_TEXT,
        change_ind=_TEXT,
        activity_date=_TIME,
    ),
    "person_bio": _build_schema(
        person_id=_LONG,
        name_suffix=_TEXT,
        ssn=_TEXT,
        birth_date=_TIME,
        sex=_TEXT,
        marital_code=_TEXT,
        citizen_code=_TEXT,
        citizen_ind=_TEXT,
        ethnicity_code=_TEXT,
    ),
    "visas": _build_schema(
        person_id=_LONG,
        seq_no=_LONG,
        visa_type=_TEXT,
        expire_date=_TIME,
        activity_date=_TIME,
    ),
    "account_txns": _build_schema(
        txn_id=_LONG,
        person_id=_LONG,
        detail_code=_TEXT,
        amount=_MONEY,
        term_code=_TEXT,
        effective_date=_TIME,
        activity_date=_TIME,
    ),
    "person_codes": _build_schema(
        person_id=_LONG,
        code_type=_TEXT,
        code=_TEXT,
        term_code=_TEXT,
        activity_date=_TIME,
    ),
    "code_labels": _build_schema(code_type=_TEXT, code=_TEXT, description=_TEXT),
    "high_schools": _build_schema(
        person_id=_LONG,
        school_code=_TEXT,
        graduation_date=_TIME,
        diploma_code=_TEXT,
        admit_code=_TEXT,
        activity_date=_TIME,
    ),
    "student_terms": _build_schema(
        person_id=_LONG, term_code=_TEXT, residency_code=_TEXT, activity_date=_TIME
    ),
    "addresses": _build_schema(
        person_id=_LONG,
        addr_type=_TEXT,
        seq_no=_LONG,
        line1=_TEXT,
        line2=_TEXT,
        line3=_TEXT,
        city=_TEXT,
        state_code=_TEXT,
        zip=_TEXT,
        county_code=_TEXT,
        nation_code=_TEXT,
        activity_date=_TIME,
    ),
    "phones": _build_schema(
        person_id=_LONG,
        phone_type=_TEXT,
        seq_no=_LONG,
        area_code=_TEXT,
        phone_number=_TEXT,
        unlisted_ind=_TEXT,
        phone_ext=_TEXT,
        country_code=_TEXT,
        activity_date=_TIME,
    ),
    "emails": _build_schema(
        person_id=_LONG,
        email=_TEXT,
        status_ind=_TEXT,
        preferred_ind=_TEXT,
        activity_date=_TIME,
    ),
}


def get_tables_with_column(column: str) -> list[str]:
    """Return the names of the source tables that contain the column."""
    return [name for name, schema in SCHEMAS.items() if column in schema.names]


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of the schema's string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]

"""The record layout required by the recipient's file specification."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType

from rollbook.operators.layout import Field, blank_field, constant_field, source_field
from rollbook.plans.coding import MISSING, PHONE_TYPE
from rollbook.rules import Rules
from rollbook.sources.schemas import PERSON

STUDENT_ID = "StudentID"

# Maps each name field to its source column in person_names.
NAME_FIELDS = {
    "Firstname": "first_name",
    "Middlename": "middle_name",
    "Lastname": "last_name",
}


def record_layout(rules: Rules) -> list[Field]:
    """Return the 80 fields in order. Names match the recipient's spec, including misspellings."""
    return [
        constant_field("FileSpecVers", rules.file_spec_version),
        constant_field("InstituteID", rules.institution_id),
        source_field("StudyID", LongType()),
        source_field(STUDENT_ID, LongType(), PERSON),
        *_text_fields(*NAME_FIELDS, "Suffix_", "SSN"),
        *_coded_fields("DOB_month", "DOB_day", "DOB_year", "Sex", "MaritialStatus"),
        *_blank_fields("MaidenName", "SpouseFname", "SpouseMname", "SpouseLname"),
        *_coded_fields(
            "CitizenStatus", "VeteranStatus", "HighSchoolType", "GraduationYear"
        ),
        *_coded_fields(
            "Ethnicity", "white", "black", "asian", "americanindian", "nativehaw"
        ),
        *_text_fields("PermLine1", "PermLine2", "PermCity", "PermState"),
        *_text_fields("SPRADDR_ZIP", "SPRADDR_NATN_CODE"),
        *_coded_fields("ResidentofState"),
        *_text_fields("MailLine1", "MailLine2", "MailCity", "MailState", "MailZip"),
        *_text_fields("Phone1Number"),
        constant_field("Phone1Type", PHONE_TYPE),
        *_text_fields("Phone2Number"),
        constant_field("Phone2Type", PHONE_TYPE),
        *_text_fields("CAMPUSEMAILADDRESS", "PreferredEmailAddress"),
        *_blank_fields(
            "ParentFirstName", "ParentMiddleName", "ParentLastName", "ParentSuffix"
        ),
        *_blank_fields("ParentAddressLine1", "ParentAddressLine2", "ParentAddressCity"),
        *_blank_fields(
            "ParentAddressStateorProvince", "ParentAddressZip", "ParentCountry_ifnotUSA"
        ),
        *_blank_fields(
            "ParentEmail", "ParentPhone", "ParentCellPhone", "ParentInternationalPhone"
        ),
        *_blank_fields(
            "OtherContactFirstName", "OtherContactMiddleName", "OtherContactLastName"
        ),
        *_blank_fields("OtherContactSuffix"),
        constant_field("RelOtherContacttoStudent", MISSING),
        *_blank_fields(
            "OtherContactAddressLine1",
            "OtherContactAddressLine2",
            "OtherContactAddressCity",
        ),
        *_blank_fields(
            "OthContAddrStateorProvince",
            "OtherContactAddressZip",
            "OthConCountryifnotUSA",
        ),
        *_blank_fields("OtherContactEmail", "OtherPhone", "OtherCellPhone"),
        *_blank_fields("AdditionalContactFirstName", "AdditionalContactMiddleName"),
        *_blank_fields(
            "AdditionalContactLastName", "AdditionalContactSuffix", "AdditionalPhone"
        ),
        constant_field("RelAddlContacttoStudent", MISSING),
    ]


def _text_fields(*names: str) -> list[Field]:
    return [source_field(name, StringType()) for name in names]


def _coded_fields(*names: str) -> list[Field]:
    return [source_field(name, IntegerType()) for name in names]


def _blank_fields(*names: str) -> list[Field]:
    return [blank_field(name) for name in names]

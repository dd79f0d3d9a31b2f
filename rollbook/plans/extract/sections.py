"""Record sections, each defining its required facts and the fields derived from them.

Sections are declarative, so any number of them can be computed together in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, struct, when, year

from rollbook.functions.codes import classify, fill_null, presence_flag
from rollbook.functions.columns import alias_columns
from rollbook.functions.dates import date_parts
from rollbook.functions.text import concat_text
from rollbook.operators.facts import Fact, any_row
from rollbook.plans import coding, picks, students
from rollbook.rules import Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Tables

RACE_FLAGS = ("white", "black", "asian", "americanindian", "nativehaw")


@dataclass(frozen=True, eq=False)
class Section:
    """A group of record fields and the inputs needed to compute them.

    Attributes:
        facts: The facts to aggregate for each person.
        fields: Maps field names to expressions over the facts. A fact is null for a person with
            no source rows, so these expressions also supply the defaults.
        lookups: Transformations that add code descriptions to the aggregated facts.
    """

    facts: Sequence[Fact]
    fields: Mapping[str, Column]
    lookups: Sequence[Callable[[DataFrame, Tables], DataFrame]] = ()

    def evaluate(self, facts_df: DataFrame, tables: Tables, *facts: str) -> DataFrame:
        """Compute the fields from aggregated facts, keeping the person id and requested facts."""
        return self._labelled(facts_df, tables).select(
            PERSON, *alias_columns(self.fields), *facts
        )

    def add_as_struct(
        self, facts_df: DataFrame, tables: Tables, column_name: str
    ) -> DataFrame:
        """Add the section's fields to the aggregated facts as a single struct column."""
        fields_struct = struct(*alias_columns(self.fields)).alias(column_name)
        return self._labelled(facts_df, tables).select(*facts_df.columns, fields_struct)

    def _labelled(self, facts_df: DataFrame, tables: Tables) -> DataFrame:
        for lookup in self.lookups:
            facts_df = lookup(facts_df, tables)
        return facts_df


def combine_sections(*sections: Section) -> Section:
    """Combine the facts, fields and lookups of multiple sections into one section."""
    return Section(
        [fact for section in sections for fact in section.facts],
        {name: field for section in sections for name, field in section.fields.items()},
        [lookup for section in sections for lookup in section.lookups],
    )


def study_id() -> Section:
    """Define the study id field, the recipient's identifier for the student."""
    return Section(
        [students.first_cohort_entry()], {"StudyID": col("listing.study_id")}
    )


def biography_section(rules: Rules) -> Section:
    """Define the name suffix, SSN, birth date, sex and marital status fields."""
    bio = struct("name_suffix", "ssn", "birth_date", "sex", "marital_code")
    fields = {
        "Suffix_": col("bio.name_suffix"),
        "SSN": col("bio.ssn"),
        **date_parts("bio.birth_date", "DOB"),
        "Sex": coding.sex_status("bio.sex", rules),
        "MaritialStatus": coding.marital_status("bio.marital_code", rules),
    }
    return Section([Fact("bio", "person_bio", bio)], fields)


def citizenship(rules: Rules) -> Section:
    """Define citizenship: permanent resident if the latest visa qualifies, else by citizen code."""
    status = when(
        coding.is_permanent_resident_visa("visa", rules), coding.PERMANENT_RESIDENT
    )
    status = status.otherwise(coding.stated_citizenship("citizen_code", rules))
    facts = [picks.visa_selector(rules).fact(), *students.bio_facts("citizen_code")]
    return Section(facts, {"CitizenStatus": status})


def veteran(rules: Rules) -> Section:
    """Define veteran status: 1 if the ledger or person codes indicate it at any date, else 0."""
    facts = [
        any_row("veteran", "account_txns", coding.grants_exemption(rules)),
        any_row("veteran", "person_codes", coding.is_veteran_code(rules)),
    ]
    return Section(facts, {"VeteranStatus": fill_null(presence_flag("veteran"), 0)})


def high_school(rules: Rules) -> Section:
    """Define the high school completion type and year, both from the latest school record."""
    admit_code = col("school.admit_code")
    is_home_schooled = col("school.school_code") == rules.home_school
    completion_type = classify(
        [
            (admit_code.isin(*rules.graduated) & ~is_home_schooled, coding.DIPLOMA),
            (admit_code.isin(*rules.equivalency), coding.EQUIVALENCY),
            (is_home_schooled, coding.HOME_SCHOOLED),
            (col("school_name") != rules.unknown_school_name, coding.DIPLOMA),
        ],
        coding.MISSING,
    )
    fields = {
        "HighSchoolType": completion_type,
        "GraduationYear": year("school.graduation_date"),
    }
    lookup = partial(coding.with_school_name, school_code="school.school_code")
    return Section([picks.school_selector(rules).fact()], fields, [lookup])


def race_and_ethnicity(rules: Rules) -> Section:
    """The Hispanic indicator and the race flags; all null without a biographical record."""
    races = coding.Races(rules)
    fields = {"Ethnicity": coding.hispanic_flag("ethnicity_code", rules)}
    race_codes = {name: code for code, name in coding.race_column_names(rules).items()}
    for name in RACE_FLAGS:
        fields[name] = when(
            col("has_bio"), presence_flag(races.description(race_codes[name]))
        )
    facts = [students.has_bio(), *students.bio_facts("ethnicity_code"), races.fact()]
    return Section(facts, fields, [races.with_labels])


def residency(rules: Rules) -> Section:
    """Define the in-state residency status, based on the student's latest term."""
    status = coding.residency_status("residency.residency_code", rules)
    return Section(
        [picks.residency_selector(rules).fact()], {"ResidentofState": status}
    )


def permanent_address(rules: Rules) -> Section:
    """Define the permanent address fields, including the country code."""
    selector = picks.permanent_address(rules)
    return _address_section(
        selector, "Perm", SPRADDR_ZIP="zip", SPRADDR_NATN_CODE="nation_code"
    )


def mailing_address(rules: Rules) -> Section:
    """Define the mailing address fields, with no fallback to other address types."""
    return _address_section(picks.mailing_address(rules), "Mail", MailZip="zip")


def local_phone(rules: Rules) -> Section:
    """Define the ``Phone1`` fields from the local phone number."""
    return _build_phone_section(picks.local_phone(rules), "Phone1")


def permanent_phone(rules: Rules) -> Section:
    """Define the ``Phone2`` fields from the permanent phone number."""
    return _build_phone_section(picks.permanent_phone(rules), "Phone2")


def campus_email_section(rules: Rules) -> Section:
    """Define the lowercased campus email field."""
    return _build_email_section(
        picks.campus_email_selector(rules), "CAMPUSEMAILADDRESS"
    )


def preferred_email(rules: Rules) -> Section:
    """Define the lowercased preferred email field."""
    return _build_email_section(picks.preferred_email(rules), "PreferredEmailAddress")


def coded_status_section(rules: Rules) -> Section:
    """Combine the coded status sections derived from the history tables."""
    section_builders = (
        citizenship,
        veteran,
        high_school,
        race_and_ethnicity,
        residency,
    )
    return combine_sections(*(builder(rules) for builder in section_builders))


def contact_details(rules: Rules) -> Section:
    """Combine all address, phone and email sections."""
    return combine_sections(
        permanent_address(rules),
        mailing_address(rules),
        local_phone(rules),
        permanent_phone(rules),
        campus_email_section(rules),
        preferred_email(rules),
    )


def full_record_section(rules: Rules) -> Section:
    """Combine all fields derived from source data, except the student's id and name."""
    return combine_sections(
        study_id(),
        biography_section(rules),
        coded_status_section(rules),
        contact_details(rules),
    )


def _address_section(
    selector: picks.LatestRecordSelector, prefix: str, **extra_fields: str
) -> Section:
    address = col(selector.name)
    fields = {
        f"{prefix}Line1": address["line1"],
        f"{prefix}Line2": concat_text(address["line2"], address["line3"]),
        f"{prefix}City": address["city"],
        f"{prefix}State": address["state_code"],
        **{name: address[column] for name, column in extra_fields.items()},
    }
    return Section([selector.fact()], fields)


def _build_phone_section(selector: picks.LatestRecordSelector, prefix: str) -> Section:
    phone_number = concat_text(
        f"{selector.name}.area_code", f"{selector.name}.phone_number"
    )
    fields = {f"{prefix}Number": phone_number, f"{prefix}Type": lit(coding.PHONE_TYPE)}
    return Section([selector.fact()], fields)


def _build_email_section(
    selector: picks.LatestRecordSelector, field_name: str
) -> Section:
    return Section([selector.fact()], {field_name: lower(f"{selector.name}.email")})

"""Mappings and business rules for local codes, shared by the extract, checks and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, nullif, to_date, when

from rollbook.functions.codes import (
    CodeBitmask,
    classify,
    fill_null,
    map_codes,
    parse_integer,
)
from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.functions.dates import is_valid_after
from rollbook.operators.facts import Fact
from rollbook.operators.joins import attach
from rollbook.rules import Rules
from rollbook.sources.tables import Tables

# Output codes defined by the recipient.
MISSING, UNMAPPED = -1, -99
CITIZEN, PERMANENT_RESIDENT, NONCITIZEN = 1, 2, 3
DIPLOMA, EQUIVALENCY, HOME_SCHOOLED = 1, 2, 4
OUT_OF_STATE, IN_STATE = 0, 1
# Type code for both phone numbers. It is sent even if the number is missing.
PHONE_TYPE = 1

# Race category labels exactly as reported, including the trailing space in category 2.
RACE_CATEGORIES = {
    1: "White",
    2: "Black or African-American ",
    3: "Hispanic or Latino",
    4: "Asian",
    5: "American Indian or Alaskan Native",
    6: "International",
    7: "Unknown or Not Reported",
    8: "Native Hawaiian or Other Pacific Islander Only",
    9: "Two or More Races",
}

# The values of code_type in person_codes and code_labels.
RACE = "RACE"
VETERAN = "VETERAN"
ATTRIBUTE = "ATTRIBUTE"
SCHOOL = "SCHOOL"


def sex_status(sex: ColumnOrName, rules: Rules) -> Column:
    """Map the sex code to 0 for male, 1 for female, otherwise ``MISSING``."""
    return fill_null(map_codes(sex, {rules.male: 0, rules.female: 1}), MISSING)


def marital_status(marital_code: ColumnOrName, rules: Rules) -> Column:
    """Map the marital code to 0 for single, 1 for married, otherwise ``MISSING``."""
    return fill_null(
        map_codes(marital_code, {rules.single: 0, rules.married: 1}), MISSING
    )


def gender(sex: ColumnOrName, rules: Rules) -> Column:
    """Map the sex code to ``Male``, ``Female`` or null."""
    return map_codes(sex, {rules.male: "Male", rules.female: "Female"})


def birthday(birth_date: ColumnOrName, rules: Rules) -> Column:
    """Cast ``birth_date`` to a date, replacing the unknown-date sentinel with null."""
    return nullif(to_date(birth_date), lit(rules.unknown_birth_date))


def hispanic_flag(ethnicity_code: ColumnOrName, rules: Rules) -> Column:
    """Map the ethnicity code to 1 for Hispanic, 0 for not Hispanic, otherwise null.

    The code is parsed as an integer, so ``02`` and ``2.0`` both match 2.
    """
    return map_codes(
        parse_integer(ethnicity_code), {rules.hispanic: 1, rules.not_hispanic: 0}
    )


def reports_hispanic(ethnicity_code: ColumnOrName, rules: Rules) -> Column:
    """Check for the Hispanic code by exact string match, the stricter rule for race categories."""
    return as_column(ethnicity_code) == str(rules.hispanic)


def stated_citizenship(citizen_code: ColumnOrName, rules: Rules) -> Column:
    """The citizenship that the biographical record states; null for an unmapped code."""
    return map_codes(
        citizen_code,
        {
            rules.citizen: CITIZEN,
            rules.noncitizen: NONCITIZEN,
            rules.citizenship_unknown: MISSING,
        },
    )


def is_permanent_resident_visa(
    visa: ColumnOrName, rules: Rules, cutoff: date | None = None
) -> Column:
    """Check whether a visa struct is a permanent resident visa that is valid after the cutoff."""
    visa = as_column(visa)
    is_valid = is_valid_after(visa["expire_date"], cutoff or rules.visa_cutoff)
    return ((visa["visa_type"] == rules.resident_visa) & is_valid).eqNullSafe(True)


def residency_status(residency_code: ColumnOrName, rules: Rules) -> Column:
    """Map the residency code to ``IN_STATE``, ``OUT_OF_STATE``, ``MISSING`` or ``UNMAPPED``."""
    code = as_column(residency_code)
    cases = [
        (code.isin(*rules.in_state), IN_STATE),
        (code.isin(*rules.out_of_state), OUT_OF_STATE),
    ]
    return classify([(code.isNull(), MISSING), *cases], UNMAPPED)


def is_exemption(rules: Rules) -> Column:
    """Check whether a posting grants or reverses a veteran exemption."""
    return col("detail_code").isin(*rules.veteran_exemptions)


def grants_exemption(rules: Rules) -> Column:
    """Check whether a posting grants a veteran exemption, regardless of any later reversal."""
    return is_exemption(rules) & (col("amount") > 0)


def is_certification(rules: Rules) -> Column:
    """Check whether a ``person_codes`` row certifies veteran benefits."""
    return is_code(VETERAN, *rules.veteran_certifications)


def is_veteran_attribute(rules: Rules) -> Column:
    """Check whether a ``person_codes`` row marks the person as a veteran."""
    return is_code(ATTRIBUTE, *rules.veteran_attributes)


def is_veteran_code(rules: Rules) -> Column:
    """Check whether a ``person_codes`` row is a veteran certification or attribute."""
    return is_certification(rules) | is_veteran_attribute(rules)


def is_code(code_type: str, *codes: str) -> Column:
    """Check whether a ``person_codes`` or ``code_labels`` row has the type and one of the codes."""
    return (col("code_type") == code_type) & col("code").isin(*codes)


def with_school_name(rows: DataFrame, tables: Tables, school_code: str) -> DataFrame:
    """Add ``school_name``, which is null for a code that has no description."""
    schools_df = tables.read("code_labels", col("code_type") == SCHOOL)
    schools_df = schools_df.selectExpr("code AS _school", "description AS school_name")
    keyed_df = rows.withColumn("_school", col(school_code))
    return attach(keyed_df, schools_df, ["_school"]).drop("_school")


def race_column_names(rules: Rules) -> dict[str, str]:
    """Map each of the seven race codes to its column name."""
    return {
        rules.unknown_race: "unknown_race",
        rules.american_indian: "americanindian",
        rules.asian: "asian",
        rules.black: "black",
        rules.native_hawaiian: "nativehaw",
        rules.white: "white",
        rules.international: "international",
    }


class Races:
    """The ``races`` fact, a bitmask of a person's race codes, and the columns derived from it."""

    def __init__(self, rules: Rules) -> None:
        self._rules = rules
        self._codes = CodeBitmask(rules.race_codes)

    def fact(self) -> Fact:
        """Return the fact that aggregates race codes, ignoring codes not listed in the rules."""
        is_race_code = is_code(RACE, *self._rules.race_codes)
        return Fact(
            "races", "person_codes", self._codes.of("code"), is_race_code, bit_or
        )

    def with_labels(self, rows: DataFrame, tables: Tables) -> DataFrame:
        """Add ``race_labels``, a map of the seven race codes to their descriptions.

        Required by :meth:`description`, :meth:`described` and :meth:`category`.
        """
        labels_df = tables.read("code_labels", is_code(RACE, *self._rules.race_codes))
        map_df = labels_df.selectExpr(
            "map_from_entries(collect_set(struct(code, description)))"
        )
        return rows.withColumn("race_labels", map_df.scalar())

    def holds(self, code: str) -> Column:
        """Check whether the person has the code."""
        return self._codes.holds("races", code)

    def count(self) -> Column:
        """Count how many of the five races the person has, with or without a description."""
        return self._codes.count("races", self._rules.races)

    def description(self, code: str) -> Column:
        """Return the code's description if the person has the code, otherwise null."""
        return when(self.holds(code), col("race_labels")[code])

    def described(self, code: str) -> Column:
        """Check whether the person has the code and it has a description."""
        return self.description(code).isNotNull()

    def category(self, ethnicity_code: ColumnOrName) -> Column:
        """Return the person's reporting category as a key of ``RACE_CATEGORIES``."""
        rules = self._rules
        overrides = [
            (self.described(rules.international), 6),
            (reports_hispanic(ethnicity_code, rules), 3),
            (self.count() > 1, 9),
        ]
        single_race = {
            rules.white: 1,
            rules.black: 2,
            rules.asian: 4,
            rules.american_indian: 5,
            rules.native_hawaiian: 8,
        }
        return classify(
            [*overrides, *((self.described(c), n) for c, n in single_race.items())], 7
        )

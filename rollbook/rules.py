"""Settings that vary by institution or study year."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Rules:
    """The submitting institution's details and local code mappings.

    Codes match exactly: ``"m"`` and ``"M "`` do not match ``"M"``. The recipient's codes are not
    configurable; they are defined in :mod:`rollbook.plans.extract.sections`.
    """

    institution_id: int = 999001
    file_spec_version: int = 1
    campus_domain: str = "campus.example.edu"
    visa_cutoff: date = date(2017, 1, 1)

    # Whether a row with a null date, term or sequence number ranks as latest (True) or earliest.
    undated_rows_win: bool = True

    # Biographical codes.
    male: str = "M"
    female: str = "F"
    single: str = "S"
    married: str = "M"
    citizen: str = "Y"
    noncitizen: str = "N"
    citizenship_unknown: str = "U"
    not_hispanic: int = 1
    hispanic: int = 2
    unknown_birth_date: date = date(1901, 1, 1)

    # The visa type of a permanent resident.
    resident_visa: str = "PR"

    # Veteran status indicators: a ledger code, benefit certifications and a student attribute.
    veteran_exemptions: tuple[str, ...] = ("EX21",)
    veteran_certifications: tuple[str, ...] = ("0", "1", "2", "4", "6", "7", "9", "P")
    veteran_attributes: tuple[str, ...] = ("VFOR",)

    # Admission codes, the home-school code and the placeholder name for an unknown school.
    graduated: tuple[str, ...] = ("GRAD", "6SEM")
    equivalency: tuple[str, ...] = ("GED",)
    home_school: str = "H77777"
    unknown_school_name: str = "Unknown"

    # Race codes.
    unknown_race: str = "0"
    american_indian: str = "1"
    asian: str = "2"
    black: str = "3"
    native_hawaiian: str = "4"
    white: str = "5"
    international: str = "6"

    # Residency codes.
    in_state: tuple[str, ...] = ("1", "B")
    out_of_state: tuple[str, ...] = ("6", "M", "2")

    # Contact record types and flags.
    permanent_address: str = "PR"
    mailing_address: str = "MA"
    billing_address: str = "BI"
    home_nation: str = "US"
    permanent_phone: str = "PR"
    local_phone: str = "MA"
    listed_phone: str = "N"
    unlisted_phone: str = "Y"
    active_email: str = "A"
    preferred_email: str = "Y"

    # An SSN, email, address or phone used by more persons than this is a placeholder or communal.
    max_holders: int = 10

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = type(setting.default)
            if not isinstance(value, expected_type):
                raise ValueError(
                    f"{setting.name} must be of type {expected_type.__name__}, not {value!r}"
                )
            codes = {tuple: value, str: (value,)}.get(expected_type, ())
            if not all(isinstance(code, str) and code for code in codes):
                raise ValueError(
                    f"{setting.name} must hold non-empty text, not {value!r}"
                )
        if len(set(self.race_codes)) < len(self.race_codes):
            raise ValueError(
                f"the race codes must differ from each other: {self.race_codes}"
            )

    @property
    def races(self) -> tuple[str, ...]:
        """The five race category codes."""
        return (
            self.american_indian,
            self.asian,
            self.black,
            self.native_hawaiian,
            self.white,
        )

    @property
    def race_codes(self) -> tuple[str, ...]:
        """All race codes, in order: unknown, the five race categories, international."""
        return (self.unknown_race, *self.races, self.international)

    @classmethod
    def from_toml(cls, path: str | Path) -> Rules:
        """Load settings from a TOML file, using the defaults for any that are omitted."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := sorted(
            overrides.keys() - {setting.name for setting in fields(cls)}
        ):
            raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULT_RULES = Rules()

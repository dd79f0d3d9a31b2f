"""The nine latest-record selectors that the extract applies to each person's history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollbook.functions.text import in_domain, is_unsuppressed
from rollbook.operators.facts import Fact
from rollbook.operators.history import RecencyOrder
from rollbook.rules import Rules

VISA_ORDER = RecencyOrder("seq_no", ("visa_type", "expire_date"))
SCHOOL_ORDER = RecencyOrder(
    "activity_date", ("school_code", "graduation_date", "admit_code")
)
TERM_ORDER = RecencyOrder("term_code", ("residency_code",))
POSTAL_ORDER = RecencyOrder(
    "seq_no", ("line1", "line2", "line3", "city", "state_code", "zip")
)
ADDRESS_ORDER = RecencyOrder("seq_no", (*POSTAL_ORDER.ties, "nation_code"))
PHONE_ORDER = RecencyOrder("seq_no", ("area_code", "phone_number"))
EMAIL_ORDER = RecencyOrder("activity_date", ("email",))


@dataclass(frozen=True, eq=False)
class LatestRecordSelector:
    """Selects a person's latest eligible row, even if an ineligible row is newer."""

    name: str
    table: str
    recency: RecencyOrder
    eligible: Column | None = None

    def fact(self) -> Fact:
        """Return a fact for the selected row, as a struct of its ordering columns."""
        return Fact(self.name, self.table, self.recency.row(), self.eligible)


def apply_null_ordering(rules: Rules, order: RecencyOrder) -> RecencyOrder:
    """Return a copy of ``order`` with the null ordering configured for undated rows."""
    return replace(order, nulls_first=rules.undated_rows_win)


def visa_selector(rules: Rules) -> LatestRecordSelector:
    """Select the latest visa of any type."""
    return LatestRecordSelector("visa", "visas", apply_null_ordering(rules, VISA_ORDER))


def school_selector(rules: Rules) -> LatestRecordSelector:
    """Select the most recently created or updated school record."""
    return LatestRecordSelector(
        "school", "high_schools", apply_null_ordering(rules, SCHOOL_ORDER)
    )


def residency_selector(rules: Rules) -> LatestRecordSelector:
    """Select the student record for the latest term, including future terms."""
    return LatestRecordSelector(
        "residency", "student_terms", apply_null_ordering(rules, TERM_ORDER)
    )


def permanent_address(rules: Rules) -> LatestRecordSelector:
    """Select the latest permanent address."""
    eligible = col("addr_type") == rules.permanent_address
    return LatestRecordSelector(
        "permanent_address",
        "addresses",
        apply_null_ordering(rules, ADDRESS_ORDER),
        eligible,
    )


def mailing_address(rules: Rules) -> LatestRecordSelector:
    """Select the latest mailing address."""
    eligible = col("addr_type") == rules.mailing_address
    return LatestRecordSelector(
        "mailing_address",
        "addresses",
        apply_null_ordering(rules, POSTAL_ORDER),
        eligible,
    )


def permanent_phone(rules: Rules) -> LatestRecordSelector:
    """Select the latest permanent phone that is not unlisted."""
    eligible = _is_listed_phone(rules.permanent_phone, rules)
    return LatestRecordSelector(
        "permanent_phone", "phones", apply_null_ordering(rules, PHONE_ORDER), eligible
    )


def local_phone(rules: Rules) -> LatestRecordSelector:
    """Select the latest local phone that is not unlisted."""
    eligible = _is_listed_phone(rules.local_phone, rules)
    return LatestRecordSelector(
        "local_phone", "phones", apply_null_ordering(rules, PHONE_ORDER), eligible
    )


def campus_email_selector(rules: Rules) -> LatestRecordSelector:
    """Select the latest active email address in the campus domain."""
    eligible = _is_active_email(rules) & in_domain("email", rules.campus_domain)
    return LatestRecordSelector(
        "campus_email", "emails", apply_null_ordering(rules, EMAIL_ORDER), eligible
    )


def preferred_email(rules: Rules) -> LatestRecordSelector:
    """Select the latest active email address flagged as preferred, in any domain."""
    eligible = _is_active_email(rules) & (col("preferred_ind") == rules.preferred_email)
    return LatestRecordSelector(
        "preferred_email", "emails", apply_null_ordering(rules, EMAIL_ORDER), eligible
    )


def contact_selectors(rules: Rules) -> list[LatestRecordSelector]:
    """Return the six selectors for a student's contact details."""
    return [
        permanent_address(rules),
        mailing_address(rules),
        permanent_phone(rules),
        local_phone(rules),
        campus_email_selector(rules),
        preferred_email(rules),
    ]


def all_selectors(rules: Rules) -> list[LatestRecordSelector]:
    """Return all nine selectors."""
    return [
        visa_selector(rules),
        school_selector(rules),
        residency_selector(rules),
        *contact_selectors(rules),
    ]


def _is_listed_phone(phone_type: str, rules: Rules) -> Column:
    return (col("phone_type") == phone_type) & is_unsuppressed(
        "unlisted_ind", rules.listed_phone
    )


def _is_active_email(rules: Rules) -> Column:
    return col("status_ind") == rules.active_email

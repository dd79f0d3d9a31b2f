"""Table-driven tests of the extract's business rules against hand-computed values.

All names, numbers and addresses are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rollbook import Rules, build_extract
from rollbook.plans.extract.audit import extract_audit
from rollbook.plans.reports.population import race_reporting_category
from tests.support import make_student_rows, write_tables

EARLY = datetime(2015, 1, 1)
LATE = datetime(2016, 1, 1)
CUTOFF = datetime(2017, 1, 1)
LABELS = [
    *(
        {"code_type": "RACE", "code": code, "description": f"Race {code}"}
        for code in "012356"
    ),
    {"code_type": "SCHOOL", "code": "H1", "description": "Unknown"},
    {"code_type": "SCHOOL", "code": "H2", "description": "North High"},
]


def bio_row(**values):
    return "person_bio", values


def visa_row(seq_no, visa_type, expire_date):
    return "visas", {
        "seq_no": seq_no,
        "visa_type": visa_type,
        "expire_date": expire_date,
    }


def transaction_row(txn_id, amount):
    return "account_txns", {
        "txn_id": txn_id,
        "detail_code": "EX21",
        "amount": Decimal(amount),
    }


def code(code_type, value):
    return "person_codes", {"code_type": code_type, "code": value}


def races(codes):
    return [code("RACE", value) for value in codes]


def school_row(admit_code, school_code, activity_date=EARLY, graduated=None):
    dates = {"activity_date": activity_date, "graduation_date": graduated}
    return "high_schools", {
        "admit_code": admit_code,
        "school_code": school_code,
        **dates,
    }


def term_row(term_code, residency_code):
    return "student_terms", {"term_code": term_code, "residency_code": residency_code}


def address_row(addr_type, seq_no, **values):
    return "addresses", {"addr_type": addr_type, "seq_no": seq_no, **values}


def phone_row(phone_type, seq_no, number, **values):
    return "phones", {
        "phone_type": phone_type,
        "seq_no": seq_no,
        "phone_number": number,
        **values,
    }


def email_row(email, activity_date=EARLY, status="A"):
    flags = {"status_ind": status, "preferred_ind": "Y"}
    return "emails", {"email": email, "activity_date": activity_date, **flags}


CASES = {
    "defaults for a student with nothing but a name": (
        [],
        {"Sex": -1, "MaritialStatus": -1, "HighSchoolType": -1, "ResidentofState": -1}
        | {"VeteranStatus": 0, "Phone1Type": 1, "Phone2Type": 1, "Phone1Number": None}
        | {"CitizenStatus": None, "Ethnicity": None, "white": None},
    ),
    "leap day and mapped codes": (
        [
            bio_row(
                sex="F",
                marital_code="S",
                birth_date=datetime(1996, 2, 29, 23),
                ssn="000123456",
            )
        ],
        {
            "Sex": 1,
            "MaritialStatus": 0,
            "DOB_month": 2,
            "DOB_day": 29,
            "SSN": "000123456",
        },
    ),
    "codes match exactly": (
        [bio_row(sex="m", marital_code="S ")],
        {"Sex": -1, "MaritialStatus": -1, "DOB_year": None},
    ),
    "a valid resident visa overrides the citizen code": (
        [bio_row(citizen_code="Y"), visa_row(1, "PR", datetime(2018, 1, 1))],
        {"CitizenStatus": 2},
    ),
    "a visa that ends at the cutoff": (
        [bio_row(citizen_code="N"), visa_row(1, "PR", CUTOFF)],
        {"CitizenStatus": 3},
    ),
    "a visa that ends a second later": (
        [bio_row(citizen_code="N"), visa_row(1, "PR", CUTOFF.replace(second=1))],
        {"CitizenStatus": 2},
    ),
    "a visa without expiry": (
        [bio_row(citizen_code="U"), visa_row(1, "PR", None)],
        {"CitizenStatus": -1},
    ),
    "a newer visa hides a valid one": (
        [
            bio_row(citizen_code="N"),
            visa_row(1, "PR", datetime(2030, 1, 1)),
            visa_row(2, "F1", None),
        ],
        {"CitizenStatus": 3},
    ),
    "an unmapped citizen code is null": (
        [bio_row(citizen_code="X")],
        {"CitizenStatus": None},
    ),
    "a reversal cancels nothing": (
        [transaction_row(1, "100"), transaction_row(2, "-100")],
        {"VeteranStatus": 1},
    ),
    "no evidence of service": (
        [transaction_row(3, "0"), code("VETERAN", "3")],
        {"VeteranStatus": 0},
    ),
    "evidence from all sources": (
        [transaction_row(4, "1"), code("VETERAN", "P"), code("ATTRIBUTE", "VFOR")],
        {"VeteranStatus": 1},
    ),
    "a graduate of an unknown school": (
        [school_row("GRAD", "H1")],
        {"HighSchoolType": 1},
    ),
    "a graduate without a school": ([school_row("GRAD", None)], {"HighSchoolType": -1}),
    "a graduate taught at home": (
        [school_row("GRAD", "H77777")],
        {"HighSchoolType": 4},
    ),
    "an equivalency test taken at home": (
        [school_row("GED", "H77777")],
        {"HighSchoolType": 2},
    ),
    "a named school is enough": ([school_row(None, "H2")], {"HighSchoolType": 1}),
    "a school named Unknown is not": ([school_row(None, "H1")], {"HighSchoolType": -1}),
    "nor is a school without a label": (
        [school_row(None, "H3")],
        {"HighSchoolType": -1},
    ),
    "the year never comes from an older record": (
        [school_row("GRAD", "H2", EARLY, EARLY), school_row("GRAD", "H2", LATE)],
        {"GraduationYear": None},
    ),
    "an undated record is the latest": (
        [school_row("GED", "H2", None), school_row("GRAD", "H2", LATE)],
        {"HighSchoolType": 2},
    ),
    "one race entered twice": (
        [bio_row(ethnicity_code="1"), *races("55")],
        {"Ethnicity": 0, "white": 1, "black": None, "category_code": 1},
    ),
    "two races": (
        [bio_row(), *races("25")],
        {"asian": 1, "white": 1, "category_code": 9},
    ),
    "unknown is not a second race": (
        [bio_row(), *races("03")],
        {"black": 1, "category_label": "Black or African-American "},
    ),
    "Hispanic outranks races": (
        [bio_row(ethnicity_code="2"), *races("25")],
        {"Ethnicity": 1, "asian": 1, "category_code": 3},
    ),
    "international outranks Hispanic": (
        [bio_row(ethnicity_code="2"), *races("6")],
        {
            "category_code": 6,
            "issues": ["hispanic_without_race", "missing_graduation_year"],
        },
    ),
    "a race without a description has no flag but counts": (
        [bio_row(), *races("45")],
        {"nativehaw": None, "white": 1, "category_code": 9},
    ),
    "races need a biographical record": (
        races("5"),
        {"white": None, "category_code": None},
    ),
    "ethnicity is a number for the flag and text for the category": (
        [bio_row(ethnicity_code="02")],
        {"Ethnicity": 1, "category_code": 7},
    ),
    "lines two and three are joined": (
        [
            address_row("PR", 1, line2="Apt 4", line3="Bldg C"),
            address_row("MA", 1, line2="", line3="Rear"),
        ],
        {"PermLine2": "Apt 4Bldg C", "MailLine2": "Rear"},
    ),
    "all fields come from one address of the right type": (
        [
            address_row("PR", 1, city="Ely"),
            address_row("PR", 2, zip="00501"),
            address_row("BI", 3, city="Rye"),
        ],
        {"PermCity": None, "SPRADDR_ZIP": "00501", "MailCity": None},
    ),
    "the latest term decides": (
        [term_row("201610", "1"), term_row("201710", "M")],
        {"ResidentofState": 0},
    ),
    "even without a code": (
        [term_row("201610", "B"), term_row("201710", "")],
        {"ResidentofState": -1},
    ),
    "an unmapped residency": (
        [term_row("201610", "Z"), school_row("GRAD", "H2", graduated=EARLY)],
        {
            "ResidentofState": -99,
            "GraduationYear": 2015,
            "issues": ["unmapped_residency"],
        },
    ),
    "an older listed phone beats a newer unlisted one": (
        [
            phone_row("MA", 1, "5550100", area_code="555"),
            phone_row("MA", 2, "5550199", unlisted_ind="Y"),
        ],
        {"Phone1Number": "5555550100"},
    ),
    "a phone without an area code": (
        [phone_row("PR", 1, "5550100")],
        {"Phone2Number": "5550100"},
    ),
    "one mail address fills both fields": (
        [email_row("Al@CAMPUS.Example.EDU")],
        dict.fromkeys(
            ["CAMPUSEMAILADDRESS", "PreferredEmailAddress"], "al@campus.example.edu"
        ),
    ),
    "a subdomain is not the campus": (
        [email_row("al@sub.campus.example.edu")],
        {"CAMPUSEMAILADDRESS": None},
    ),
    "an inactive mail address is passed over": (
        [email_row("old@example.com"), email_row("new@example.com", LATE, "I")],
        {"PreferredEmailAddress": "old@example.com"},
    ),
    "a tie goes to the greatest address as stored": (
        [email_row("a@example.com"), email_row("B@example.com")],
        {"PreferredEmailAddress": "a@example.com"},
    ),
}
PERSON_ID_BY_CASE = {case: person_id for person_id, case in enumerate(CASES)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = {**make_student_rows(*PERSON_ID_BY_CASE.values()), "code_labels": LABELS}
    for case, (rows, _) in CASES.items():
        for table, values in rows:
            tables.setdefault(table, []).append(
                {"person_id": PERSON_ID_BY_CASE[case], **values}
            )
    return write_tables(tmp_path_factory.mktemp("cases"), **tables)


@pytest.fixture(scope="module")
def outcomes(spark, source):
    records = build_extract(spark, source).collect()
    assert sorted(record.StudentID for record in records) == list(
        PERSON_ID_BY_CASE.values()
    )
    results_by_id = {
        r.StudentID: {**r.asDict(), "category_code": None, "issues": []}
        for r in records
    }
    for row in race_reporting_category(spark, source).collect():
        results_by_id[row.person_id].update(row.asDict())
    for person_id, issue in sorted(extract_audit(spark, source).collect()):
        results_by_id[person_id]["issues"].append(issue)
    return results_by_id


@pytest.mark.parametrize("case", CASES)
def test_rule_produces_expected_values(outcomes, case):
    expected = CASES[case][1]
    assert {
        field: outcomes[PERSON_ID_BY_CASE[case]][field] for field in expected
    } == expected


def test_extract_has_one_record_per_current_name_in_cohort(spark, tmp_path):
    names = [(1, "Now", None), (1, "Once", "N"), (2, "Twin", ""), (2, "Twin", "")]
    names += [(3, "Spaces", " "), (4, "Unlisted", None)]
    cohort_entries = [(1, None), (1, 11), (2, 22), (3, 33), (5, 55)]
    source_dir = write_tables(
        tmp_path,
        person_names=[
            {"person_id": p, "last_name": n, "change_ind": c} for p, n, c in names
        ],
        study_cohort=[
            {"list_no": i, "person_id": p, "study_id": s}
            for i, (p, s) in enumerate(cohort_entries)
        ],
    )
    records = (
        build_extract(spark, source_dir)
        .select("StudentID", "StudyID", "Lastname")
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (1, None, "Now"),
        (2, 22, "Twin"),
        (2, 22, "Twin"),
    ]


def test_rules_are_configurable(spark, source):
    rules = Rules(
        institution_id=42,
        campus_domain="Sub.Campus.example.edu",
        visa_cutoff=date(2016, 1, 1),
        veteran_certifications=("3",),
        veteran_attributes=(),
        in_state=("Z",),
        white="3",
        black="5",
    )
    records = {
        row.StudentID: row for row in build_extract(spark, source, rules).collect()
    }

    def get_record(case):
        return records[PERSON_ID_BY_CASE[case]]

    assert {row.InstituteID for row in records.values()} == {42}
    assert (
        get_record("a subdomain is not the campus").CAMPUSEMAILADDRESS
        == "al@sub.campus.example.edu"
    )
    assert get_record("a visa that ends at the cutoff").CitizenStatus == 2
    assert get_record("no evidence of service").VeteranStatus == 1
    assert get_record("an unmapped residency").ResidentofState == 1
    assert (get_record("two races").white, get_record("two races").black) == (None, 1)

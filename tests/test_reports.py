"""Tests for reports, data quality checks and clustering against hand-computed rows.

All names, numbers and addresses are synthetic test data.
"""

from datetime import datetime
from decimal import Decimal

from rollbook.jobs import JOBS
from tests.support import to_multiset, make_student_rows, make_rows, write_tables

TERMS = make_rows(
    "person_id term_code residency_code",
    (1, "201510", "6"),
    (1, "201530", "6"),
    (1, "201620", "1"),
    (1, "201620", "B"),
    (1, "201620", None),
    (1, "201630", "6"),
    (1, None, "Z"),
    (2, "201530", ""),
    (2, "201610", None),
    (2, "201630", "b"),
    (3, "201410", "1"),
)


def test_residency_spells_span_missing_terms(spark, tmp_path):
    spells_df = JOBS["residency_spells"](
        spark, write_tables(tmp_path, student_terms=TERMS)
    )
    assert to_multiset(spells_df) == to_multiset(
        [
            (1, 1, "6", "201510", "201620", 2),
            (1, 2, "B", "201620", "201630", 1),
            (1, 3, "6", "201630", None, 1),
            (2, 1, None, "201530", "201630", 2),
            (2, 2, "b", "201630", None, 1),
            (3, 1, "1", "201410", None, 1),
        ]
    )


def test_headcount_forward_fills_residency_to_later_terms(spark, tmp_path):
    source = write_tables(tmp_path, student_terms=TERMS, **make_student_rows(1, 2, 4))
    assert to_multiset(
        JOBS["residency_headcount_by_term"](spark, source)
    ) == to_multiset(
        [
            ("201410", 0, 0, 0, 0),
            ("201510", 0, 1, 0, 0),
            ("201530", 0, 1, 1, 0),
            ("201610", 0, 1, 1, 0),
            ("201620", 1, 0, 1, 0),
            ("201630", 0, 1, 0, 1),
        ]
    )


def test_postings_are_counted_once_by_residency_as_of_term(spark, tmp_path):
    transactions = make_rows(
        "txn_id person_id term_code detail_code amount",
        (1, 1, "201410", "TUIT", Decimal(5)),
        *[(2, 1, "201610", "EX21", Decimal(100))] * 2,
        (3, 1, "201610", "TUIT", Decimal(-30)),
        (4, 1, "201620", "ex21", Decimal(7)),
        (5, 3, "201620", "EX21", None),
        (6, 2, "201710", "TUIT", None),
        (7, 1, "", "EX21", Decimal(9)),
    )
    source = write_tables(tmp_path, student_terms=TERMS, account_txns=transactions)
    assert to_multiset(JOBS["postings_by_residency"](spark, source)) == to_multiset(
        [
            ("201410", -1, 1, 1, 5, 0),
            ("201610", 0, 2, 1, 70, 100),
            ("201620", 1, 2, 2, 7, 0),
            ("201710", -99, 1, 1, 0, 0),
        ]
    )


def test_ambiguity_check_flags_ties_and_top_ranked_nulls_but_not_duplicates(
    spark, tmp_path
):
    visas = make_rows(
        "person_id seq_no visa_type",
        *[(1, 2, "PR"), (1, 2, "F1"), (1, 1, "J1")],
        *[(2, 2, None), (2, 2, ""), (2, 1, "F1"), (2, 1, "J1")],
        *[(3, None, "PR"), (3, 9, "F1")],
        *[(4, None, "PR"), (4, None, "F1")],
    )
    phones = make_rows(
        "person_id phone_type seq_no unlisted_ind phone_ext",
        *[(1, "MA", 1, "N", "1"), (1, "MA", 1, "N", "2"), (1, "MA", None, "Y", None)],
    )
    source = write_tables(tmp_path, visas=visas, phones=phones)
    assert to_multiset(JOBS["latest_record_ambiguity"](spark, source)) == to_multiset(
        [
            ("visa", 1, 2, False),
            ("visa", 3, 1, True),
            ("visa", 4, 2, False),
            ("local_phone", 1, 2, False),
        ]
    )


def test_submitted_phone_is_flagged_if_anyone_marked_it_unlisted(spark, tmp_path):
    phones = make_rows(
        "person_id phone_type seq_no area_code phone_number unlisted_ind",
        *[
            (1, "PR", 1, "(555)", "555-0100", None),
            (1, "CELL", 1, "555", "5550100", "Y"),
        ],
        *[
            (2, "MA", 2, None, "5555550100", "N"),
            *[(9, "PR", 1, "555", "5550100", "Y")] * 2,
        ],
        *[(3, "PR", 1, "555", "5550100", "N"), (3, "PR", 2, "555", "5550101", "N")],
        *[(4, "PR", 1, "000", "0000000", "N"), (8, "PR", 1, "000", "0000000", "Y")],
        (8, "PR", 2, "555", "5550101", "y"),
    )
    source = write_tables(tmp_path, phones=phones, **make_student_rows(1, 2, 3, 4))
    exposed_df = JOBS["unlisted_phone_exposure"](spark, source)
    assert to_multiset(exposed_df) == to_multiset(
        [(1, "PR", True, 1), (2, "MA", False, 2)]
    )


def test_clustering_ignores_match_keys_shared_by_more_than_ten_people(spark, tmp_path):
    person_keys = [(person_id, "1") for person_id in range(10)] * 2 + [
        (p, "2") for p in range(100, 111)
    ]
    source = write_tables(
        tmp_path,
        emails=make_rows(
            "person_id email", *((p, f"{n}@example.com") for p, n in person_keys)
        ),
        addresses=make_rows(
            "person_id line1 zip addr_type",
            *((p, f"{n} Oak", "00501", "PR") for p, n in person_keys),
        ),
    )
    expected = [(person_id, 0, 10) for person_id in range(10)] + [
        (p, p, 1) for p in range(100, 111)
    ]
    for job_name in ("duplicate_person_clusters", "household_clusters"):
        assert to_multiset(JOBS[job_name](spark, source)) == to_multiset(
            expected
        ), job_name


def test_contact_leads_require_only_oldest_birth_date_and_use_whole_years(
    spark, tmp_path
):
    households = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2}
    birth_dates = {1: (1980, 6, 2), 2: (1996, 6, 1), 3: (1996, 6, 2), 4: (1901, 1, 1)}
    source = write_tables(
        tmp_path,
        addresses=make_rows(
            "person_id line1 zip addr_type",
            *((p, f"{n} Oak", "1", "PR") for p, n in households.items()),
        ),
        person_bio=[
            {"person_id": p, "birth_date": datetime(*ymd)}
            for p, ymd in birth_dates.items()
        ],
        **make_student_rows(*households),
    )
    assert to_multiset(JOBS["household_contact_leads"](spark, source)) == to_multiset(
        [(2, 1, 15, False), (3, 1, 16, True), (4, 1, None, None), (5, 1, None, None)]
    )


def test_record_has_six_constant_and_36_blank_fields(spark, tmp_path):
    source = write_tables(tmp_path, **make_student_rows(5))
    assert JOBS["record_constants"](spark, source).first().asDict() == {
        "FileSpecVers": 1,
        "InstituteID": 999001,
        "StudentID": 5,
        "Phone1Type": 1,
        "Phone2Type": 1,
        "RelOtherContacttoStudent": -1,
        "RelAddlContacttoStudent": -1,
    }
    assert to_multiset(JOBS["record_blanks"](spark, source)) == to_multiset(
        [(5, *[None] * 36)]
    )

"""Tests for data lineage: source tracing, field history, ID merging and explicit cohorts.

All names, numbers and addresses are synthetic test data.
"""

import csv
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby, pairwise
from unittest.mock import Mock

import pytest

from rollbook import Rules, build_extract
from rollbook.operators import ranking
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from rollbook.plans.extract import field_history
from rollbook.plans.extract.field_history import (
    extract_field_history,
    filter_history_as_of,
)
from rollbook.plans.extract.layout import record_layout
from rollbook.plans.extract.merged import merged_student_submission
from rollbook.plans.quality.trace import student_source_trace
from rollbook.sources.schemas import get_tables_with_column
from rollbook.sql import sql_for
from tests.messy import generate_messy_rows
from tests.support import (
    to_multiset,
    make_student_rows,
    get_physical_plan,
    make_rows,
    run_sql,
    write_tables,
)

FIELDS = [field.name for field in record_layout(Rules())]
T1, T2, T3 = (datetime(2015, month, 1) for month in (1, 2, 3))


def test_trace_classifies_every_student_source_row(spark, tmp_path):
    expiry = datetime(2020, 3, 8, 2, 30, 0, 999)
    source = write_tables(
        tmp_path,
        **make_student_rows(1, 2),
        person_bio=[{"person_id": 1}],
        code_labels=make_rows(
            "code_type code description", ("RACE", "5", "x"), ("RACE", "6", "x")
        ),
        person_codes=make_rows(
            "person_id code_type code",
            *[(1, "RACE", "5"), (1, "RACE", "6"), (1, "RACE", "2"), (2, "RACE", "5")],
        ),
        visas=make_rows(
            "person_id seq_no visa_type expire_date",
            *[(1, None, "PR", expiry)] * 2,
            *[(1, None, "F1", None), (1, 9, "", None), (3, 1, "PR", None)],
        ),
        account_txns=make_rows(
            "txn_id person_id detail_code amount",
            (7, 1, "EX21", Decimal(5)),
            (8, 1, "EX21", 0),
        ),
        emails=make_rows(
            "person_id email status_ind preferred_ind activity_date",
            (1, "a@campus.example.edu", "A", "Y", T1),
            (1, 'b,"b"@x', "A", "Y", T2),
            (1, "c@x", "I", "Y", T3),
        ),
    )
    assert to_multiset(student_source_trace(spark, source)) == to_multiset(
        [
            (1, "person_names", None, ",,Student1,", "used"),
            (2, "person_names", None, ",,Student2,", "used"),
            (1, "person_codes", None, "RACE,5,", "used"),
            (1, "person_codes", None, "RACE,6,", "ineligible"),
            (1, "person_codes", None, "RACE,2,", "ineligible"),
            (2, "person_codes", None, "RACE,5,", "ineligible"),
            *[(1, "visas", None, ",PR,2020-03-08 02:30:00", "used")] * 2,
            (1, "visas", None, ",F1,", "lost_tie"),
            (1, "visas", None, "9,,", "outranked"),
            (1, "account_txns", None, "7,EX21,5.00,,", "used"),
            (1, "account_txns", None, "8,EX21,0.00,,", "ineligible"),
            (1, "emails", T1, "a@campus.example.edu,A,Y", "used"),
            (1, "emails", T2, '"b,""b""@x",A,Y', "used"),
            (1, "emails", T3, "c@x,I,Y", "ineligible"),
        ]
    )


def test_trace_does_not_drop_or_duplicate_rows(spark, messy):
    student_ids = {row[0] for row in run_sql(messy, sql_for("study_id_crosswalk"))[1]}
    tables = generate_messy_rows()
    expected = [
        (row["person_id"], name, row["activity_date"])
        for name in get_tables_with_column("activity_date")
        for row in tables[name]
        if row["person_id"] in student_ids
    ]
    assert to_multiset(
        row[:3] for row in student_source_trace(spark, messy).collect()
    ) == to_multiset(expected)


def test_person_ids_override_cohort_and_are_pushed_down_to_every_scan(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    cohort = make_student_rows(1, 2)["study_cohort"]
    names = make_student_rows(1, 2, 3)["person_names"]
    source = write_tables(tmp_path, study_cohort=cohort, person_names=names)
    extract_df = build_extract(spark, source, person_ids=[3, 2, 2, 9])
    plan = get_physical_plan(extract_df, "formatted")
    pushed_filters = re.findall(r"PushedFilters: (.*)\nReadSchema: .*person_id", plan)
    assert len(pushed_filters) >= 11 and all(
        "In(person_id, [2,3,9])" in filters for filters in pushed_filters
    )
    assert to_multiset(extract_df.select("StudentID", "StudyID")) == to_multiset(
        [(2, 1002), (3, None)]
    )
    assert to_multiset(
        student_source_trace(spark, source, person_ids=[3]).select("person_id")
    ) == {(3,): 1}
    assert build_extract(spark, source, person_ids=[]).isEmpty()


def test_validity_period_ends_when_value_changes(spark, tmp_path):
    addresses = make_rows(
        "person_id addr_type seq_no city activity_date",
        *[(1, "PR", 1, "Ely", None), (1, "PR", 2, "Ely", T1), (1, "PR", 0, "Old", T1)],
        *[(1, "PR", 3, "Rye", T2), (1, "PR", 4, None, T2), (1, "PR", 5, "Ely", T3)],
    )
    source = write_tables(tmp_path, addresses=addresses, **make_student_rows(1))
    history_df = extract_field_history(spark, source)
    defaults = {"VeteranStatus": "0", "HighSchoolType": "-1", "ResidentofState": "-1"}
    defaults |= {"Phone1Type": "1", "Phone2Type": "1"}
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "PermCity", None, T2, "Ely"),
            (1, "PermCity", T3, None, "Ely"),
            *((1, field, None, None, value) for field, value in defaults.items()),
        ]
    )


def test_history_matches_extract_as_of_any_census_date(spark, messy):
    history_df = extract_field_history(spark, messy)
    tracked_indices = range(
        FIELDS.index("CitizenStatus"), FIELDS.index("PreferredEmailAddress") + 1
    )
    for census_date in (
        date(1900, 1, 1),
        date(2016, 7, 1),
        date(2016, 7, 2),
        date(2030, 1, 1),
    ):
        records = run_sql(messy, sql_for("build_extract", census_date))[1]
        expected = {
            (r[3], FIELDS[i], str(r[i]))
            for r in records
            for i in tracked_indices
            if r[i] is not None
        }
        assert to_multiset(
            filter_history_as_of(history_df, census_date).drop("valid_from", "valid_to")
        ) == to_multiset(expected)

    periods = history_df.orderBy("StudentID", "field", "valid_from").collect()
    for _, field_periods in groupby(periods, lambda row: row[:2]):
        for previous, current in pairwise(field_periods):
            assert previous.valid_to <= current.valid_from
            assert (
                previous.valid_to < current.valid_from
                or previous.field_value != current.field_value
            )


def test_history_detects_hot_keys_and_materializes_only_once(spark, messy, monkeypatch):
    hot_keys_spy = Mock(wraps=ranking.hot_keys)
    materialize_spy = Mock(wraps=field_history.materialize)
    monkeypatch.setattr(ranking, "hot_keys", hot_keys_spy)
    monkeypatch.setattr(field_history, "materialize", materialize_spy)
    extract_field_history(spark, messy)
    assert (hot_keys_spy.call_count, materialize_spy.call_count) == (1, 1)


@pytest.mark.parametrize("limit", [4, 1000], ids=["crowded", "ordinary"])
def test_history_ignores_duplicates_and_orphans_with_or_without_skew(
    spark, settings, tmp_path, limit
):
    settings({GROUP_LIMIT_SETTING: limit})
    days = [datetime(2015, 1, day) for day in range(1, 13)]
    cities = ["Ely", "Ely", "", "Rye", None, "Rye"] * 2
    address_changes = [
        (p, "PR", i, cities[i], day) for p in (1, 3, None) for i, day in enumerate(days)
    ]
    addresses = make_rows(
        "person_id addr_type seq_no city activity_date",
        *address_changes,
        (2, "PR", 1, "Hay", None),
    )
    tables = {name: rows * 2 for name, rows in make_student_rows(1, 2).items()}
    tables["study_cohort"] += make_rows("list_no person_id", (3, 3), (4, None))
    source = write_tables(tmp_path, addresses=addresses * 2, **tables)

    history_df = (
        extract_field_history(spark, source).filter("field = 'PermCity'").drop("field")
    )
    periods = [
        (0, 2, "Ely"),
        (3, 4, "Rye"),
        (5, 6, "Rye"),
        (6, 8, "Ely"),
        (9, 10, "Rye"),
    ]
    expected = [(1, days[start], days[end], city) for start, end, city in periods]
    assert to_multiset(history_df) == to_multiset(
        [*expected, (1, days[11], None, "Rye"), (2, None, None, "Hay")]
    )


def test_history_is_empty_for_empty_tables(spark, empty):
    assert extract_field_history(spark, empty).isEmpty()


def test_merge_fills_missing_survivor_data_with_whole_rows_from_duplicates(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source",
        study_cohort=make_rows(
            "list_no person_id study_id", (0, 2, 2), (1, 4, 4), (2, 3, 3), (3, 7, 7)
        ),
        person_names=make_rows(
            "person_id last_name activity_date",
            *[(3, "Other", None), (7, "Solo", T1)],
            *[(4, "Zed", T3), (4, "Ash", None), (4, "Bay", None)],
        ),
        emails=make_rows(
            "person_id email", *((p, "a@x" if p <= 4 else "b@x") for p in range(1, 7))
        ),
        person_bio=make_rows(
            "person_id sex citizen_code", (2, "F", None), (3, "M", "Y")
        ),
        addresses=make_rows(
            "person_id addr_type seq_no city zip",
            *[(4, "PR", 1, "Own", None), (1, "PR", 9, "No", "1")],
            *[(3, "MA", 9, "No", "3"), (2, "MA", 1, "Lent", None)],
        ),
        person_codes=make_rows(
            "person_id code_type code",
            (1, "RACE", "5"),
            (4, "RACE", "2"),
            (2, "VETERAN", "P"),
        ),
        code_labels=make_rows(
            "code_type code description", ("RACE", "5", "x"), ("RACE", "2", "x")
        ),
    )
    output = tmp_path / "output"
    rows = sorted(
        merged_student_submission(spark, source, output=str(output)).collect()
    )
    assert [row[:2] for row in rows] == [(4, 4), (7, 1)]
    expected = {"StudyID": "4", "Lastname": "Bay", "Sex": "1", "CitizenStatus": ""}
    expected |= {
        "PermCity": "Own",
        "SPRADDR_ZIP": "",
        "MailCity": "Lent",
        "MailZip": "",
    }
    expected |= {"white": "1", "asian": "1", "VeteranStatus": "1"}
    assert (
        expected.items()
        <= dict(zip(FIELDS, next(csv.reader([rows[0].record])))).items()
    )

    written_records = "".join(
        file.read_text() for file in output.glob("submission/*.csv")
    ).split()
    assert sorted(written_records) == sorted(row.record for row in rows)
    survivors_df = spark.read.parquet(str(output / "survivors"))
    assert to_multiset(survivors_df) == to_multiset(
        [(1, 4), (2, 4), (3, 4), (4, 4), (7, 7)]
    )


def test_merge_preserves_extract_record_for_students_without_duplicates(spark, messy):
    unmerged_df = (
        merged_student_submission(spark, messy)
        .filter("merged_ids = 1")
        .drop("merged_ids")
    )
    assert (
        set()
        < to_multiset(unmerged_df).keys()
        <= set(run_sql(messy, sql_for("student_extract"))[1])
    )

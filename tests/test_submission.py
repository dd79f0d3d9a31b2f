"""Tests for submission files, verified with an independent CSV parser."""

import csv
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from rollbook.plans.extract import submission
from rollbook.sources import delimited
from rollbook.sources.delimited import (
    SubmissionError,
    encode_record,
    read_records,
    write_records,
)
from rollbook.sql import sql_for
from tests.support import to_multiset, make_df, run_sql

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = ["00501", "NULL", "\\N", "𠮷", "﻿mark", "long" * 5000]
EDGE_CASE_STRINGS += [
    "".join(text) for n in (1, 2, 3) for text in product(' ,"\r\n\\#\t\0a', repeat=n)
]


def parse_csv_records(folder):
    records = []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += map(tuple, csv.reader(csv_file))
    return records


def to_string_multiset(rows):
    return Counter(
        tuple("" if value is None else str(value) for value in row) for row in rows
    )


@pytest.fixture(scope="module")
def extract(messy):
    return run_sql(messy, sql_for("build_extract"))[1]


def test_edge_case_strings_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, None]
    df = make_df(spark, number=list(range(len(texts))), middle=texts, last=texts)
    output_dir = str(tmp_path / "records")
    assert write_records(df.repartition(3), output_dir, order_by=["number"]) == len(
        texts
    )
    assert to_multiset(read_records(spark, output_dir, df.schema)) == to_multiset(df)
    assert parse_csv_records(output_dir) == [
        (str(i), text or "", text or "") for i, text in enumerate(texts)
    ]

    written_bytes = b"".join(
        file.read_bytes() for file in sorted(Path(output_dir).glob("part-*.csv"))
    )
    records = df.select(encode_record(df.schema)).collect()
    assert written_bytes.decode() == "".join(f"{record}\n" for (record,) in records)


def test_writes_header_when_enabled(spark, tmp_path):
    output_dir = str(tmp_path / "records")
    assert (
        write_records(
            make_df(spark, n=[1], text=["a"]).coalesce(1), output_dir, header=True
        )
        == 1
    )
    assert parse_csv_records(output_dir) == [("n", "text"), ("1", "a")]


@pytest.mark.parametrize("line", ["1,a,surplus", "1", "one,a", '1,"a"b"'])
def test_read_fails_on_malformed_record(spark, tmp_path, line):
    (tmp_path / "part-0").write_text(f"0,fine\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_records(
            spark, str(tmp_path), make_df(spark, n=[1], text=["a"]).schema
        ).collect()


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.filter("n > 1"), "holds 1 records, not 2"),
        (lambda df: df.selectExpr("n", "trim(text) AS text"), "do not read back"),
    ],
)
def test_write_fails_on_missing_or_corrupted_records(
    spark, tmp_path, monkeypatch, damage, message
):
    monkeypatch.setattr(
        delimited, "read_records", lambda *args: damage(read_records(*args))
    )
    with pytest.raises(SubmissionError, match=message):
        write_records(
            make_df(spark, n=[1, 2], text=[" a", "b"]), str(tmp_path / "records")
        )


def test_rerun_overwrites_previous_submission(spark, messy, extract, tmp_path):
    submission.submission_csv_export(spark, messy, output=str(tmp_path))
    (tmp_path / "submission" / "part-of-a-stopped-run").write_text("1,999001\n")
    submission.submission_csv_export(spark, messy, output=str(tmp_path))
    assert Counter(parse_csv_records(tmp_path / "submission")) == to_string_multiset(
        extract
    )


def test_every_record_is_accepted_or_quarantined_intact(
    spark, messy, extract, tmp_path
):
    for _ in range(2):
        submission.validated_submission(spark, messy, output=str(tmp_path))
    flagged_ids = {
        student_id for student_id, _ in run_sql(messy, sql_for("extract_audit"))[1]
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    accepted = Counter(parse_csv_records(tmp_path / "accepted"))

    assert accepted and accepted == to_string_multiset(
        r for r in extract if r[3] not in flagged_ids
    )
    assert to_multiset(quarantined_df.drop("issues")) == to_multiset(
        r for r in extract if r[3] in flagged_ids
    )
    assert quarantined_df.filter("size(issues) = 0").isEmpty()


def test_corrections_contain_updated_records_for_changed_students(
    spark, messy, extract, tmp_path
):
    job = submission.extract_resubmission_changes
    changed_ids = {
        row.StudentID for row in job(spark, messy, output=str(tmp_path)).collect()
    }
    corrections = Counter(parse_csv_records(tmp_path / "corrections"))
    assert changed_ids and corrections == to_string_multiset(
        r for r in extract if r[3] in changed_ids
    )

    assert job(
        spark, messy, output=str(tmp_path), census_date=date(2100, 1, 1)
    ).isEmpty()
    assert parse_csv_records(tmp_path / "corrections") == []

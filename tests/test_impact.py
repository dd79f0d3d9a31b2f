"""Test the miskeyed-code and null-order impact reports with explicit cases and extract diffs.

All names and numbers are synthetic.
"""

from rollbook import Rules, build_extract
from rollbook.plans.extract.layout import NAME_FIELDS
from rollbook.plans.quality.impact import (
    MANUAL_CODE_COLUMNS,
    REDACTED,
    miskeyed_code_impact,
    null_order_impact,
)
from rollbook.sql import sql_for
from tests.messy import generate_messy_rows
from tests.support import (
    to_multiset,
    make_student_rows,
    make_rows,
    run_sql,
    write_tables,
)

EXTRACT_SQL = sql_for("build_extract")
EXTRACT_NULLS_LAST_SQL = EXTRACT_SQL.replace("NULLS FIRST", "NULLS LAST")


def query_field_values(folder, query=EXTRACT_SQL):
    columns, records = run_sql(folder, query)
    return {
        (record[3], name): None if value is None else str(value)
        for record in records
        for (name, _), value in zip(columns, record)
        if name not in NAME_FIELDS
    }


def write_normalized_tables(folder, skip_column=None):
    tables = generate_messy_rows()
    for table, columns in MANUAL_CODE_COLUMNS.items():
        for row in tables[table]:
            row.update(
                {
                    c: row[c].strip(" ").upper()
                    for c in columns
                    if row[c] and c != skip_column
                }
            )
    return write_tables(folder, **tables)


def test_miskeyed_code_impact_matches_diff_with_normalized_extract(
    spark, messy, tmp_path
):
    normalized_source = write_normalized_tables(tmp_path / "all")
    submitted = query_field_values(messy)
    normalized = query_field_values(normalized_source)
    with_raw_opt_outs = query_field_values(
        write_normalized_tables(tmp_path / "but-opt-outs", "unlisted_ind")
    )
    actual = {row[:2]: row[2:] for row in miskeyed_code_impact(spark, messy).collect()}

    before, after = (
        to_multiset(r[3:4] for r in run_sql(folder, EXTRACT_SQL)[1])
        for folder in (messy, normalized_source)
    )
    expected = {
        (*p, "records"): (str(before[p]), str(after[p])) for p in after - before
    }
    for key, old_value in submitted.items():
        if old_value != normalized[key]:
            is_redacted = key[1].startswith("Phone") and actual[key][1] == REDACTED
            assert is_redacted or normalized[key] == with_raw_opt_outs[key]
            expected[key] = (old_value, REDACTED if is_redacted else normalized[key])
    assert expected and actual == expected


def test_normalizes_state_codes_flags_and_change_indicators(spark, tmp_path):
    tables = make_student_rows(1, 2)
    tables["person_names"][1]["change_ind"] = " "
    source = write_tables(
        tmp_path,
        **tables,
        addresses=make_rows(
            "person_id addr_type state_code", (1, "PR", "qm"), (1, "MA", "QM")
        ),
        phones=make_rows(
            "person_id phone_type phone_number unlisted_ind",
            *[
                (1, "MA", "5550100", "n"),
                (1, "pr", "5550101", "N"),
                (1, "PR", "5550102", "y"),
            ],
        ),
    )
    assert to_multiset(miskeyed_code_impact(spark, source)) == to_multiset(
        [
            (1, "PermState", "qm", "QM"),
            (1, "Phone1Number", None, REDACTED),
            (1, "Phone2Number", None, "5550101"),
            (2, "records", "0", "1"),
        ]
    )


def test_nulls_sort_last_when_undated_rows_win_is_false(spark, messy):
    extract_df = build_extract(spark, messy, Rules(undated_rows_win=False))
    assert to_multiset(extract_df) == to_multiset(
        run_sql(messy, EXTRACT_NULLS_LAST_SQL)[1]
    )


def test_null_order_impact_matches_diff_between_extracts(spark, messy):
    nulls_first = query_field_values(messy)
    nulls_last = query_field_values(messy, EXTRACT_NULLS_LAST_SQL)
    expected = [
        (*key, value, nulls_last[key])
        for key, value in nulls_first.items()
        if value != nulls_last[key]
    ]
    assert expected and to_multiset(null_order_impact(spark, messy)) == to_multiset(
        expected
    )

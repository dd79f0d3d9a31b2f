"""Test sketches against exact counts, weights against a Python loop and models on held-out data."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from rollbook import bindings
from rollbook.plans.estimates import sketches
from rollbook.plans.estimates.imputation import (
    graduation_year_imputation,
    residency_imputation,
)
from rollbook.plans.estimates.weights import cohort_raking_weights
from rollbook.sources.schemas import get_tables_with_column
from rollbook.sources.tables import Tables
from rollbook.sql import sql_for
from tests.support import to_multiset, run_sql, write_tables

CHARGES_SQL = (
    "(SELECT DISTINCT * FROM account_txns WHERE amount > 0 AND detail_code <> '')"
)


@pytest.fixture(scope="module")
def wide(tmp_path_factory):
    """Write synthetic tables whose cardinality is too high for a sketch to be exact."""
    transactions = [
        {"txn_id": n, "person_id": n // 2, "amount": n * 7919 % 100_003 + 1}
        | {"detail_code": "TUIT", "term_code": f"20{n % 3 + 15}10"}
        for n in range(200_000)
    ]
    emails = [
        {"person_id": n + 40_000, "email": f"{n if n % 4 else int(n**0.3)}@example.com"}
        for n in range(150_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"), account_txns=transactions, emails=emails
    )


@pytest.fixture(params=["sample", "messy", "empty", "wide"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, query):
    return run_sql(folder, query)[1]


def test_persons_by_detail_code(spark, folder):
    count_sql = f"count(DISTINCT person_id) FROM {CHARGES_SQL}"
    term_sql = (
        f"SELECT detail_code, term_code, {count_sql} WHERE term_code <> '' GROUP BY ALL"
    )
    expected = query_exact_rows(
        folder,
        f"{term_sql} UNION ALL SELECT detail_code, NULL, {count_sql} GROUP BY ALL",
    )
    rows = sketches.approx_persons_by_detail_code(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in expected
    )
    actual = {row[:2]: row.persons for row in rows}
    for code, term, count in expected:
        assert actual[code, term] >= 1 and abs(actual[code, term] - count) <= max(
            0.05 * count, 2
        )


def test_amount_quantiles(spark, folder):
    query = f"SELECT detail_code, list(amount ORDER BY amount) FROM {CHARGES_SQL} GROUP BY ALL"
    amounts = dict(query_exact_rows(folder, query))
    rows = sketches.approx_amount_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (code, len(a)) for code, a in amounts.items()
    )
    for code, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[code], amount)
            upper_rank = bisect_right(amounts[code], amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.005) * count + 1
                and upper_rank >= (q - 0.005) * count - 1
            )


def test_placeholder_values(spark, folder):
    rows = sketches.approx_placeholder_values(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    for field, table in sketches.PLACEHOLDER_FIELDS.items():
        values = query_exact_rows(
            folder, f"SELECT lower(trim({field}, ' ')) FROM {table}"
        )
        exact_counts = Counter(value for (value,) in values if value)
        total = exact_counts.total()
        actual = {row.field_value: row for row in rows if row.field == field}
        assert {
            v for v, count in exact_counts.items() if count >= max(0.002 * total, 3)
        } <= actual.keys()
        for value, row in actual.items():
            assert exact_counts[value] >= max(0.001 * total, 2)
            assert abs(row.value_count - exact_counts[value]) <= 0.001 * total
            assert row.field_rows == total


def test_source_overlap(spark, folder):
    table_names = sorted(get_tables_with_column("person_id"))
    person_ids = {
        name: set(query_exact_rows(folder, f"SELECT person_id FROM {name}"))
        for name in table_names
    }
    rows = sketches.approx_source_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(table_names, 2))
    for a, b, count_a, count_b, overlap in rows:
        for name, estimate in ((a, count_a), (b, count_b)):
            assert abs(estimate - len(person_ids[name])) <= max(
                0.03 * len(person_ids[name]), 2
            )
        tolerance = max(0.05 * len(person_ids[a] | person_ids[b]), 4)
        assert abs(overlap - len(person_ids[a] & person_ids[b])) <= tolerance
        assert 0 <= overlap <= min(count_a, count_b)


@pytest.mark.parametrize(
    "check", [test_persons_by_detail_code, test_placeholder_values, test_source_overlap]
)
def test_two_stage_sketch_merge_across_many_partitions(
    spark, settings, monkeypatch, wide, check
):
    settings({"spark.sql.files.maxPartitionBytes": "200k"})
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)
    check(spark, wide)


def test_raking_weights_match_reference_implementation(spark, folder):
    known_codes = [("M", "F"), ("1", "2"), ("Y", "N")]
    rows = query_exact_rows(
        folder, "SELECT person_id, sex, ethnicity_code, citizen_code FROM person_bio"
    )
    cells = {
        person: [
            value if value in codes else "other"
            for value, codes in zip(values, known_codes)
        ]
        for person, *values in rows
    }
    weights = {
        person: 1.0
        for (person,) in query_exact_rows(folder, sql_for("students"))
        if person in cells
    }
    for dim in [0, 1, 2] * 50:
        targets = Counter(cell[dim] for cell in cells.values())
        weighted_totals = Counter()
        for person, weight in weights.items():
            weighted_totals[cells[person][dim]] += weight
        for person in weights:
            weights[person] *= (
                targets[cells[person][dim]] / weighted_totals[cells[person][dim]]
            )

    actual = cohort_raking_weights(spark, folder).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (person, *cells[person]) for person in weights
    )
    assert {row.person_id: row.weight for row in actual} == pytest.approx(
        weights, rel=1e-9
    )


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize(
    ("job", "labels", "lowest", "highest"),
    [
        (graduation_year_imputation, "high_school_status", 1900, 2030),
        (residency_imputation, "state_residency", 0, 1),
    ],
)
def test_models_score_every_student(
    spark, request, tables, job, labels, lowest, highest
):
    folder = request.getfixturevalue(tables)
    expected = []
    for person, *_, label in query_exact_rows(folder, sql_for(labels)):
        is_labeled = label is not None and label >= 0
        split = "train" if person % 5 else "test"
        expected.append(
            (person, label, split) if is_labeled else (person, None, "unknown")
        )
    rows = job(spark, folder).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(lowest <= row[3] <= highest for row in rows)


def test_graduation_year_accuracy_on_held_out_students(spark, sample):
    rows = graduation_year_imputation(spark, sample).collect()
    median_year = statistics.median(
        row.known_year for row in rows if row.split == "train"
    )
    held_out = [row for row in rows if row.split == "test"]
    accuracy = statistics.mean(
        abs(row.predicted_year - row.known_year) <= 1 for row in held_out
    )
    assert len(held_out) >= 200 and accuracy >= 0.9
    assert accuracy > statistics.mean(
        abs(median_year - row.known_year) <= 1 for row in held_out
    )


def test_residency_auc_on_held_out_students(spark, sample):
    held_out = residency_imputation(spark, sample).filter("split = 'test'").collect()
    positive_scores = [row.in_state_score for row in held_out if row.known_status == 1]
    negative_scores = [row.in_state_score for row in held_out if row.known_status == 0]
    auc = statistics.mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert len(held_out) >= 200 and auc >= 0.85


@pytest.mark.parametrize(
    ("job", "table", "label", "forged"),
    [
        (
            graduation_year_imputation,
            "high_schools",
            "graduation_date",
            "TIMESTAMP_NTZ '1980'",
        ),
        (residency_imputation, "student_terms", "residency_code", "'M'"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample, job, table, label, forged
):
    altered_label = expr(f"if(person_id % 5 = 0, {forged}, {label})")
    source = bindings(sample) | {
        table: Tables(spark, sample).raw(table).withColumn(label, altered_label)
    }
    baseline = job(spark, sample).collect()
    altered = job(spark, source).collect()
    assert to_multiset(row[:2] for row in baseline) != to_multiset(
        row[:2] for row in altered
    )
    assert to_multiset(row[::3] for row in baseline) == to_multiset(
        row[::3] for row in altered
    )

"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from rollbook.functions.codes import parse_integer
from rollbook.functions.columns import row_fingerprint
from rollbook.operators import components, joins, similarity
from rollbook.operators.history import RecencyOrder, get_latest_records
from rollbook.operators.ranking import (
    with_running_aggregates,
    number_rows,
    with_previous,
)
from rollbook.operators.skew import GROUP_LIMIT_SETTING, hot_keys
from tests.support import to_multiset, make_df, get_physical_plan


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (left != right), prev_costs[j + 1] + 1, costs[j] + 1
                )
            )
    return costs[-1]


def rows_to_columns(rows, *names):
    return dict(zip(names, map(list, zip(*rows))))


@pytest.mark.parametrize(
    ("nulls_first", "winner"), [(True, (1, None, "x")), (False, (1, 2, "b"))]
)
def test_get_latest_records_returns_one_whole_row(spark, nulls_first, winner):
    df = make_df(
        spark, key=[1] * 5, seq=[1, 2, 2, 2, None], text=["z", "a", "b", None, "x"]
    )
    assert to_multiset(
        get_latest_records(df, ["key"], RecencyOrder("seq", ["text"], nulls_first))
    ) == to_multiset([winner])


def test_parse_integer_never_rounds(spark):
    cases = {
        "2": 2,
        " 02 ": 2,
        "+2.00": 2,
        "-1": -1,
        "2.4": None,
        "2\n": None,
        "9" * 30: None,
    }
    parsed_df = make_df(spark, text=list(cases)).select("text", parse_integer("text"))
    assert dict(parsed_df.collect()) == cases


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = make_df(spark, a=["x", None, "x", "", "xx"], b=[None, "x", "x", "xx", ""])
    assert df.select(*row_fingerprint(["a", "b"])).distinct().count() == 5


def test_joins_reject_duplicate_column_names(spark):
    df = make_df(spark, key=[1], value=[1])
    with pytest.raises(
        ValueError, match="both sides of the join have the columns value"
    ):
        joins.left_join_all(df, [df.toDF("key", "VALUE")], "key")


@pytest.mark.parametrize(
    ("listed", "broadcast", "sign"),
    [(3, 3, "IN (1,2)"), (2, 3, "Broadcast"), (2, 2, "bit_or")],
)
def test_prefilter_strategy_depends_on_key_count(
    spark, monkeypatch, listed, broadcast, sign
):
    monkeypatch.setattr(joins, "MIN_NARROWED_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    filtered_df = joins.prefilter_if_large(
        spark.range(10), make_df(spark, id=[1, 1, 2]), "id"
    )
    assert to_multiset(filtered_df) == to_multiset([(1,), (2,)])
    assert sign in get_physical_plan(filtered_df) and (
        "bit_or" in get_physical_plan(filtered_df)
    ) == (broadcast == 2)


def test_bloom_filter_at_capacity_keeps_all_keys_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "BLOOM_WORDS", 200)
    filtered_df = joins.build_key_prefilter(spark.range(0, 100_000, 100), "id")(
        spark.range(100_000)
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 2500


def test_hot_keys_are_detected_by_row_count_regardless_of_compression(
    spark, settings, tmp_path
):
    spark.range(10**7).selectExpr("1 AS key").write.parquet(str(tmp_path / "copies"))
    assert (
        hot_keys(spark.read.parquet(str(tmp_path / "copies")), ["key"]).first()[1]
        == 100
    )

    settings({GROUP_LIMIT_SETTING: 100})
    assert hot_keys(spark.range(10**6).selectExpr("id div 100 AS key"), ["key"]) is None
    skewed_df = spark.range(10**6).selectExpr("if(id < 9000, NULL, id div 50) AS key")
    assert [num_splits for _, num_splits in hot_keys(skewed_df, ["key"]).collect()] == [
        90
    ]


@pytest.fixture(params=[20, 10**6], ids=["crowded", "ordinary"])
def group_limit(request, settings):
    settings({GROUP_LIMIT_SETTING: request.param, "spark.sql.shuffle.partitions": 9})


@pytest.mark.usefixtures("group_limit")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 400 + [2] * 90 + [None] * 200 + list(range(50))
    left_df = make_df(
        spark, key=keys, value=[n % 3 for n in range(len(keys))]
    ).repartition(6)
    right_df = make_df(spark, key=[1, 1, 3, 4, None], label=list("abcde"))
    expected = to_multiset(left_df.join(right_df, "key", how))
    for salt in (None, xxhash64("value")):
        assert (
            to_multiset(joins.salted_join(left_df, right_df, ["key"], how, salt))
            == expected
        )


@pytest.mark.usefixtures("group_limit")
def test_number_rows_handles_any_group_size(spark):
    rng = random.Random(1)
    keys = [None, 7, *range(100, 103)] * 100 + list(range(200, 400))
    rows = [(key, rng.randrange(40)) for key in keys] + [(7, 20)] * 600
    df = make_df(spark, **rows_to_columns(rows, "key", "value")).repartition(6)

    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda r: (r[0] or 0, -r[1])), lambda r: r[0]
    ):
        expected += [(key, value, n) for n, (_, value) in enumerate(group, start=1)]
    assert to_multiset(
        number_rows(df, ["key"], [desc("value")], "number")
    ) == to_multiset(expected)


@pytest.mark.usefixtures("group_limit")
def test_with_previous_handles_any_group_size(spark):
    rng, rows, expected = random.Random(2), [], []
    for key, size in {None: 300, 1: 500, 2: 1, 3: 5}.items():
        values = [rng.choice(["a", "b", None]) for _ in range(size)]
        rows += [(key, n**3, value) for n, value in enumerate(values)]
        expected += [
            (*row, previous) for row, previous in zip(rows[-size:], [None, *values])
        ]
    df = make_df(spark, **rows_to_columns(rows, "key", "at", "value")).repartition(6)
    assert to_multiset(
        with_previous(df, ["key"], [col("at")], "value", "before")
    ) == to_multiset(expected)


@pytest.mark.usefixtures("group_limit")
def test_running_aggregates_handle_any_group_size(spark):
    rows = [
        (key, n, n)
        for key, size in {None: 130, 1: 40, 2: 3}.items()
        for n in range(size)
    ]
    df = make_df(spark, **rows_to_columns(rows, "key", "at", "total")).repartition(6)
    totals_df = with_running_aggregates(df, ["key"], [col("at")], {"total": F.sum})
    assert to_multiset(totals_df) == to_multiset(
        (key, n, n * (n + 1) // 2) for key, n, _ in rows
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    edges += [(1999, leaf) for leaf in range(1000, 1300)] + [(5000, 5000), *edges[:20]]

    groups = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    actual_df = components.connected_components(
        make_df(spark, **rows_to_columns(edges, "a", "b"))
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(group), len(group)) for node, group in groups.items()
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    call_counts = Counter()
    original_materialize = components.materialize

    def materialize_spy(df, label):
        call_counts[label] += 1
        return original_materialize(df, label)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    actual_df = components.connected_components(
        spark.range(4999).selectExpr("id", "id + 1")
    )
    assert to_multiset(actual_df.drop("node")) == {(0, 5000): 5000}
    assert call_counts["moves"] <= 30


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("direct_limit", [1, 48, 10**6])
def test_find_fuzzy_pairs_matches_brute_force(
    spark, monkeypatch, direct_limit, max_edits
):
    monkeypatch.setattr(similarity, "DIRECT_LIMIT", direct_limit)
    monkeypatch.setattr(similarity, "TILE_SIDE", 4)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé𠮷", k=rng.randrange(7))) for _ in range(260)]
    texts += [rng.choice(["", "b"]) + "a" * rng.randrange(28, 36) for _ in range(40)]
    texts += ["copy"] * 30 + ["xy" * 60, "xy" * 59, "yx" * 60] * 2
    rows = [
        (rng.choice([0, 0, 0, 1]), text, member) for member, text in enumerate(texts)
    ]

    expected = [
        (a[2], b[2], distance)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (distance := edit_distance(a[1], b[1])) <= max_edits
    ]
    members_df = make_df(spark, **rows_to_columns(rows, "block", "text", "member"))
    actual_df = similarity.find_fuzzy_pairs(members_df, max_edits)
    assert to_multiset(
        actual_df.selectExpr("least(a, b)", "greatest(a, b)", "edits")
    ) == to_multiset(expected)

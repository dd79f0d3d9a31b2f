"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from rollbook.jobs import GROUPS, JOBS
from rollbook.operators import joins, similarity
from rollbook.operators.ranking import number_rows
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from rollbook.plans.extract import incremental
from rollbook.plans.extract.record import build_extract
from rollbook.plans.linkage import identifiers
from rollbook.sources.tables import Tables
from tests.support import (
    assert_same_as_sql,
    make_student_rows,
    get_physical_plan,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_extract_scans_each_table_once_with_single_shuffle(spark, sample):
    plan = get_physical_plan(build_extract(spark, sample), "formatted")
    scans = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert [table for table in scans if scans.count(table) > 1] == ["code_labels"] * 2
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "partial_max(permanent_address" in plan
    assert "Window" not in plan


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(build_extract(spark, sample), "formatted")
    scan = re.search(
        r"account_txns\.parquet\]\n(PushedFilters: .*)\n(ReadSchema: .*)", plan
    )
    assert "EqualTo(detail_code,EX21), GreaterThan(amount,0.00)" in scan[1]
    assert scan[2].endswith(
        "struct<person_id:bigint,detail_code:string,amount:decimal(12,2)>"
    )


@pytest.mark.parametrize("group", ["sections", "quality", "reports", "steps"])
def test_plans_require_no_python_udfs_cross_joins_or_broadcasts(
    spark, settings, messy, group
):
    settings(NO_BROADCASTS)
    for job in GROUPS[group]:
        forbidden_nodes = re.findall(
            r"EvalPython|Cartesian|Broadcast", get_physical_plan(job(spark, messy))
        )
        assert not forbidden_nodes, job.__name__


def test_shared_identifiers_apply_group_limit_before_shuffle(spark, sample):
    shared_df = identifiers.find_shared_identifiers(
        identifiers.extract_emails(Tables(spark, sample)), 10
    )
    assert re.search(r"WindowGroupLimit .* 11, Partial", get_physical_plan(shared_df))


def test_aqe_splits_skewed_join_between_aggregations(spark, settings):
    settings(NO_BROADCASTS)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key_expr = "if(id % 3 = 0, 0, id % 999) AS key"
    left_df = spark.range(90_000, numPartitions=8).selectExpr(skewed_key_expr, "id")
    right_df = spark.range(999).selectExpr("id AS key").groupBy("key").count()
    joined_df = (
        joins.attach(left_df, right_df, ["key"]).groupBy("key").sum("id", "count")
    )

    assert sum(row[2] for row in joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def max_task_share(df, task_col):
    sizes = [size for _, size in df.groupBy(task_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def copies(spark, settings):
    """Return a DataFrame in which a third of the rows are identical, with a low skew threshold."""
    settings(
        NO_BROADCASTS | {GROUP_LIMIT_SETTING: 500, "spark.sql.shuffle.partitions": 32}
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    return spark.range(48_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def test_salted_join_distributes_duplicates_across_tasks(spark, copies):
    joined_df = joins.salted_join(
        copies, spark.range(48_000).toDF("key"), ["key"], "inner"
    )
    assert max_task_share(joined_df, spark_partition_id()) < 0.12


def test_number_rows_distributes_duplicates_across_tasks(spark, copies):
    numbered_df = number_rows(copies, ["key"], [col("key")], "number")
    assert max_task_share(numbered_df.filter("number > 0"), spark_partition_id()) < 0.12
    sorted_df = spark.read.parquet(*numbered_df.inputFiles())
    assert max_task_share(sorted_df, input_file_name()) < 0.15


def test_short_name_pairs_in_one_block_are_distributed_across_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": 32})
    name_expr = "concat(char(65 + id div 50), char(65 + id % 50)) AS text"
    members_df = spark.range(2500).selectExpr("0 AS block", name_expr, "id AS member")
    candidates_df = similarity._find_candidate_pairs(
        similarity._aggregate_texts(members_df).drop("count"), 2
    )
    assert max_task_share(candidates_df, spark_partition_id()) < 0.15
    assert similarity.find_fuzzy_pairs(members_df, 2).count() == 2500 * 2499 // 2


def test_small_delivery_merges_only_affected_facts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    student_tables = make_student_rows(*range(2000))
    stored_extract = incremental.StoredExtract(spark, str(tmp_path / "stored"))
    stored_extract.apply(0, write_tables(tmp_path / "0", **student_tables))

    input_counts = []
    original_merge = incremental.merge_offers

    def merge_spy(candidates_df, key, facts):
        input_counts.append(candidates_df.count())
        return original_merge(candidates_df, key, facts)

    monkeypatch.setattr(incremental, "merge_offers", merge_spy)
    terms = [
        {"person_id": person, "residency_code": "1"} for person in range(0, 2000, 100)
    ]
    cohort = student_tables["study_cohort"]
    stored_extract.apply(
        1, write_tables(tmp_path / "1", study_cohort=cohort, student_terms=terms)
    )
    assert input_counts == [3 * len(terms)]
    assert dict(stored_extract.read().groupBy("ResidentofState").count().collect()) == {
        1: 20,
        -1: 1980,
    }


@pytest.mark.parametrize("name", ["miskeyed_code_impact", "null_order_impact"])
def test_impact_jobs_scan_each_large_table_once(spark, messy, name):
    plan = get_physical_plan(JOBS[name](spark, messy), "formatted")
    scans = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert {table for table in scans if scans.count(table) > 1} == {"code_labels"}


def test_posting_count_shuffles_only_on_ledger_ids(spark, messy):
    plan = get_physical_plan(JOBS["latest_account_posting"](spark, messy))
    keys = [
        re.findall(r"(\w+)#", key)
        for key in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert sorted(keys) == [["person_id"], ["person_id"], ["txn_id", "person_id"]]


@pytest.mark.parametrize(
    "name",
    [
        "student_extract",
        "extract_incremental_upsert",
        "address_history_ranked",
        "permanent_address_moves",
        "cohort_reconciliation",
        "unlisted_phone_exposure",
        "duplicate_person_pairs",
        "household_clusters",
        "stream_exemption_daily_totals",
        "stream_veteran_roster",
        "stream_certified_exemptions",
        "sampled_ledger_rows",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, settings, monkeypatch, messy, name
):
    monkeypatch.setattr(joins, "MIN_NARROWED_BYTES", 0)
    settings(
        NO_BROADCASTS | {GROUP_LIMIT_SETTING: 2, "spark.sql.shuffle.partitions": 7}
    )
    settings({"spark.sql.session.timeZone": "America/Chicago"})
    assert_same_as_sql(JOBS[name](spark, messy), name, messy)

"""Key quality checks: duplicate keys, tied records and orphan records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from rollbook.functions.codes import any_of, classify, true_condition_names, fill_null
from rollbook.functions.columns import row_fingerprint
from rollbook.operators.facts import any_row, aggregate_facts, row_count
from rollbook.operators.joins import attach, union_all
from rollbook.plans import picks, students
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON, SCHEMAS, get_tables_with_column
from rollbook.sources.tables import Source, Tables

# Keys that the extract assumes are unique. For person_names, this applies only to current rows.
EXPECTED_KEYS = {
    "person_names": [PERSON],
    "person_bio": [PERSON],
    "study_cohort": [PERSON],
    "code_labels": ["code_type", "code"],
    "account_txns": ["txn_id"],
    "visas": [PERSON, "seq_no"],
    "student_terms": [PERSON, "term_code"],
    "addresses": [PERSON, "addr_type", "seq_no"],
    "phones": [PERSON, "phone_type", "seq_no"],
}


def source_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys and keys with conflicting rows in each table.

    A duplicate key causes join fan-out or makes record selection depend on tie-breakers.
    """
    tables = Tables(spark, source)
    return union_all(
        _check_key(tables, table_name, key) for table_name, key in EXPECTED_KEYS.items()
    )


def _check_key(tables: Tables, table_name: str, key: list[str]) -> DataFrame:
    df = tables.read(
        table_name, students.is_current_name() if table_name == "person_names" else None
    )
    fingerprint = row_fingerprint(
        [column for column in SCHEMAS[table_name].names if column != "list_no"]
    )
    has_conflict = any_of(
        F.min(hash_col) != F.max(hash_col) for hash_col in fingerprint
    )
    key_stats_df = df.groupBy(*key).agg(
        count("*").alias("copies"), has_conflict.alias("differs")
    )
    return key_stats_df.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS key_count",
        "count_if(copies > 1) AS repeated_keys",
        "count_if(differs) AS conflicting_keys",
    )


def cohort_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report the export outcome for every cohort member, including those dropped or duplicated."""
    tables = Tables(spark, source)
    cohort_df = tables.read("study_cohort").groupBy(PERSON, "study_id").count()
    shared_ids_df = (
        cohort_df.groupBy("study_id")
        .agg(expr("count(*) > 1 AS shared"))
        .filter("shared")
    )
    names_df = tables.read("person_names").select(
        PERSON, students.is_current_name().alias("current")
    )
    bio_df = tables.read("person_bio").selectExpr(PERSON, "true AS bio")

    current_name_count = count_if("current")
    outcome = classify(
        [
            (count("current") == 0, "no_name"),
            (current_name_count == 0, "only_superseded"),
            (current_name_count == 1, "exported_once"),
        ],
        "exported_repeatedly",
    )
    by_person = union_all(
        [attach(cohort_df, shared_ids_df, ["study_id"]), names_df, bio_df]
    ).groupBy(PERSON)
    return by_person.agg(
        F.sum("count").alias("listings"),
        count("study_id").alias("study_ids"),
        fill_null(F.max("shared"), False).alias("shares_study_id"),
        current_name_count.alias("current_names"),
        outcome.alias("outcome"),
        fill_null(F.max("bio"), False).alias("has_bio"),
    ).filter("listings > 0")


def orphan_records(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, per table and person, that cannot be exported as the person has no current name."""
    child_tables = [
        t
        for t in get_tables_with_column(PERSON)
        if t not in ("person_names", "study_cohort")
    ]
    facts = [students.current_name_count(), any_row("has_name", "person_names")]
    facts += [row_count(table_name, table_name) for table_name in child_tables]
    orphans_df = aggregate_facts(Tables(spark, source).read, PERSON, facts).filter(
        "current_names IS NULL"
    )
    counts_df = orphans_df.unpivot(
        [PERSON, "has_name"], child_tables, "table_name", "row_count"
    )
    return counts_df.filter("row_count > 0").select(
        "table_name",
        PERSON,
        "row_count",
        isnotnull("has_name").alias("has_superseded_name"),
    )


def latest_record_ambiguity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report latest-record selections decided by a tie-breaker or a null sort value."""
    tables = Tables(spark, source)
    selectors_by_table: dict[str, list[picks.LatestRecordSelector]] = {}
    for selector in picks.all_selectors(rules):
        selectors_by_table.setdefault(selector.table, []).append(selector)
    candidates_df = union_all(
        _candidates(tables, selectors) for selectors in selectors_by_table.values()
    ).distinct()

    # Each selector populates one of the sort columns and leaves the others null.
    sort_columns = sorted(
        {selectors[0].recency.by for selectors in selectors_by_table.values()}
    )
    value_counts_df = candidates_df.groupBy("pick", PERSON, *sort_columns).count()
    value_counts_df = value_counts_df.withColumn(
        "missing", ~any_of(map(isnotnull, sort_columns))
    )
    null_ranks_first = col("missing") & lit(rules.undated_rows_win)
    top_ranked_df = value_counts_df.groupBy("pick", PERSON).agg(
        F.max(struct(null_ranks_first, *sort_columns, "count"))["count"].alias(
            "tied_rows"
        ),
        (F.max(null_ranks_first) & ~F.min("missing")).alias("null_wins"),
    )
    return top_ranked_df.filter("tied_rows > 1 OR null_wins")


def _candidates(
    tables: Tables, selectors: list[picks.LatestRecordSelector]
) -> DataFrame:
    """Return the sort value and fingerprint of each selector's eligible rows from one table."""
    table_name = selectors[0].table
    sort_column = selectors[0].recency.by
    predicates = {
        s.name: lit(True) if s.eligible is None else s.eligible for s in selectors
    }
    first_half, second_half = row_fingerprint(SCHEMAS[table_name].names)
    return tables.read(table_name, any_of(predicates.values())).select(
        explode(true_condition_names(predicates)).alias("pick"),
        PERSON,
        sort_column,
        first_half.alias("first_half"),
        second_half.alias("second_half"),
    )

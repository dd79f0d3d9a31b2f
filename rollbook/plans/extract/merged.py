"""A deduplicated submission that merges each person's duplicate ids into one record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from rollbook.operators.facts import Fact, aggregate_facts
from rollbook.operators.history import RecencyOrder
from rollbook.operators.joins import attach
from rollbook.operators.layout import apply_layout
from rollbook.plans.extract import record, sections
from rollbook.plans.extract.layout import NAME_FIELDS, STUDENT_ID, record_layout
from rollbook.plans.linkage.clusters import duplicate_person_clusters
from rollbook.plans.picks import (
    LatestRecordSelector,
    all_selectors,
    apply_null_ordering,
)
from rollbook.plans.students import is_current_name
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.delimited import write_records
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize, get_overwrite_writer, create_temp_folder

_NAME_ORDER = RecencyOrder("activity_date", ("last_name", "first_name", "middle_name"))


def merged_student_submission(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write one record per sampled person, filling in missing data from their duplicate ids.

    In each duplicate cluster, the student listed first in the cohort is the survivor and supplies
    the ids and name. If the survivor has no row for a selector or no biographical row, the entire
    row comes from the lowest id that has one. Races and veteran evidence are merged across all ids.

    Writes the records to ``<output>/submission`` and the id-to-survivor mapping to the Parquet
    table ``<output>/survivors``. Returns each record with its ``merged_ids`` count.
    """
    output = output or create_temp_folder(spark, "merged")
    tables = Tables(spark, source)
    full_section = sections.full_record_section(rules)
    clusters = duplicate_person_clusters(spark, source, rules).filter(
        "cluster_size > 1"
    )
    clusters = materialize(clusters, "clusters")
    name_selector = LatestRecordSelector(
        "name",
        "person_names",
        apply_null_ordering(rules, _NAME_ORDER),
        is_current_name(),
    )
    person_facts = aggregate_facts(
        tables.read, PERSON, [*full_section.facts, name_selector.fact()]
    )
    cluster_facts = _merge_cluster_facts(
        person_facts.join(clusters, PERSON, "left"), full_section.facts, rules
    )

    records = full_section.evaluate(
        cluster_facts, tables, "name", "cluster", "merged_ids"
    )
    records = records.withColumns(
        {field: col("name")[column] for field, column in NAME_FIELDS.items()}
    )
    records = materialize(records.drop("name"), "records")
    extract = apply_layout(records, record_layout(rules), "merged_ids")
    write_records(extract.drop("merged_ids"), f"{output}/submission")

    survivors = records.selectExpr("cluster AS cluster_id", f"{PERSON} AS survivor_id")
    cluster_mapping = attach(clusters, survivors, ["cluster_id"], "inner").select(
        PERSON, "survivor_id"
    )
    singleton_mapping = records.filter("merged_ids = 1").select(PERSON, PERSON)
    get_overwrite_writer(
        cluster_mapping.union(singleton_mapping), f"{output}/survivors"
    ).save(format="parquet")
    return record.encode_extract(extract, "merged_ids").select(
        STUDENT_ID, "merged_ids", "record"
    )


def _merge_cluster_facts(
    person_facts: DataFrame, facts: Sequence[Fact], rules: Rules
) -> DataFrame:
    """Merge the facts of each cluster that contains a student, keyed by the survivor's id."""
    fact_groups = {selector.name: [selector.name] for selector in all_selectors(rules)}
    fact_groups["has_bio"] = [fact.name for fact in facts if fact.table == "person_bio"]
    survivor_columns = [
        "listing",
        *(name for names in fact_groups.values() for name in names),
    ]
    merge_funcs = {
        fact.name: fact.merge for fact in facts if fact.name not in survivor_columns
    }

    survivor_candidate = when(
        isnotnull("listing") & isnotnull("name"),
        struct(*survivor_columns, PERSON, "name"),
    )
    donors = {
        group: when(isnotnull(group), struct(PERSON, *names))
        for group, names in fact_groups.items()
    }
    clusters = person_facts.groupBy(
        coalesce("cluster_id", PERSON).alias("cluster")
    ).agg(
        F.min(survivor_candidate).alias("survivor"),
        expr("coalesce(max(cluster_size), 1) AS merged_ids"),
        *(F.min(donor).alias(f"donor_{group}") for group, donor in donors.items()),
        *(merge(name).alias(name) for name, merge in merge_funcs.items()),
    )
    fallback_exprs = (
        f"if(survivor.{group} IS NULL, donor_{group}.{name}, survivor.{name}) AS {name}"
        for group, names in fact_groups.items()
        for name in names
    )
    survivor_exprs = (f"survivor.{column}" for column in (PERSON, "listing", "name"))
    student_clusters = clusters.filter("survivor IS NOT NULL")
    return student_clusters.selectExpr(
        "cluster", "merged_ids", *survivor_exprs, *fallback_exprs, *merge_funcs
    )

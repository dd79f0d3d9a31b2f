"""Reports on contact details and on address and name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lower,
    struct,
    substring_index,
    upper,
    when,
    year,
)

from rollbook.functions.codes import classify, fill_null
from rollbook.functions.text import normalize_text
from rollbook.operators.facts import Fact
from rollbook.operators.history import RecencyOrder, get_latest_by_type
from rollbook.operators.ranking import number_rows, with_previous
from rollbook.operators.reshape import explode_rows
from rollbook.plans import picks
from rollbook.plans.students import is_current_name, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables

# The column in each table that must be non-null for a contact row to be usable.
_CONTACT_VALUE_COLUMNS = {
    "addresses": "line1",
    "phones": "phone_number",
    "emails": "email",
}


def address_history_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank address versions per person and address type, newest first."""
    partition_keys = [PERSON, "addr_type"]
    recency = picks.ADDRESS_ORDER
    versions_df = (
        Tables(spark, source)
        .read("addresses")
        .select(*partition_keys, *recency.columns)
    )
    ranked_df = number_rows(
        versions_df, partition_keys, recency.sort_order(), "recency_rank"
    )
    return ranked_df.select(
        *partition_keys, col("recency_rank").cast("int"), *recency.columns
    )


def addresses_side_by_side(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each person's latest permanent, mailing and billing addresses into one row."""
    address_types = {
        "pr": rules.permanent_address,
        "ma": rules.mailing_address,
        "bi": rules.billing_address,
    }
    addresses_df = Tables(spark, source).read(
        "addresses", col("addr_type").isin(*address_types.values())
    )
    directory_df = get_latest_by_type(
        addresses_df, PERSON, "addr_type", address_types, picks.POSTAL_ORDER
    )
    return directory_df.drop(
        *(f"{prefix}_{line}" for prefix in address_types for line in ("line2", "line3"))
    )


def permanent_address_moves(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count moves between states to assess how quickly submitted addresses go stale."""
    has_seq_and_state = isnotnull("seq_no") & (col("state_code") != "")
    is_permanent = picks.permanent_address(rules).eligible
    addresses_df = Tables(spark, source).read(
        "addresses", is_permanent & has_seq_and_state
    )
    states_df = addresses_df.groupBy(PERSON, "seq_no").agg(
        upper(F.max("state_code")).alias("to_state")
    )
    transitions_df = with_previous(
        states_df, [PERSON], [col("seq_no")], "to_state", "from_state"
    )
    return (
        transitions_df.filter("from_state != to_state")
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("moves"), count_distinct(PERSON).alias("persons"))
    )


def email_domain_profile(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile email domains to verify the campus domain and find partial matches."""
    email = col("email")
    campus_domain = rules.campus_domain.lower()
    emails_df = Tables(spark, source).read(
        "emails", email.contains("@") & ~email.endswith("@")
    )
    domain = substring_index(lower(email), "@", -1).alias("domain")
    person_domains_df = emails_df.groupBy(domain, PERSON).agg(
        count("*").alias("rows"),
        F.max(col("status_ind") == rules.active_email).alias("active"),
    )
    match_cases = [
        (col("domain") == campus_domain, "campus"),
        (col("domain").contains(campus_domain), "near"),
    ]
    return person_domains_df.groupBy("domain").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("persons"),
        count_if("active").alias("active_persons"),
        classify(match_cases, "other").alias("campus_match"),
    )


def contact_coverage(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count students by available contact methods, using both current and historical rows."""
    contact_facts = [
        Fact(
            selector.name,
            selector.table,
            isnotnull(_CONTACT_VALUE_COLUMNS[selector.table]),
            selector.eligible,
        )
        for selector in picks.contact_selectors(rules)
    ]
    flags = [fill_null(fact.name, False).alias(fact.name) for fact in contact_facts]
    coverage_df = collect_student_facts(Tables(spark, source), contact_facts)
    return coverage_df.groupBy(*flags).agg(count("*").alias("students"))


def contact_record_ages(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count submitted contact details by the year they were last updated.

    ``passed_over`` counts students with an eligible row that was updated more recently than the
    selected row, which suggests that the submitted value is stale.
    """
    facts, row_specs = [], []
    for selector in picks.contact_selectors(rules):
        row_with_date = struct(selector.recency.row(), "activity_date")
        last_edit_column = f"{selector.name}_edited"
        facts += [
            Fact(selector.name, selector.table, row_with_date, selector.eligible),
            Fact(
                last_edit_column,
                selector.table,
                col("activity_date"),
                selector.eligible,
            ),
        ]
        date_columns = {
            "edited": col(f"{selector.name}.activity_date"),
            "last_edit": col(last_edit_column),
        }
        row_specs.append(
            {"pick": selector.name, "found": isnotnull(selector.name), **date_columns}
        )
    selected_df = (
        collect_student_facts(Tables(spark, source), facts)
        .select(explode_rows(row_specs))
        .filter("found")
    )
    return selected_df.groupBy("pick", year("edited").alias("edited_year")).agg(
        count("*").alias("students"),
        expr("count_if(last_edit > edited) AS passed_over"),
    )


def former_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find each student's most recent former surname, to help locate them in a follow-up study."""
    tables = Tables(spark, source)
    name_version = RecencyOrder("activity_date", ["last_name"]).row()
    surnames_df = (
        tables.read("person_names")
        .groupBy(PERSON, normalize_text("last_name").alias("surname"))
        .agg(
            F.max(is_current_name()).alias("in_use"),
            F.max(name_version).alias("spelling"),
        )
    )
    is_former = isnotnull("surname") & ~col("in_use")
    persons_df = surnames_df.groupBy(PERSON).agg(
        F.max("in_use").alias("has_current_name"),
        F.max(when(is_former, col("spelling"))).alias("latest"),
        count_if(is_former).alias("former_surnames"),
    )
    former_names_df = persons_df.filter(
        "has_current_name AND former_surnames > 0"
    ).selectExpr(
        PERSON,
        "latest.last_name AS former_last_name",
        "latest.activity_date",
        "former_surnames",
    )
    return former_names_df.join(
        tables.raw("study_cohort").select(PERSON).distinct(), PERSON, "left_semi"
    )

"""Reports on student demographics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from rollbook.functions.codes import fill_null, map_codes
from rollbook.functions.text import concat_text
from rollbook.operators.facts import aggregate_facts
from rollbook.operators.joins import attach, union_all
from rollbook.operators.reshape import explode_rows
from rollbook.plans import coding, picks, students
from rollbook.plans.students import bio_facts, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables

DEFAULT_CUTOFF_YEARS = tuple(range(2015, 2023))


def distinct_person_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate race, veteran and attribute entries to one labeled row per person and code."""
    tables = Tables(spark, source)
    code_keys = ["code_type", "code"]
    entries_df = tables.read("person_codes", col("code") != "")
    deduplicated_df = entries_df.groupBy(PERSON, *code_keys).agg(
        count("*").alias("entries"),
        F.min("term_code").alias("first_term"),
        F.max("term_code").alias("last_term"),
    )
    labeled_df = attach(deduplicated_df, tables.read("code_labels"), code_keys)
    return labeled_df.select(
        PERSON, *code_keys, "description", "entries", "first_term", "last_term"
    )


def race_reporting_category(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot races into columns and assign one reporting category per person with a bio record."""
    tables = Tables(spark, source)
    races = coding.Races(rules)
    facts = [students.has_bio(), *bio_facts("sex", "ethnicity_code"), races.fact()]
    persons_df = races.with_labels(
        aggregate_facts(tables.read, PERSON, facts).filter("has_bio"), tables
    )
    prefixes = ("unknown", "amerind", "asian", "black", "nativehaw", "white", "intl")
    categorized_df = persons_df.select(
        PERSON,
        coding.gender("sex", rules).alias("gender"),
        *(
            races.description(code).alias(f"{prefix}_desc")
            for prefix, code in zip(prefixes, rules.race_codes)
        ),
        races.category("ethnicity_code").alias("category_code"),
    )
    return categorized_df.withColumn(
        "category_label", map_codes("category_code", coding.RACE_CATEGORIES)
    )


def race_combination_counts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count students by exact race combination, breaking down the "two or more" category."""
    races = coding.Races(rules)
    facts_df = collect_student_facts(
        Tables(spark, source), [races.fact(), *bio_facts("ethnicity_code")]
    )
    combined_codes = concat_text(
        *(when(races.holds(code), code) for code in sorted(rules.races))
    )
    group_columns = [
        fill_null(combined_codes, "none").alias("races"),
        races.count().alias("race_count"),
    ]
    return facts_df.groupBy(*group_columns).agg(
        count("*").alias("students"),
        count_if(coding.reports_hispanic("ethnicity_code", rules)).alias(
            "hispanic_students"
        ),
    )


def race_gender_headcount(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count students by race reporting category and gender, with subtotals and a grand total."""
    tables = Tables(spark, source)
    races = coding.Races(rules)
    facts = [students.has_bio(), *bio_facts("sex", "ethnicity_code"), races.fact()]
    category = when(col("has_bio"), races.category("ethnicity_code").cast("string"))
    categorized_df = races.with_labels(
        collect_student_facts(tables, facts), tables
    ).select(
        fill_null(category, "none").alias("category"),
        fill_null(coding.gender("sex", rules), "Not reported").alias("gender"),
    )
    counts_df = categorized_df.groupBy("category", "gender").count()
    headcount = fill_null(F.sum("count"), 0).alias("students")
    grouping_sets = [["category", "gender"], ["category"], ["gender"]]
    grouped = counts_df.groupingSets(grouping_sets, "category", "gender")
    # Unlike a cube, a global aggregate returns a grand total row even for empty input.
    return union_all([grouped.agg(headcount), counts_df.agg(headcount)]).fillna("all")


def cohort_representativeness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the demographic distribution of the sample with that of the full population.

    ``ratio`` is a value's share of the sample divided by its share of the population.
    """
    code_columns = ["sex", "marital_code", "citizen_code", "ethnicity_code"]
    attributes = {name: col(name) for name in code_columns}
    attributes["birth_year"] = F.year("birth_date").cast("string")
    population_df = students.build_population(Tables(spark, source), attributes)
    unpivoted_df = population_df.unpivot(
        "is_student", list(attributes), "trait", "trait_value"
    )
    counts_df = unpivoted_df.groupBy("trait", "trait_value").agg(
        count("*").alias("persons"), count_if("is_student").alias("students")
    )
    totals_df = counts_df.groupBy("trait").agg(
        F.sum("students").alias("all_students"), F.sum("persons").alias("all_persons")
    )
    ratio = try_divide("students", "all_students") / (
        col("persons") / col("all_persons")
    )
    return attach(counts_df, totals_df, ["trait"]).select(
        *counts_df.columns, ratio.alias("ratio")
    )


def citizenship_by_cutoff(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    years: Sequence[int] = DEFAULT_CUTOFF_YEARS,
) -> DataFrame:
    """Count students by citizenship status, using 1 January of each year as the visa cutoff."""
    facts = [picks.visa_selector(rules).fact(), *bio_facts("citizen_code")]
    resident_conditions = {
        year: coding.is_permanent_resident_visa("visa", rules, date(year, 1, 1))
        for year in years
    }
    stated_status = coding.stated_citizenship("citizen_code", rules)
    statuses_df = collect_student_facts(Tables(spark, source), facts).select(
        *(
            when(is_resident, coding.PERMANENT_RESIDENT)
            .otherwise(stated_status)
            .alias(f"in_{year}")
            for year, is_resident in resident_conditions.items()
        )
    )
    status_codes = {
        "permanent_residents": coding.PERMANENT_RESIDENT,
        "citizens": coding.CITIZEN,
        "noncitizens": coding.NONCITIZEN,
        "unknown_status": coding.MISSING,
        "uncoded": None,
    }

    def count_statuses(year: int) -> dict[str, object]:
        status = col(f"in_{year}")
        count_exprs = {
            name: count_if(status.eqNullSafe(code))
            for name, code in status_codes.items()
        }
        return {"cutoff_year": year, **count_exprs}

    return statuses_df.select(explode_rows(map(count_statuses, resident_conditions)))


def top_feeder_schools(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Return the top high schools by student count for each graduation year."""
    tables = Tables(spark, source)
    graduates_df = collect_student_facts(
        tables, [picks.school_selector(rules).fact()]
    ).select(
        F.year("school.graduation_date").alias("graduation_year"), "school.school_code"
    )
    by_year_and_school = graduates_df.dropna().groupBy("graduation_year", "school_code")
    counts_df = by_year_and_school.agg(count("*").alias("students"))
    year_totals_df = counts_df.groupBy("graduation_year").agg(
        F.sum("students").alias("year_total")
    )
    rank_window = Window.partitionBy("graduation_year").orderBy(
        desc("students"), "school_code"
    )
    ranked_df = counts_df.withColumn("school_rank", row_number().over(rank_window))
    top_schools_df = ranked_df.filter(col("school_rank") <= top).join(
        year_totals_df, "graduation_year", "left"
    )
    return coding.with_school_name(top_schools_df, tables, "school_code").selectExpr(
        "graduation_year",
        "school_rank",
        "school_code",
        "school_name",
        "students",
        "students / year_total AS share",
    )

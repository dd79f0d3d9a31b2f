"""Imputation models for frequently missing student fields.

Both models score every student. Students with a known value are split by ID into ``train`` and
``test`` sets. The models are fitted only on the training set, so the test set measures accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, month, when, year

from rollbook.functions.codes import classify, fill_null, parse_integer
from rollbook.functions.columns import alias_columns
from rollbook.functions.text import normalize_text, is_full_match
from rollbook.operators.facts import Fact
from rollbook.operators.joins import attach
from rollbook.plans import coding, picks
from rollbook.plans.students import bio_facts, collect_student_facts
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize

# One in this many students with a known value is held out for the test set.
TEST_EVERY = 5

# Peer groups for imputing graduation year, most predictive first. Each entry holds the base year
# column for the graduation offset and the features to group by.
PEER_GROUPS = (
    ("birth_year", ("entry_age", "entry_season", "birth_month")),
    ("birth_year", ("birth_month",)),
    ("entry_year", ("entry_season",)),
)
MIN_PEERS = 5

# Pseudocount that weights the parent group's rate when smoothing a group's in-state rate.
PRIOR_STUDENTS = 4


def graduation_year_imputation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each student's high school graduation year from their birth date and first term.

    The model uses the median offset from a base year to graduation in the closest peer group.
    Medians are robust to sentinel dates in the labels, which would bias a least-squares fit by
    years.
    """
    students_df = materialize(
        _graduation_features(Tables(spark, source), rules), "graduation"
    )
    train_df = students_df.filter("split = 'train'")
    scored_df = students_df
    estimates = []
    for i, (base_year, features) in enumerate(PEER_GROUPS):
        offset = col("known_year") - col(base_year)
        name = f"usual_gap_{i}"
        median = when(count(offset) >= MIN_PEERS, F.median(offset))
        scored_df = attach(
            scored_df, train_df.groupBy(*features).agg(median.alias(name)), features
        )
        estimates.append(col(base_year) + col(name))
    global_median = train_df.agg(F.median("known_year")).scalar()
    estimate = coalesce(
        *estimates, global_median, "entry_year", lit(rules.visa_cutoff.year)
    )
    predicted_year = F.round(estimate).cast("int").alias("predicted_year")
    return scored_df.select(PERSON, "known_year", "split", predicted_year)


def _graduation_features(tables: Tables, rules: Rules) -> DataFrame:
    is_term = is_full_match("term_code", "[0-9]{6}")
    first_term = Fact(
        "first_term", "student_terms", parse_integer("term_code"), is_term, F.min
    )
    facts = [picks.school_selector(rules).fact(), first_term, *bio_facts("birth_date")]
    facts_df = collect_student_facts(tables, facts)
    known_year = year("school.graduation_date")
    entry_year = expr("first_term div 100")
    birth_date = coding.birthday("birth_date", rules)
    columns = {
        "known_year": known_year,
        "split": _assign_split(known_year),
        "birth_year": year(birth_date),
        "birth_month": month(birth_date),
        "entry_year": entry_year,
        "entry_season": col("first_term") % 100,
        "entry_age": entry_year - year(birth_date),
    }
    return facts_df.select(PERSON, *alias_columns(columns))


def residency_imputation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each student's in-state probability from their addresses and citizenship.

    The model is a probability tree that splits by home state, then citizenship, then mailing
    state. Each group's in-state rate is smoothed towards its parent's, so small and unseen groups
    get stable scores. The institution's own state is not a model input.
    """
    facts = [
        picks.residency_selector(rules).fact(),
        picks.permanent_address(rules).fact(),
        picks.mailing_address(rules).fact(),
        *bio_facts("citizen_code"),
    ]
    features = {
        "home_state": "permanent_address.state_code",
        "citizenship": "citizen_code",
        "mailing_state": "mailing_address.state_code",
    }
    status = coding.residency_status("residency.residency_code", rules)
    label = when(status.isin(coding.IN_STATE, coding.OUT_OF_STATE), status)
    features_df = collect_student_facts(Tables(spark, source), facts).select(
        PERSON,
        label.alias("known_status"),
        _assign_split(label).alias("split"),
        *(
            fill_null(normalize_text(column), "").alias(name)
            for name, column in features.items()
        ),
    )
    scored_df = _with_smoothed_rate(
        materialize(features_df, "residency"), list(features)
    )
    return scored_df.select(
        PERSON, "known_status", "split", col("rate").alias("in_state_score")
    )


def _with_smoothed_rate(students_df: DataFrame, features: list[str]) -> DataFrame:
    """Add the in-state ``rate``, smoothed hierarchically from the global rate by each feature."""
    train_df = students_df.filter("split = 'train'")
    global_rate_df = train_df.selectExpr(
        "(count_if(known_status = 1) + 1) / (count(*) + 2)"
    )
    scored_df = students_df.withColumn("rate", global_rate_df.scalar())
    rate = expr(f"(hits + {PRIOR_STUDENTS} * rate) / (peers + {PRIOR_STUDENTS})")
    for depth in range(1, len(features) + 1):
        keys = features[:depth]
        counts_df = train_df.groupBy(*keys).agg(
            F.sum("known_status").alias("hits"), count("*").alias("peers")
        )
        scored_df = attach(scored_df, counts_df, keys).withColumn(
            "rate", coalesce(rate, "rate")
        )
        scored_df = scored_df.drop("hits", "peers")
    return scored_df


def _assign_split(label: Column) -> Column:
    is_holdout = col(PERSON) % TEST_EVERY == 0
    return classify([(label.isNull(), "unknown"), (is_holdout, "test")], "train")

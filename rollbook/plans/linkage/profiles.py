"""Build person profiles and compute pairwise agreement levels.

A profile is the set of a person's attributes: rows of ``kind``, ``value`` and person id for every
name, birth date, SSN and contact detail on file. Profiles are kept in long format because a
catch-all account may have any number of values. Profiles of typical size are also packed into a
*compact profile* (the ``card`` struct), so that a pair can be compared without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_get,
    bit_or,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    get,
    isnotnull,
    levenshtein,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from rollbook.functions.codes import classify, map_codes
from rollbook.functions.columns import row_fingerprint
from rollbook.functions.text import normalize_text, is_valid_number
from rollbook.operators.joins import attach, build_key_prefilter, union_all
from rollbook.operators.reshape import explode_rows
from rollbook.plans import coding
from rollbook.plans.linkage import identifiers
from rollbook.plans.linkage.identifiers import IDENTIFIER_COLUMNS
from rollbook.plans.linkage.match_model import CLOSE, DIFFERENT, COMPARISON_FIELDS, SAME
from rollbook.plans.linkage.names import MAX_NAME_EDITS
from rollbook.rules import Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Tables
from rollbook.storage import materialize

NAME_COLUMNS = ("first_name", "last_name")

# Profiles with more attributes are not compacted and are compared row by row, with the same result.
MAX_CARD_TRAITS = 40

# Maximum edit distance at which two values count as close. Contact details only match exactly.
_MAX_EDITS_BY_FIELD = dict.fromkeys(NAME_COLUMNS, MAX_NAME_EDITS) | {
    "birth_date": 1,
    "ssn": 1,
}


def extract_normalized_names(tables: Tables) -> DataFrame:
    """Return each person's current and former names, normalized for comparison."""
    normalized = (
        nullif(normalize_text(name), lit("")).alias(name) for name in NAME_COLUMNS
    )
    return tables.read("person_names").select(PERSON, *normalized).distinct()


def extract_attributes(tables: Tables, names: DataFrame, rules: Rules) -> DataFrame:
    """Return each person's distinct attributes, excluding values that look like placeholders."""
    birth_date = {
        "kind": "birth_date",
        "value": coding.birthday("birth_date", rules).cast("string"),
    }
    attributes = [
        names.select(
            explode_rows({"kind": name, "value": col(name)} for name in NAME_COLUMNS),
            PERSON,
        ),
        tables.read("person_bio").select(explode_rows([birth_date]), PERSON),
        identifiers.extract_ssns(tables).filter(is_valid_number("value", 9)),
        identifiers.extract_emails(tables),
        identifiers.extract_phone_numbers(tables).filter(is_valid_number("value", 10)),
        identifiers.extract_addresses(tables),
    ]
    return union_all(attributes).filter("value IS NOT NULL").distinct()


def summarize_profiles(attributes: DataFrame, names: DataFrame) -> DataFrame:
    """Return each person's attribute count, bitmask of attribute kinds and canonical id.

    The canonical id (``leader``) is the minimum id among persons with an identical profile.
    """
    full_names = names.selectExpr(
        PERSON, "to_json(struct(first_name, last_name)) AS value"
    )
    hash_parts = (
        bit_xor(part).alias(f"half{n}")
        for n, part in enumerate(row_fingerprint(IDENTIFIER_COLUMNS))
    )
    summaries = (
        union_all([attributes, full_names])
        .groupBy(PERSON)
        .agg(
            count("kind").alias("size"),
            bit_or(
                map_codes(
                    "kind", {kind: 1 << n for n, kind in enumerate(COMPARISON_FIELDS)}
                )
            ).alias("kinds"),
            struct(*hash_parts).alias("profile"),
        )
    )
    canonical_ids = summaries.groupBy("profile").agg(F.min(PERSON).alias("leader"))
    return attach(summaries.filter("size > 0"), canonical_ids, ["profile"]).drop(
        "profile"
    )


def fits_compact_profile() -> Column:
    """Return whether a profile's ``size`` is within the limit for a compact profile."""
    return col("size") <= MAX_CARD_TRAITS


def build_compact_profiles(attributes: DataFrame) -> DataFrame:
    """Build compact profiles from attributes with ``holders``, ``size`` and ``kinds`` columns.

    The ``card`` struct lists each field's values and their frequencies, rarest first. A contact
    detail unique to one person cannot match anyone else, so it is only reflected in ``kinds``.
    """
    is_matchable = (col("holders") > 1) | col("kind").isin(*_MAX_EDITS_BY_FIELD)
    sorted_attributes = sort_array(
        collect_list(struct("holders", *IDENTIFIER_COLUMNS))
    ).alias("traits")
    eligible = attributes.filter(fits_compact_profile() & is_matchable).repartition(
        PERSON
    )
    persons = eligible.groupBy(PERSON, "kinds").agg(sorted_attributes)
    field_exprs = (
        f"filter(traits, trait -> trait.kind = '{field}') AS {field}"
        for field in COMPARISON_FIELDS
    )
    struct_fields = ", ".join(
        f"{f}.value AS {f}, {f}.holders AS {f}_holders" for f in COMPARISON_FIELDS
    )
    by_field = persons.selectExpr(PERSON, "kinds", *field_exprs)
    return by_field.selectExpr(PERSON, f"struct(kinds, {struct_fields}) AS card")


def compare_pairs(
    pairs: DataFrame, attributes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Compute each pair's agreement level per field, using the best match among their values.

    Args:
        pairs: The structs ``a`` and ``b``, each with a person id and a nullable ``card``. Only
            pairs with a missing ``card`` may be duplicated.
        attributes: The persons' attributes, each with its frequency in ``holders``.
        summaries: The output of :func:`summarize_profiles`.

    Returns:
        A materialized DataFrame with the ids ``a`` and ``b`` and each field's agreement level
        (null if either side has no value). For fields that match exactly, ``<field>_holders`` is
        the frequency of the rarest shared value.
    """
    a, b = (col(side)[PERSON] for side in "ab")
    # Self-pairs use the row-based fallback, as they also match on values omitted by compaction.
    can_use_compact = (a != b) & isnotnull("a.card") & isnotnull("b.card")
    frequencies = {
        f"{field}_holders": _min_shared_frequency(field) for field in COMPARISON_FIELDS
    }
    levels = pairs.withColumns(frequencies).withColumns(
        {field: _agreement_level(field) for field in COMPARISON_FIELDS}
    )
    compact_results = levels.select(
        a.alias("a"),
        b.alias("b"),
        can_use_compact.alias("done"),
        *COMPARISON_FIELDS,
        *frequencies,
    )
    compact_results = materialize(compact_results, "pairs")

    fallback_pairs = materialize(
        compact_results.filter("NOT done").select("a", "b").distinct(), "rest"
    )
    prefilter = build_key_prefilter(
        fallback_pairs.select(explode(array("a", "b")).alias(PERSON)).distinct(), PERSON
    )
    attributes = prefilter(attributes).select(PERSON, *IDENTIFIER_COLUMNS, "holders")
    fallback_results = materialize(
        _compare_attribute_rows(fallback_pairs, attributes, prefilter(summaries)),
        "pairs",
    )
    return union_all([compact_results.filter("done").drop("done"), fallback_results])


def _min_shared_frequency(field: str) -> Column:
    """Return the frequency of the rarest value of a field present in both compact profiles."""
    left_values, right_values = (col(f"{side}.card.{field}") for side in "ab")
    frequencies = col(f"a.card.{field}_holders")
    shared_frequencies = F.filter(
        frequencies, lambda _, i: array_contains(right_values, get(left_values, i))
    )
    # Spark interprets lambdas rather than using codegen, so skip them in the usual single-value case.
    fast_path = when(
        array_contains(right_values, get(left_values, 0)), get(frequencies, 0)
    )
    return fast_path.when(size(left_values) > 1, get(shared_frequencies, 0))


def _agreement_level(field: str) -> Column:
    """Return a field's agreement level for two compact profiles. Requires ``<field>_holders``."""
    left_values, right_values = (col(f"{side}.card.{field}") for side in "ab")

    def is_close(left: Column, right: Column) -> Column:
        return levenshtein(left, right, _MAX_EDITS_BY_FIELD[field]) > 0

    levels = [(isnotnull(f"{field}_holders"), SAME)]
    if field in _MAX_EDITS_BY_FIELD:
        any_close = exists(
            left_values, lambda x: exists(right_values, lambda y: is_close(x, y))
        )
        multi_value_case = when(size(left_values) * size(right_values) > 1, any_close)
        levels.append(
            (
                multi_value_case.otherwise(
                    is_close(get(left_values, 0), get(right_values, 0))
                ),
                CLOSE,
            )
        )
    both_present = expr(
        f"bit_get(a.card.kinds & b.card.kinds, {COMPARISON_FIELDS.index(field)}) = 1"
    )
    return classify([*levels, (both_present, DIFFERENT)])


def _compare_attribute_rows(
    pairs: DataFrame, attributes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Compute the :func:`compare_pairs` output for distinct id pairs with profiles of any size."""
    for side in "ab":
        side_summary = summaries.select(PERSON, struct("size", "kinds")).toDF(
            side, f"of_{side}"
        )
        pairs = attach(pairs, side_summary, [side], "inner")
    # Look up the smaller profile's values in the larger profile.
    pairs = pairs.selectExpr(
        "a",
        "b",
        "of_a.kinds & of_b.kinds AS kinds",
        f"if(of_a.size <= of_b.size, a, b) AS {PERSON}",
        "if(of_a.size <= of_b.size, b, a) AS other",
    )
    max_edits = map_codes("kind", _MAX_EDITS_BY_FIELD)
    keyed = attributes.withColumn(
        "exact", when(max_edits.isNull(), col("value")).otherwise("")
    )
    lookup = keyed.selectExpr(
        f"{PERSON} AS other", "kind", "exact", "value AS other_value"
    )
    joined = attach(
        attach(pairs, keyed, [PERSON], "inner"), lookup, ["other", "kind", "exact"]
    )
    is_same = col("value") == col("other_value")
    is_close = levenshtein(
        "value", "other_value", max(_MAX_EDITS_BY_FIELD.values())
    ).between(1, max_edits)
    joined = joined.withColumns(
        {"holders": when(is_same, col("holders")), "close": is_close}
    )

    agg_exprs = []
    for index, field in enumerate(COMPARISON_FIELDS):
        min_frequency = F.min(when(col("kind") == field, col("holders")))
        levels = [
            (min_frequency.isNotNull(), SAME),
            (bool_or((col("kind") == field) & col("close")), CLOSE),
            (bit_get("kinds", lit(index)) == 1, DIFFERENT),
        ]
        agg_exprs += [
            classify(levels).alias(field),
            min_frequency.alias(f"{field}_holders"),
        ]
    return joined.groupBy("a", "b", "kinds").agg(*agg_exprs).drop("kinds")

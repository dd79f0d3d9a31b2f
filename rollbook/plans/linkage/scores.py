"""Score the probability that two person ids refer to the same individual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rollbook.operators.joins import attach, left_join_all, union_all
from rollbook.operators.similarity import find_exact_pairs
from rollbook.plans.linkage import match_model, profiles
from rollbook.plans.linkage.identifiers import IDENTIFIER_COLUMNS
from rollbook.plans.linkage.names import MAX_NAME_EDITS, find_fuzzy_name_matches
from rollbook.plans.linkage.profiles import NAME_COLUMNS
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize

_CONTACT_FIELDS = ("mailbox", "phone", "home")

# Blocking rules: a pair is scored if, for any key, it shares a value from each group of kinds.
_MATCH_KEYS = (
    (("ssn",), (*NAME_COLUMNS, "birth_date", *_CONTACT_FIELDS)),
    (("birth_date",), _CONTACT_FIELDS),
    (("mailbox",), (*NAME_COLUMNS, "phone", "home")),
    (("phone",), ("home",)),
)


def person_match_scores(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score candidate pairs of person ids with an unsupervised match model, for manual review.

    A single shared value may be a placeholder, so a pair is scored only if it matches on:

    - any two of SSN, birth date, email, phone and address, even if names differ or are missing;
    - one of those fields, plus an exact or fuzzy match on both first and last name; or
    - SSN or email, plus an exact match on one name.

    Value frequency affects neither candidate selection nor agreement levels, but agreement on a
    common value carries less weight.

    Ids with identical profiles are paired with their canonical (minimum) id, which represents them
    in all other pairs. The result contains ``match_probability`` and each field's best agreement
    level across the values on file: same, close or different, or null if either person has no
    value. The values themselves are not included.
    """
    tables = Tables(spark, source)
    names = profiles.extract_normalized_names(tables)
    attributes = materialize(
        profiles.extract_attributes(tables, names, rules), "traits"
    )
    summaries = materialize(profiles.summarize_profiles(attributes, names), "profiles")
    canonical = summaries.filter(f"{PERSON} = leader").drop("leader")
    attributes = attach(attributes, canonical, [PERSON], "inner")
    frequencies = (
        attributes.groupBy(*IDENTIFIER_COLUMNS)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    attributes = materialize(
        attach(attributes, frequencies, IDENTIFIER_COLUMNS).fillna({"holders": 1}),
        "holders",
    )
    match_keys = materialize(_find_shared_match_keys(attributes), "keys")
    compact_profiles = materialize(
        _build_profiles_with_keys(attributes, match_keys), "cards"
    )

    # A duplicate profile can reuse the comparison of its canonical profile with itself.
    duplicates = summaries.filter(
        f"{PERSON} != leader AND kinds >= {1 << len(NAME_COLUMNS)}"
    )
    duplicates = duplicates.selectExpr(
        "leader AS a", "leader AS b", f"{PERSON} AS copy"
    )
    extra_pairs = union_all([_find_candidates_by_name(attributes, names), duplicates])
    extra_pairs = extra_pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    pairs = union_all(
        [
            _find_candidates_by_key(match_keys, compact_profiles),
            _join_compact_profiles(extra_pairs, compact_profiles),
        ]
    )
    # Pairs far outnumber persons, so deduplicate without a shuffle: drop pairs whose key arrays
    # overlap, since they are already generated under the shared key.
    pairs = pairs.filter(
        f"a.{PERSON} = b.{PERSON} OR arrays_overlap(a.keys, b.keys) IS NOT TRUE"
    )
    comparisons = profiles.compare_pairs(pairs, attributes, summaries)

    person_count = canonical.count()
    random_pairs = profiles.compare_pairs(
        _join_compact_profiles(
            _generate_random_pairs(canonical, person_count), compact_profiles
        ),
        attributes,
        summaries,
    )
    probability = match_model.fit(
        comparisons, random_pairs, person_count
    ).match_probability()
    duplicates = attach(duplicates, comparisons.filter("a = b"), ["a", "b"])
    return union_all([comparisons.filter("a < b"), duplicates]).select(
        col("a").alias("person_a"),
        coalesce("copy", "b").alias("person_b"),
        probability.alias("match_probability"),
        *match_model.COMPARISON_FIELDS,
    )


def _find_candidates_by_name(attributes: DataFrame, names: DataFrame) -> DataFrame:
    """Find pairs that share a non-name attribute and have a fuzzy match on any full name."""
    shared = attributes.filter((col("holders") > 1) & ~col("kind").isin(*NAME_COLUMNS))
    blocks = shared.select(PERSON, xxhash64(*IDENTIFIER_COLUMNS).alias("block"))
    members = attach(blocks, names.dropna(), [PERSON], "inner").withColumnRenamed(
        PERSON, "member"
    )
    return find_fuzzy_name_matches(
        materialize(members, "members"), MAX_NAME_EDITS
    ).filter("a != b")


def _find_candidates_by_key(
    match_keys: DataFrame, compact_profiles: DataFrame
) -> DataFrame:
    """Find pairs that share a match key.

    Each side includes its compact profile and its keys that sort before the shared key.
    """
    member_expr = (
        f"struct({PERSON}, card, filter(keys, key -> key < block) AS keys) AS member"
    )
    members = attach(match_keys, compact_profiles, [PERSON]).selectExpr(
        "block", member_expr
    )
    return find_exact_pairs(materialize(members, "members"))


def _find_shared_match_keys(attributes: DataFrame) -> DataFrame:
    """Return each person's match keys that are shared with another person, as ``block``."""
    shared = attributes.filter("holders > 1")

    def hash_values(kinds: tuple[str, ...], output_col: str) -> DataFrame:
        filtered = shared.filter(col("kind").isin(*kinds))
        return filtered.select(
            PERSON, "size", xxhash64(*IDENTIFIER_COLUMNS).alias(output_col)
        )

    def build_keys(
        first_group: tuple[str, ...], *other_groups: tuple[str, ...]
    ) -> DataFrame:
        keyed = hash_values(first_group, "block")
        for kinds in other_groups:
            joined = attach(
                hash_values(kinds, "part").drop("size"), keyed, [PERSON], "inner"
            )
            keyed = joined.selectExpr(PERSON, "size", "xxhash64(block, part) AS block")
        return keyed

    match_keys = materialize(union_all(build_keys(*key) for key in _MATCH_KEYS), "keys")
    return attach(
        match_keys,
        match_keys.groupBy("block").count().filter("count > 1"),
        ["block"],
        "left_semi",
    )


def _build_profiles_with_keys(
    attributes: DataFrame, match_keys: DataFrame
) -> DataFrame:
    """Build compact profiles and add each person's shared match ``keys``."""
    key_list = collect_list("block").alias("keys")
    match_keys = (
        match_keys.filter(profiles.fits_compact_profile()).groupBy(PERSON).agg(key_list)
    )
    return left_join_all(
        profiles.build_compact_profiles(attributes), [match_keys], PERSON
    )


def _join_compact_profiles(pairs: DataFrame, compact_profiles: DataFrame) -> DataFrame:
    """Replace the ids ``a`` and ``b`` with structs of person id, compact profile and match keys."""
    for side in "ab":
        pairs = attach(
            pairs.withColumnRenamed(side, PERSON), compact_profiles, [PERSON]
        )
        pairs = pairs.withColumn(side, struct(*compact_profiles.columns)).drop(
            *compact_profiles.columns
        )
    return pairs


def _generate_random_pairs(persons: DataFrame, person_count: int) -> DataFrame:
    """Generate pseudorandom pairs by pairing each person with the next in their hash bucket."""
    person_hash = xxhash64(PERSON)
    window = Window.partitionBy(
        pmod(person_hash, lit(person_count // 1000 + 1))
    ).orderBy(person_hash)
    return persons.select(PERSON, lead(PERSON).over(window)).toDF("a", "b").dropna()

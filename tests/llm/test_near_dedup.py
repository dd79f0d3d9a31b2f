"""Tests for one-permutation MinHash and near-duplicate grouping, using an all-pairs reference."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rollbook.llm import near_dedup, queries
from rollbook.llm.blocks import hash_pairs
from rollbook.llm.minhash import PARITY_WORDS, MinHasher, build_parity_bitmaps
from rollbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from rollbook.storage import materialize
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    lower,
    random_words,
    read_rows,
    words_of,
)
from tests.support import to_multiset, get_physical_plan


def brute_force_dedup(docs, shingle_size):
    """Return the expected rows by computing the Jaccard similarity of all document pairs."""
    shingles = {}
    for doc_id, text in docs:
        words = words_of(lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, first), (b, second) in itertools.combinations(shingles.items(), 2):
        overlap = (
            len(first & second) if len(first) < 2 * len(second) < 4 * len(first) else 0
        )
        if overlap and 100 * overlap >= 80 * (len(first) + len(second) - overlap):
            low, high = sorted((components[a], components[b]))
            components = {
                doc: low if root == high else root for doc, root in components.items()
            }
    return [
        (doc, len(shingles[doc]), root, doc == root) for doc, root in components.items()
    ]


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    hasher = MinHasher(56, 7)
    rng = np.random.default_rng(size)
    match_rates = []
    for _ in range(60):
        hashes = rng.integers(0, 2**64, size + size // 3, np.uint64)
        first = np.sort(hashes[:size])
        second = np.sort(hashes[-size:])
        assert set(hasher.signature(first)) <= set(first)
        parity_diff = (build_parity_bitmaps(first) ^ build_parity_bitmaps(second)).view(
            np.uint64
        )
        assert np.bitwise_count(parity_diff).sum() <= 2 * (size // 3)
        match_rates.append((hasher.signature(first) == hasher.signature(second)).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_batched_sets_get_independent_signatures_and_parity_bitmaps():
    hasher = MinHasher(8, 5)
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.integers(0, 2**64, n, np.uint64))
        for n in (1, 30, 2, 9, 12, 600_000, 1)
    ]
    bin_ids = np.arange(hasher.bins, dtype=np.uint64)
    signatures = hasher.signature(*sets).reshape(len(sets), -1)
    parities = np.unpackbits(build_parity_bitmaps(*sets).view(np.uint8)).reshape(
        len(sets), -1
    )
    for hashes, signature, parity in zip(sets, signatures, parities):
        bin_mins = {
            (value >> 32) * hasher.bins >> 32: value
            for value in reversed(hashes.tolist())
        }
        for bin_id, value in enumerate(signature.tolist()):
            probe_order = [
                bin_id,
                *np.argsort(hash_pairs(bin_ids[[bin_id]] + 1, bin_ids)).tolist(),
            ]
            assert value == next(
                bin_mins[probe] for probe in probe_order if probe in bin_mins
            )
        counts = np.bincount((hashes % len(parity)).astype(int), minlength=len(parity))
        assert parity.tolist() == (counts % 2).tolist()


def test_handles_null_texts_and_duplicate_or_null_ids(spark):
    text = " ".join(random_words(1, 104))
    rows = [(1, None), (2, " "), (3, ""), (3, text), (4, text), (4, text), (None, text)]
    expected_blank = [(1, 0, 1, True), (2, 0, 2, True)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert to_multiset(group_near_duplicates(docs_df)) == to_multiset(
        [*expected_blank, (3, 100, 3, True), (4, 100, 3, False)]
    )
    assert to_multiset(
        group_near_duplicates(docs_df.filter("doc_id < 3"))
    ) == to_multiset(expected_blank)


def test_job_matches_brute_force(spark, sample, awkward):
    for corpus_dir in (sample, awkward):
        expected = brute_force_dedup(read_rows(corpus_dir, "documents"), 4)
        assert to_multiset(queries.near_copies(spark, corpus_dir)) == to_multiset(
            expected
        )


@pytest.mark.parametrize("max_strays", [1, 1000])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, monkeypatch, max_strays
):
    monkeypatch.setattr(near_dedup, "MAX_STRAYS", max_strays)
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 16)
    base = random_words(0, 150)
    texts = [apply_random_edits(base, n, 3 + n % 3) for n in range(150)]
    texts += [apply_random_edits(texts[n], 1000 + n, 3) for n in range(100, 150)]
    texts = [*map(" ".join, texts)]
    expected = brute_force_dedup(enumerate(texts), 5)
    assert 10 < sum(is_retained for *_, is_retained in expected) < 160
    assert to_multiset(
        group_near_duplicates(make_documents_df(spark, texts))
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_strays", [1, 1000])
def test_links_similar_members_that_do_not_match_bucket_centre(
    spark, monkeypatch, max_strays
):
    def assign_single_bucket(self, sets):
        return np.zeros((len(sets), self.bands), np.int64)

    monkeypatch.setattr(MinHasher, "buckets", assign_single_bucket)
    monkeypatch.setattr(near_dedup, "MAX_STRAYS", max_strays)
    texts = [
        random_words(0, 99),
        *(apply_random_edits(random_words(1 + n % 3, 99), n, 1) for n in range(8)),
    ]
    texts += [
        random_words(9, 104),
        random_words(9, 84),
        random_words(11, 104),
        random_words(11, 83),
    ]
    rows = collect_by_id(
        group_near_duplicates(
            make_documents_df(spark, map(" ".join, texts)), SimilarityConfig(bands=1)
        )
    )
    assert [rows[n].component_id for n in range(13)] == [
        0,
        1,
        2,
        3,
        1,
        2,
        3,
        1,
        2,
        9,
        9,
        11,
        12,
    ]


def test_threshold_is_inclusive_and_empty_texts_never_match(spark):
    first = random_words(1, 104)
    second = random_words(2, 104)
    texts = [
        *map(" ".join, [first, first[:84], second, second[:83]]),
        "a  B",
        "A b",
        "",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, texts)
    deduped_df = drop_near_duplicates(docs_df)
    assert (sorted(collect_by_id(deduped_df)), deduped_df.columns) == (
        [0, 2, 3, 4, 6, 7, 8],
        docs_df.columns,
    )


def test_profile_prefilter_has_exact_bounds_and_compact_expression(spark):
    def make_profile(n_shingles, flipped_words):
        return n_shingles, [1 << 62] * flipped_words + [0] * (
            PARITY_WORDS - flipped_words
        )

    candidates = [
        make_profile(90, 20),
        make_profile(90, 21),
        make_profile(72, 0),
        make_profile(71, 0),
        None,
    ]
    profile_type = "struct<n_shingles: long, parity: array<long>>"
    rows = [
        (n, make_profile(90, 0), candidate) for n, candidate in enumerate(candidates)
    ]
    pairs_df = spark.createDataFrame(
        rows, f"n long, profile_a {profile_type}, profile_b {profile_type}"
    )
    filtered_df = pairs_df.filter(
        near_dedup._may_be_similar(SimilarityConfig())
    ).select("n")
    assert get_physical_plan(filtered_df).count("bit_count") == 1
    assert to_multiset(filtered_df) == to_multiset([(0,), (2,)])


def test_bucket_join_avoids_sort_and_splits_skewed_partition(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    monkeypatch.setattr(near_dedup, "materialize", lambda df, _: df)
    docs_df = spark.range(1, 30_001, numPartitions=8)
    sketches_df = docs_df.selectExpr(
        "id AS doc_id", "array(if(id % 3 = 0, 0, id)) AS buckets"
    )
    members_df = near_dedup._bucket_members(sketches_df)
    assert to_multiset(members_df) == to_multiset(
        (doc_id, 0, 3, 10_000) for doc_id in range(3, 30_001, 3)
    )
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(
        members_df
    ) and "Sort" not in get_physical_plan(members_df)


def test_text_join_spreads_hot_key_across_partitions(spark, settings, monkeypatch):
    settings(
        {
            GROUP_LIMIT_SETTING: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Stub out the second join to expose the partitioning of the first.
    monkeypatch.setattr(near_dedup, "attach", lambda df, *_: df)
    edges_df = materialize(
        spark.range(1, 6000, 1, 1).selectExpr("0L AS a", "id AS b"), "star"
    )
    texts_df = spark.range(6000).selectExpr("id", "string(id)")
    partition_counts_df = (
        near_dedup._with_texts(edges_df, texts_df).groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 5999 and max(counts) < 1200


def test_skewed_near_duplicate_cluster_forms_one_component(spark, settings):
    settings({GROUP_LIMIT_SETTING: "10"})
    texts = [
        (
            random_words(n, 120)
            if n % 3
            else apply_random_edits(random_words(0, 120), n, 1)
        )
        for n in range(150)
    ]
    texts = [*map(" ".join, texts)]
    assert to_multiset(
        group_near_duplicates(make_documents_df(spark, texts))
    ) == to_multiset(brute_force_dedup(enumerate(texts), 5))

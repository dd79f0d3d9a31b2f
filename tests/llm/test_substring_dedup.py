"""Tests for recompression anchors and substring deduplication, using a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.blocks import hash_pairs
from rollbook.llm.recompression import find_anchors
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import collect_by_id, make_documents_df, random_words, words_of


def compute_anchors(word_ids, window):
    word_hashes = hash_pairs(np.array(word_ids, np.uint64), 1)
    return find_anchors(word_hashes, np.arange(len(word_hashes) - window + 1), window)


@given(st.data(), st.sampled_from([1, 2, 3, 50]), st.sampled_from([1, 4, 12, 35]))
def test_anchor_signature_is_independent_of_context(data, vocab_size, window):
    def draw_words(min_size, max_size):
        return data.draw(
            st.lists(st.integers(1, vocab_size), min_size=min_size, max_size=max_size)
        )

    prefix = draw_words(0, 30)
    passage = draw_words(window, window)
    gap = draw_words(0, 30)
    signatures, occurrences = compute_anchors(
        prefix + passage + gap + passage + draw_words(0, 9), window
    )
    first = len(prefix)
    second = len(prefix + passage + gap)
    assert signatures[first] == signatures[second]
    assert occurrences[first] != occurrences[second]


def test_anchors_are_sparse_and_rarely_collide():
    word_ids = np.random.default_rng(0).zipf(1.1, 200_000)
    signatures, occurrences = compute_anchors(word_ids, 35)
    assert len(set(occurrences)) < len(word_ids) / 9
    assert len(set(signatures)) > 0.999 * len(set(occurrences))


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (6, 4), (14, 2), (35, 100)]
)
def test_dedup_matches_brute_force_window_counts(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [random_words(n, rng.randrange(150), vocabulary) for n in range(40)]
    for _ in range(40):
        start = rng.randrange(100)
        target = rng.choice(texts)
        insert_at = rng.randrange(len(target) + 1)
        target[insert_at:insert_at] = rng.choice(texts)[
            start : start + window + rng.randint(-1, 6)
        ]
    texts += [texts[0], ["a"] * window, ["b"] * (window + 1), ["c", "d"] * window, []]
    counts = Counter(
        tuple(words[i : i + window])
        for words in texts
        for i in range(len(words) - window + 1)
    )

    result = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, map(" ".join, texts)), window
        )
    )
    for doc_id, words in enumerate(texts):
        duplicate_starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        row = result[doc_id]
        assert {i for span in row.removed for i in range(*span)} == removed
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["Title\n\n  a b\tc\nEnd.\n", "x a  b c", " short\n", " short\n", None]
    result = collect_by_id(
        remove_duplicate_substrings(make_documents_df(spark, texts), window=3)
    )
    assert [result[n].text for n in range(5)] == [
        "Title\n\n  End.\n",
        "x ",
        *texts[2:4],
        "",
    ]

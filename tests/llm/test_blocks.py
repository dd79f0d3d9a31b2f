"""Tests for size-bounded blocks and array-based word tokenization."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.blocks import NON_ALPHANUMERIC, iter_blocks, split_words
from tests.llm.support import lower, words_of

TEXTS = st.lists(st.text("aB 9\t\n\x0b\x00_-É\u00a0世", max_size=12), max_size=6)


def to_word_lists(words):
    tokens = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_document_boundaries(texts):
    assert to_word_lists(split_words([text.encode() for text in texts])) == [
        *map(words_of, texts)
    ]


@given(TEXTS)
def test_extracts_lowercase_alphanumeric_terms(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts
    ]
    assert (
        to_word_lists(split_words([t.encode() for t in texts], NON_ALPHANUMERIC, True))
        == expected
    )


def test_block_sizes_are_independent_of_input_batch_size():
    table = pa.table(
        {"text": [None, "x" * 5000, *("y" * n for n in range(0, 900, 30))]}
    )
    block_sizes = [
        [len(block) for block in iter_blocks(table.to_batches(n), 2000)]
        for n in (1, 7, 100)
    ]
    assert block_sizes[0] == block_sizes[1] == block_sizes[2]
    assert sum(block_sizes[0]) == len(table) and max(block_sizes[0]) <= 7


def test_block_size_includes_all_text_columns():
    pairs = pa.table(
        {"a": range(6), "text_a": ["ha " * 1000] * 6, "text_b": [b"ha", None] * 3}
    )
    assert [len(block) for block in iter_blocks(pairs.to_batches(), 6000)] == [2, 2, 2]

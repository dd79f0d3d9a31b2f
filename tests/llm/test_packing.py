"""Tests for tokenization and packing: lossless round trips, low padding and balanced costs."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import queries, tokenizing
from rollbook.llm.packing import (
    assemble_sequences,
    pack_balanced,
    pack_documents,
    piece_cost,
)
from rollbook.llm.tokenizing import Encoder
from tests.llm.support import edge_case_texts, make_documents_df, read_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


def encode_texts(texts, tokenizer_name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def tiled_length(parts):
    """Assert that the (start, length) parts are contiguous from 0 and return their total length."""
    end = 0
    for start, length in sorted(parts):
        assert start == end and length > 0
        end += length
    return end


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    encoder = Encoder((TOKENIZER_DIR / name).read_text(encoding="utf-8"), 2)
    assert encoder.by_word == (name == queries.TOKENIZER)
    texts = [*edge_case_texts(), "ΟΔΟΣ e \u0301e\u0301 don 't\u0085x </w>"]
    texts.append(" ".join(f"{chr(n)} a{chr(n)}B{chr(n) * 2}'S" for n in range(0x180)))
    for batch in (texts[:2], texts[:8], texts, texts[::-1]):
        ids, bounds = encoder.encode([(text or "").encode() for text in batch])
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == encode_texts(
            batch, name
        )


@given(
    st.lists(st.integers(1, 300), min_size=1, max_size=40),
    st.sampled_from([1, 7, 64, 128]),
)
def test_packs_every_token_exactly_once(sizes, capacity):
    docs = defaultdict(list)
    sequences = defaultdict(list)
    for doc, start, length, sequence, offset in pack_balanced(
        np.array(sizes), capacity, 64
    ):
        docs[doc].append((start, length))
        sequences[sequence].append((offset, length))
    assert [tiled_length(docs[doc]) for doc in range(len(sizes))] == sizes
    assert all(tiled_length(parts) <= capacity for parts in sequences.values())


def test_packing_prefers_lowest_cost_sequence_over_most_free_space():
    pieces = pack_balanced(np.array([60, 35, 35, 20]), capacity=100, crossover=1)
    assert {doc: sequence for doc, _, _, sequence, _ in pieces} == {
        0: 0,
        1: 1,
        2: 1,
        3: 1,
    }


def test_packing_has_lower_cost_variance_than_first_fit():
    sizes = np.random.default_rng(0).lognormal(6, 0.8, 2000).astype(int).clip(1, 3000)
    balanced_costs, first_fit_bins = defaultdict(float), []
    for _, _, length, sequence, _ in pack_balanced(sizes, 4096, 4096):
        balanced_costs[sequence] += piece_cost(length, 4096)
    for size in sorted(sizes, reverse=True):
        first_fit_bins += (
            []
            if any(sum(lengths) + size <= 4096 for lengths in first_fit_bins)
            else [[]]
        )
        next(
            lengths for lengths in first_fit_bins if sum(lengths) + size <= 4096
        ).append(size)
    first_fit_std = np.std(
        [piece_cost(np.array(lengths), 4096).sum() for lengths in first_fit_bins]
    )
    assert np.std([*balanced_costs.values()]) < 0.75 * first_fit_std
    assert len(balanced_costs) * 4096 < 1.01 * sizes.sum()


def test_job_covers_every_token_exactly_once(spark, sample, awkward):
    for corpus_dir in (sample, awkward):
        doc_ids, texts = zip(*read_rows(corpus_dir, "documents"))
        tokens_by_doc = dict(zip(doc_ids, encode_texts(texts)))
        docs, sequences = defaultdict(list), defaultdict(list)
        for piece in queries.packed_pieces(spark, corpus_dir).collect():
            tokens = np.array(tokens_by_doc[piece.doc_id], "<u4")
            assert piece.ids_crc32 == zlib.crc32(
                tokens[piece.start : piece.start + piece.length]
            )
            assert piece.doc_tokens == len(tokens)
            docs[piece.doc_id].append((piece.start, piece.length))
            sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert all(
            tiled_length(docs[doc_id]) == len(tokens)
            for doc_id, tokens in tokens_by_doc.items()
        )
        lengths = [*map(tiled_length, sequences.values())]
        assert max(lengths) <= 4096 and len(lengths) <= 1.01 * sum(lengths) / 4096 + 1


def test_documents_round_trip_across_multiple_pools(spark):
    texts = [None, "a b c", *(f"text number {n} " * n for n in range(40))]
    tokenizer_path = TOKENIZER_DIR / queries.TOKENIZER
    pieces_df = pack_documents(
        make_documents_df(spark, texts), tokenizer_path, 2, capacity=48, pool_bytes=2000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 7, 48).collect()
    }
    rebuilt = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        rebuilt[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert [rebuilt[doc_id] for doc_id in range(len(texts))] == encode_texts(texts)
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        )

"""Tests comparing the GRU to a reference loop and the scores to unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from rollbook.llm import gru, lexicon, queries
from rollbook.llm.language_model import fit_language_model, score_likelihood
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    lower,
    random_words,
    read_rows,
    words_of,
)


def random_weights():
    template = gru.init_weights(np.ones((3, 4)), units=5)
    return template.over(np.random.default_rng(0).normal(0, 0.7, len(template.flat())))


def reference_log_likelihood(weights, symbols):
    """Compute one document's log-likelihood step by step with the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    total, state = 0.0, np.zeros(5)
    for prev_symbol, symbol in zip([-1, *symbols], symbols):
        input_proj = np.split(
            weights.feed @ np.append(weights.embedding[prev_symbol], 1), 3
        )
        hidden_proj = np.split(weights.recur @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(symbol, 4)
        total += log_softmax(weights.classes @ np.append(state, 1))[class_idx]
        total += log_softmax(weights.members[class_idx] @ np.append(state, 1))[
            member_idx
        ]
    return total


@pytest.mark.parametrize(("lanes", "cells"), [(1, 1), (2, 6), (256, 4096)])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    lanes, cells
):
    weights = random_weights()
    offsets = np.array([0, 1, 30, 37, 90, 92])
    symbols = np.random.default_rng(1).integers(0, 12, 92)
    expected = [
        reference_log_likelihood(weights, doc)
        for doc in np.split(symbols, offsets[1:-1])
    ]
    assert gru.log_likelihoods(
        weights, symbols, offsets, lanes, cells
    ) == pytest.approx(expected)


def test_sequence_probabilities_sum_to_one():
    pairs = np.array(
        [(first, second) for first in range(12) for second in range(12)]
    ).ravel()
    scores = gru.log_likelihoods(
        random_weights(), pairs, np.arange(0, len(pairs) + 1, 2)
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    weights = random_weights()
    docs = [[3, 3, 11, 0], [7, 2], [5, 3, 3, 9, 1, 8]]
    inputs = np.array([[-1, 3, 3, 11, -1, 7], [-1, 5, 3, 3, 9, 1]]).T
    targets = np.array([docs[0] + docs[1], docs[2]]).T

    def loss(params):
        return -sum(reference_log_likelihood(weights.over(params), doc) for doc in docs)

    params = weights.flat()
    numerical_grad = [
        (loss(params + d) - loss(params - d)) / 2e-6 for d in 1e-6 * np.eye(len(params))
    ]
    analytic_grad = gru.compute_gradient(weights, inputs, targets, np.zeros((5, 2)))[0]
    assert analytic_grad.flat() == pytest.approx(numerical_grad, abs=1e-6)


@pytest.mark.parametrize(
    ("tables", "one_in"), [("sample", 5000), ("awkward", 2_000_000)]
)
def test_counts_and_base_scores_are_exact(spark, request, monkeypatch, tables, one_in):
    monkeypatch.setattr(lexicon, "FREQUENT_ONE_IN", one_in)
    folder = request.getfixturevalue(tables)
    docs = {
        doc_id: [*words_of(lower(text)), None]
        for doc_id, text in read_rows(folder, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in docs.keys() - held_out_ids for token in docs[doc_id]
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    rows = collect_by_id(queries.likelihood_scores(spark, folder))
    assert rows.keys() == docs.keys()
    for doc_id, tokens in docs.items():
        in_vocab_count = sum(token in counts for token in tokens)
        assert rows[doc_id][1:5] == (
            doc_id in held_out_ids,
            len(tokens),
            in_vocab_count,
            total,
        )
        expected_base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert rows[doc_id].base_score == pytest.approx(expected_base_score, rel=1e-10)
        assert -math.inf < rows[doc_id].score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    rows = queries.likelihood_scores(spark, sample).filter("held_out").collect()
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)
    assert np.mean([row.score > row.base_score for row in rows]) > 0.9


def test_averaged_model_replicas_learn_word_order(spark):
    def make_paired_words(seed):
        return [
            word
            for first in random_words(seed, 100, vocabulary=8)
            for word in (first, f"{first}b")
        ]

    model = fit_language_model(
        make_documents_df(spark, (" ".join(make_paired_words(n)) for n in range(400)))
    )
    texts = [" ".join(make_paired_words(-1)), " ".join(make_paired_words(-1)[::-1])]
    forward, backward = (
        collect_by_id(score_likelihood(make_documents_df(spark, texts), model))[n]
        for n in (0, 1)
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 2 * forward.score


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []))
    rows = collect_by_id(
        score_likelihood(make_documents_df(spark, ["a b", None]), model)
    )
    assert [rows[n][1:3] for n in (0, 1)] == [(3, 0), (1, 0)]
    assert rows[0].base_score == pytest.approx(0) and -math.inf < rows[0].score < 0

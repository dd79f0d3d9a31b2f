"""Tests for the additive model, text features and held-out accuracy on the sample corpus."""

import zlib

import numpy as np
import pytest

from rollbook.llm import quality, queries
from rollbook.llm.additive_model import BoostingConfig, fit
from rollbook.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    edge_case_texts,
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    read_rows,
    write_corpus,
)
from tests.support import to_multiset


def accuracy(model, features, labels):
    return ((model.probabilities(features) >= 0.5) == labels).mean()


def test_main_effects_learn_interval_but_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    interval_labels = abs(features[:, 0]) < 0.4
    xor_labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    interval_model = fit(
        features[:3000], interval_labels[:3000], BoostingConfig(pairs=0)
    )
    assert accuracy(interval_model, features[3000:], interval_labels[3000:]) > 0.97
    additive_model = fit(features[:3000], xor_labels[:3000], BoostingConfig(pairs=0))
    pairwise_model = fit(features[:3000], xor_labels[:3000], BoostingConfig(pairs=1))
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(additive_model, features[3000:], xor_labels[3000:]) < 0.6
    assert accuracy(pairwise_model, features[3000:], xor_labels[3000:]) > 0.93


def test_features_are_computed_independently_per_text():
    actual = dict(
        zip(
            FEATURES,
            extract_text_features([b"x", b"Go go go!\nGo go go!\n# 12", b"12"])[1],
        )
    )
    expected = {
        "words": 8,
        "upper_share": 2 / 24,
        "symbol_share": 1 / 24,
        "stutter_share": 2 / 8,
        "repeated_word_share": 4 / 8,
        "top_word_share": 3 / 8,
        "repeated_bigram_share": 2 / 7,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    texts = [(text or "").encode() for text in edge_case_texts()]
    assert np.allclose(
        extract_text_features(texts),
        [extract_text_features([text])[0] for text in texts],
    )
    assert not extract_text_features([b""]).any()


def test_held_out_recall_exceeds_90_percent_per_class(spark, sample):
    scores = collect_by_id(queries.quality_scores(spark, sample))
    labels = read_rows(sample, "labels")
    for target in (0, 1):
        held_out = [
            scores[doc_id]
            for doc_id, label in labels
            if label == target and scores[doc_id].held_out
        ]
        assert np.mean([row.predicted == target for row in held_out]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_labels = [
        (doc_id, 1 - label if zlib.crc32(str(doc_id).encode()) % 3 == 1 else label)
        for doc_id, label in read_rows(sample, "labels")
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(sample, "documents"), labels=flipped_labels
    )
    assert to_multiset(queries.quality_scores(spark, corpus_dir)) == to_multiset(
        queries.quality_scores(spark, sample)
    )


def test_training_sample_is_capped_and_single_class_yields_constant_score(spark):
    docs_df = make_documents_df(spark, ["text"] * 400 + [None])
    labels_df = make_corpus_df(spark, "labels", [(n, 0) for n in range(1000)])
    model = quality.fit_quality_model(docs_df, labels_df, max_examples=9)
    scores = [row.score for row in quality.score_documents(docs_df, model).collect()]
    assert scores == pytest.approx([0.5 / 10] * 401)


def test_retains_all_documents_when_no_labels_are_valid(spark):
    docs_df = make_documents_df(spark, ["a", "", None])
    labels_df = make_corpus_df(
        spark, "labels", [(0, 0), (0, 1), (1, None), (2, 7), (None, 0), (99, 0)]
    )
    filtered_df = quality.drop_low_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df)
    )
    assert to_multiset(filtered_df) == to_multiset(docs_df)

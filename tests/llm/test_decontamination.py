"""Tests for the positional index, checked against a linear scan, and benchmark decontamination."""

import random

import pytest

from rollbook.llm import inverted_index
from rollbook.llm.decontamination import measure_contamination, drop_contaminated
from rollbook.llm.inverted_index import build_index, document_lengths, find_phrases
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    random_words,
)
from tests.support import to_multiset


def find_phrase_spans(words, phrases, slop):
    """Find the spans matching any phrase by linear scan, merging overlaps."""
    spans = []
    for phrase in phrases:
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            stop = start
            try:
                for term in phrase:
                    stop = words.index(term, stop, start + len(phrase) + slop) + 1
            except ValueError:
                continue
            spans.append([start, stop])
    merged = []
    for start, stop in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


@pytest.mark.parametrize(("slop", "batch", "broadcast"), [(0, 1000, 10**6), (2, 10, 0)])
def test_phrase_search_matches_linear_scan(
    spark, tmp_path, monkeypatch, slop, batch, broadcast
):
    monkeypatch.setattr(inverted_index, "PHRASES_PER_BATCH", batch)
    monkeypatch.setattr(inverted_index, "MAX_BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(inverted_index, "_CANDIDATES_AT_ONCE", 40)
    texts = [
        random_words(n, random.Random(n).randrange(60), vocabulary=5) for n in range(40)
    ]
    query_rows = [
        (str(n // 2), random_words(100 + n, 1 + n % 6, vocabulary=6)) for n in range(40)
    ]
    build_index(
        make_documents_df(spark, map(" ".join, texts)),
        str(tmp_path / "index"),
        segment_bytes=1500,
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.select("segment").distinct().count() > 6

    invalid_rows = [
        ("none", []),
        ("null", None),
        (None, ["w1"]),
        ("gap", ["w1", None]),
        ("blank", [""]),
    ]
    phrases_df = spark.createDataFrame(
        query_rows + invalid_rows, "query_id string, terms array<string>"
    )
    expected = [
        (doc_id, query_id, *span)
        for doc_id, words in enumerate(texts)
        for query_id in {qid for qid, _ in query_rows}
        for span in find_phrase_spans(
            words, [terms for qid, terms in query_rows if qid == query_id], slop
        )
    ]
    assert to_multiset(find_phrases(index_df, phrases_df, slop)) == to_multiset(
        expected
    )
    assert to_multiset(document_lengths(index_df)) == to_multiset(
        enumerate(map(len, texts))
    )


def test_contamination_requires_ten_word_overlap(spark):
    item_words = random_words(1, 30)
    texts = [
        "Before: " + ", ".join(item_words[5:15]).upper() + " after",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        " ".join(item_words[:5] + ["inserted"] + item_words[5:10]),
        None,
    ]
    docs_df = make_documents_df(spark, texts, partitions=1)
    benchmark_df = make_corpus_df(
        spark,
        "benchmark",
        [(7, " ".join(item_words)), (None, " ".join(item_words[5:15]))],
    )
    results = collect_by_id(measure_contamination(docs_df, benchmark_df))
    assert [results[n].n_hit for n in range(5)] == [10, 0, 0, 0, 0]
    assert (results[0].n_words, results[0].item_ids, results[4].item_ids) == (
        12,
        ["", "7"],
        [],
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, slop=1)
    assert (sorted(collect_by_id(clean_df)), clean_df.columns) == (
        [1, 2, 4],
        docs_df.columns,
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_skewed_query_is_split_across_batches(spark, monkeypatch, slop):
    monkeypatch.setattr(inverted_index, "PHRASES_PER_BATCH", 20)
    texts = [random_words(n, 80, vocabulary=8) for n in range(12)]
    query_rows = [
        ("hot" if n % 4 else str(n), random_words(100 + n, 3 + n % 2, 8))
        for n in range(160)
    ]
    phrases_df = spark.createDataFrame(
        query_rows, "query_id string, terms array<string>"
    )
    batch_sizes_df = (
        inverted_index._batch_phrases(phrases_df)[0].groupBy("batch").count()
    )
    assert max(count for _, count in batch_sizes_df.collect()) <= 40

    expected = [
        (doc_id, query_id, *span)
        for doc_id, words in enumerate(texts)
        for query_id in {qid for qid, _ in query_rows}
        for span in find_phrase_spans(
            words, [terms for qid, terms in query_rows if qid == query_id], slop
        )
    ]
    index_df = build_index(make_documents_df(spark, map(" ".join, texts)))
    assert to_multiset(find_phrases(index_df, phrases_df, slop)) == to_multiset(
        expected
    )

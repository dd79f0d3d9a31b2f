"""Tests for the document-to-sequence pipeline stages on synthetic and edge-case data."""

import pytest

import corpus_pipeline
from rollbook.llm.corpus import read_table
from rollbook.storage import materialize
from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_words,
    read_rows,
    write_corpus,
)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean = {n: random_words(n, 150) for n in range(60)}
    texts = {n: " ".join(words) for n, words in clean.items()}
    # Add synthetic low-quality text, exact and near duplicates, and a leaked benchmark item.
    low_quality = {n: "$$$ ".join(random_words(n, 150)) for n in range(100, 130)}
    texts |= low_quality | {200: texts[1], 201: " ".join([*clean[2], "more"])}
    texts[202] = " ".join(random_words(202, 100) + random_words("item", 30)[3:13])
    corpus_dir = write_corpus(
        tmp_path,
        documents=texts.items(),
        labels=[(n, int(n in clean)) for n in [*clean, *low_quality] if n % 5],
        benchmark=[(0, " ".join(random_words("item", 30)))],
    )

    docs_df, expected_ids = read_table(spark, corpus_dir, "documents"), set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {1}, {201}, {202}]
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, expected_ids = result_df, expected_ids - dropped_ids
        assert {n: row.text for n, row in collect_by_id(docs_df).items()} == {
            n: texts[n] for n in expected_ids
        }, name
    assert {
        piece.doc_id
        for piece in corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    } == expected_ids


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", set()),
        ("exact_dedup", {0, 3, 7, 8}),
        ("near_dedup", {4, 8, 9, 15}),
        ("decontamination", {3, 4, 7, 8, 9, 13, 15}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, awkward, tmp_path, name, dropped):
    rows = [(n, text) for n, (_, text) in enumerate(read_rows(awkward, "documents"))]
    docs_df = make_corpus_df(spark, "documents", [*rows, *rows, (None, "no id")])
    corpus_dir = write_corpus(
        tmp_path, benchmark=read_rows(awkward, "benchmark"), labels=[(3, None)]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert collect_by_id(per_doc_df).keys() == set(range(len(rows))) - dropped


def test_empty_corpus_produces_no_pieces(spark, blank):
    assert corpus_pipeline.run_pipeline(spark, blank).collect() == []

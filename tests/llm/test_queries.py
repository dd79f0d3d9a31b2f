"""Tests shared by all corpus jobs: SQL equivalence, empty tables, and null or duplicate IDs."""

import pytest

from rollbook.llm.__main__ import main
from rollbook.llm.queries import JOBS
from rollbook.sql import has_sql
from tests.llm.support import read_rows, write_corpus
from tests.support import assert_same_as_sql, to_multiset


@pytest.mark.parametrize("job", [job for job in JOBS if has_sql(job.__name__)])
def test_job_matches_reference_sql(spark, sample, awkward, job):
    for corpus_dir in (sample, awkward):
        assert_same_as_sql(job(spark, corpus_dir), job.__name__, corpus_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, blank, job):
    assert job(spark, blank).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_null_or_duplicate_ids_do_not_affect_output(
    spark, awkward, tmp_path, settings, job
):
    settings({"spark.sql.shuffle.partitions": "1"})
    docs = read_rows(awkward, "documents")
    pages = read_rows(awkward, "pages")
    duplicated_dir = write_corpus(
        tmp_path,
        documents=[
            *docs,
            *docs,
            (None, "no id"),
            (docs[7][0], "lesser"),
            (docs[3][0], None),
        ],
        labels=[*read_rows(awkward, "labels") * 2, (None, 1)],
        benchmark=read_rows(awkward, "benchmark") * 2,
        pages=[*pages, *pages, (None, "http://a.com/", "no id"), (3, None, None)],
    )
    expected = job(spark, awkward).collect()
    assert len({row[0] for row in expected}) in (len(docs), len(pages))
    assert to_multiset(job(spark, duplicated_dir)) == to_multiset(expected)


def test_cli_writes_job_artifacts_and_result(spark, awkward, tmp_path):
    main(["archived_pages", "--source", awkward, "--output", str(tmp_path)])
    assert any(tmp_path.glob("archives/*.warc.gz"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_rows(awkward, "pages")
    )

"""Tests for exact deduplication."""

from pyspark.sql.functions import length

from rollbook.llm import exact_dedup
from rollbook.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from tests.llm.support import collect_by_id, make_documents_df, make_corpus_df
from tests.support import to_multiset


def test_lowercases_ascii_only_and_treats_null_as_empty(spark):
    docs_df = make_documents_df(
        spark, ["Été", "été", "éTé", None, "", " ", "a b", "A  b"]
    )
    groups = collect_by_id(group_exact_duplicates(docs_df))
    assert [groups[n].keep_id for n in range(8)] == [0, 2, 2, 4, 4, 5, 6, 7]
    assert [groups[n].group_size for n in range(8)] == [1, 2, 2, 2, 2, 1, 1, 1]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = make_documents_df(spark, ["ab", "cd", "AB", "xyz", "cd", "ef"])
    groups = collect_by_id(group_exact_duplicates(docs_df, digest=length))
    assert [groups[n].keep_id for n in range(6)] == [2, 4, 2, 3, 4, 5]


def test_skewed_text_is_grouped_across_salts(spark, settings, monkeypatch):
    settings({GROUP_LIMIT_SETTING: "100"})
    monkeypatch.setattr(exact_dedup, "TASKS_PER_SALT", 3)
    text_expr = "if(id % 3 = 0, 'hot', string(id)) AS text"
    groups_df = group_exact_duplicates(
        spark.range(0, 3000, 1, 12).selectExpr("id AS doc_id", text_expr)
    )
    expected = [(n, 2997, 1000) if n % 3 == 0 else (n, n, 1) for n in range(3000)]
    assert to_multiset(
        groups_df.select("doc_id", "keep_id", "group_size")
    ) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = make_corpus_df(
        spark, "documents", [(1, "a"), (2, "A"), (2, "A"), (3, None), (None, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, "A"), (3, None)]
    )

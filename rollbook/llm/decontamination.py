"""Detect benchmark contamination in a training corpus using its positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, greatest, lit

from rollbook.llm.corpus import exclude_documents
from rollbook.llm.inverted_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)

WINDOW_WORDS = 10


def find_benchmark_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find document spans that match a word n-gram from a benchmark item.

    Items shorter than ``ngram_size`` are matched whole, and items without words never match. Rows
    with the same ID are treated as one item with multiple texts. Null IDs become the empty string.

    Args:
        index_df: The corpus index returned by ``build_index``.
        benchmark_df: Benchmark items with ``item_id`` and ``text`` columns.
        ngram_size: Number of consecutive words from an item that must match.
        slop: Maximum number of extra words allowed within a match.

    Returns:
        ``doc_id``, ``item_id`` as a string, and word offsets ``start`` and ``stop`` (exclusive).
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    query_id = coalesce(col("item_id").cast("string"), lit("")).alias("query_id")
    items_df = benchmark_df.select(query_id, extract_terms("text").alias("words"))
    offsets_df = items_df.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {ngram_size}, 0)))"
    )
    ngrams_df = offsets_df.selectExpr(
        "query_id", f"slice(words, col + 1, {ngram_size}) AS terms"
    )
    return find_phrases(index_df, ngrams_df, slop).withColumnRenamed(
        "query_id", "item_id"
    )


def measure_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's benchmark overlap using :func:`find_benchmark_matches`.

    Texts are never truncated, and null text is treated as empty. Null IDs are dropped, duplicate
    IDs keep the greatest text value, and other columns are ignored. Empty input yields no rows.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match)
        and the sorted matching ``item_ids``. Documents without words have no hits.
    """
    index_df = build_index(docs)
    matches_df = find_benchmark_matches(index_df, benchmark_df, ngram_size, slop)
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(col("stop") - greatest("start", prev_max_stop), lit(0))
    hits_df = (
        matches_df.withColumn("added", new_hit_count)
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    return (
        document_lengths(index_df)
        .join(hits_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any benchmark n-gram, preserving all columns."""
    matches_df = find_benchmark_matches(
        build_index(docs), benchmark_df, ngram_size, slop
    )
    return exclude_documents(docs, matches_df.select("doc_id").distinct())

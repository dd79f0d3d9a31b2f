"""Exact deduplication with skew-safe salted aggregation, using only Spark built-in functions.

Duplicates are aggregated in three stages: map-side within each task, then across neighboring tasks
that share a salt, and finally across all salts. Even a hot key that makes up a third of the corpus
therefore sends only one row per salt to the final stage. Every stage groups by the full text as
well as its digest, so hash collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, spark_partition_id

from rollbook.llm.corpus import lower_ascii, select_texts, exclude_documents
from rollbook.operators.joins import attach, salted_join
from rollbook.storage import materialize

TASKS_PER_SALT = 32

Transform = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def group_exact_duplicates(
    docs: DataFrame, normalize: Transform = lower_ascii, digest: Transform = sha256
) -> DataFrame:
    """Group documents with identical normalized text.

    Null and empty texts form one group. The largest ``doc_id`` in each group is retained.

    Texts are never truncated, and null text is treated as empty. Null IDs are dropped, duplicate
    IDs keep the greatest text value, and other columns are ignored. Empty input yields no rows.

    Returns:
        One row per document with ``doc_id``, ``keep_id`` (the group's retained document),
        ``group_size``, a ``kept`` flag and the ``digest`` of its normalized text.
    """
    hashed_df = _normalize_and_hash(docs, normalize, digest)
    groups_df = materialize(_group_by_content(hashed_df), "copies")
    members_df = _join_to_groups(hashed_df, groups_df).withColumn(
        "kept", expr("doc_id = keep_id")
    )
    return members_df.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents retained by :func:`group_exact_duplicates`, preserving all columns."""
    hashed_df = _normalize_and_hash(docs, lower_ascii, sha256)
    retained_df = _group_by_content(hashed_df).selectExpr("keep_id AS doc_id")
    return exclude_documents(
        docs, hashed_df.select("doc_id").join(retained_df, "doc_id", "left_anti")
    )


def _normalize_and_hash(
    docs: DataFrame, normalize: Transform, digest: Transform
) -> DataFrame:
    normalized_df = select_texts(docs).select(
        "doc_id", normalize(col("text")).alias("content")
    )
    return normalized_df.withColumn("digest", digest(col("content")))


def _group_by_content(hashed_df: DataFrame) -> DataFrame:
    """Aggregate to one row of ``digest``, ``keep_id`` and ``group_size`` per distinct content."""
    salt = (spark_partition_id() / TASKS_PER_SALT).cast("int")
    # Spark runs this aggregation in two phases: map-side, then per salt after the shuffle.
    partial_agg_df = (
        hashed_df.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    groups_df = partial_agg_df.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return groups_df.drop("content")


def _join_to_groups(hashed_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join each document to its duplicate group.

    If there are no hash collisions, the digest alone is the join key, which avoids shuffling the
    text again. Otherwise, fall back to joining on both the digest and the full text.
    """
    if groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        digests_df = materialize(hashed_df.drop("content"), "digests")
        return salted_join(digests_df, groups_df, ["digest"], "inner")
    group_content_df = attach(
        groups_df, hashed_df.selectExpr("doc_id AS keep_id", "content"), ["keep_id"]
    )
    return salted_join(hashed_df, group_content_df, ["digest", "content"], "inner")

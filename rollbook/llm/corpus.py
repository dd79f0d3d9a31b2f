"""Corpus table loading, plus the null and duplicate handling shared by all operators."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from rollbook.operators.joins import broadcast_if_few_rows, salted_join
from rollbook.storage import materialize


def read_table(
    spark: SparkSession, base_dir: str | os.PathLike, name: str
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``base_dir``."""
    return spark.read.parquet(f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null IDs and keep the row with the greatest ``content_col`` value per ID.

    IDs are nearly always unique, so check them for duplicates before shuffling any content.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    tiebreaker = xxhash64(to_json("row"))
    window_spec = Window.partitionBy(f"row.{key}").orderBy(
        desc(f"row.{content_col}"), tiebreaker
    )
    ranked_df = df.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(window_spec)
    )
    return ranked_df.filter("rank = 1").select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` per distinct non-null ID, treating null text as empty."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and anti-join against ``excluded_df``, preserving all columns."""
    ids_df = materialize(excluded_df.select("doc_id"), "dropped")
    docs = deduplicate_by_id(docs)
    return docs.join(
        broadcast_if_few_rows(ids_df), docs["doc_id"] == ids_df["doc_id"], "left_anti"
    )


def find_duplicates_by_digest(digests_df: DataFrame, key: str) -> DataFrame:
    """Return IDs that share a ``digest`` with a smaller ID, with the smallest as ``original``."""
    groups_df = digests_df.groupBy("digest").agg(
        F.min(key).alias("original"), count("*").alias("n")
    )
    duplicates_df = salted_join(
        digests_df,
        materialize(groups_df.filter("n > 1"), "groups"),
        ["digest"],
        "inner",
    )
    return materialize(
        duplicates_df.filter(f"{key} != original").select(key, "original"), "copies"
    )


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign each document a fold using the CRC-32 of its ID string modulo ``n_folds``."""
    return crc32(col(id_col).cast("string")) % n_folds


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, lower() is equivalent to translate() and many times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)

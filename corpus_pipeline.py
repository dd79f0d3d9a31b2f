"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. All stages
except the last filter ``documents`` without modifying rows, and preserve extra columns of any name.

Every stage processes texts without truncation and treats null text as empty. Rows with a null ID
are dropped, duplicate IDs keep the lexicographically greatest text, and empty input yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.quality import drop_low_quality
from rollbook.llm.queries import pack_corpus, train_quality_model
from rollbook.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, none are rejected."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest ID. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per cluster (80% five-word shingle similarity) and all empty texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences in chunks. An empty text yields a single EOS token."""
    return pack_corpus(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Extra columns pass through the filter stages unchanged. Empty input yields no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

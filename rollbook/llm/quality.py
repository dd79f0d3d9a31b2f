"""Quality classifier: an additive model of surface text features, trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from rollbook.llm.additive_model import AdditiveModel, BoostingConfig, fit
from rollbook.llm.blocks import Columns, iter_blocks, map_blocks, to_utf8_bytes
from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.llm.text_features import FEATURES, extract_text_features
from rollbook.storage import materialize

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5

_EXAMPLES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.float64(), "features": pa.list_(pa.float32())}
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict the quality label from text alone.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. With no labels,
    the model scores every text 0.5.

    Args:
        docs: The corpus.
        labels: ``doc_id`` and the label for a subset of the documents.
        label_col: Name of the label column, where 1 means high quality.
        max_examples: Maximum number of labelled documents, sampled by a hash of the id.
            Features are computed on the executors and the model is fitted on the driver.
        boosting: Boosting hyperparameters.
    """
    texts = select_texts(docs)
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).alias("label")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = materialize(
        consistent_labels.join(texts, "doc_id", "left_semi"), "labels"
    )
    sampled_docs = texts.join(
        broadcast(_sample_by_hash(matched_labels, max_examples)), "doc_id"
    )
    examples = (
        map_blocks(sampled_docs, _featurize_block, _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit(features, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks(pa.table({"text": texts}).to_batches())
        scores = [
            model.probabilities(extract_text_features(to_utf8_bytes(block["text"])))
            for block in blocks
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return the ``doc_id`` and ``score`` of every document. Identical texts get the same score.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Other columns are ignored. Empty
    input produces empty output.
    """
    return select_texts(docs).select("doc_id", quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = THRESHOLD
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, with all columns and without a shuffle."""
    return deduplicate_by_id(docs).filter(quality_score(model) >= min_score)


def _sample_by_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows with the smallest id hashes, prefiltering to limit the final task's input."""
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (2 * sample_size + 100) / max(labels.count(), 1)
    return (
        labels.filter(unit_hash <= fraction)
        .orderBy(unit_hash, "doc_id")
        .limit(sample_size)
    )


def _featurize_block(block: pa.RecordBatch) -> Columns:
    features = extract_text_features(to_utf8_bytes(block["text"]))
    return {"doc_id": block["doc_id"], "label": block["label"], "features": [*features]}

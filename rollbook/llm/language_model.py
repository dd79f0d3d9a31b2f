"""Score complete documents with a GRU language model trained on the corpus.

Training runs for one epoch. The corpus is split into a few shards by a hash of the document ID. For
each shard in turn, every task trains its own model replica, and Spark averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    pmod,
    xxhash64,
)

from rollbook.llm import gru
from rollbook.llm.blocks import Columns, iter_blocks, map_blocks, to_utf8_bytes
from rollbook.llm.corpus import select_texts
from rollbook.llm.lexicon import (
    SMOOTHING,
    Lexicon,
    build_lexicon,
    count_tokens,
    tokenize_texts,
)
from rollbook.operators.joins import attach
from rollbook.storage import materialize

# Weights are quantized before averaging so the result does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-20
_TRAIN_BYTES, _SCORE_BYTES = 4 << 20, 8 << 20
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "symbols": pa.float64(),
        "frequent": pa.float64(),
        "n_rare": pa.int64(),
        "rare": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Attributes:
        units: Size of the hidden state and the symbol embeddings.
        classes: Number of output classes.
        class_size: Number of symbols per class.
        window: Number of steps for truncated backpropagation through time.
        lanes: Maximum batch size, in sequences per update.
        schedule: Relative size and learning rate of each corpus shard, in training order.
    """

    units: int = 16
    classes: int = 48
    class_size: int = 48
    window: int = 16
    lanes: int = 256
    schedule: tuple[tuple[int, float], ...] = ((1, 0.02), (3, 0.01), (4, 0.004))


class LanguageModel(NamedTuple):
    """The materialized ``counts`` of all training tokens, the lexicon and the network weights."""

    counts: DataFrame
    lexicon: Lexicon
    weights: gru.Weights


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train the network on the full corpus.

    An empty text yields only the end-of-document token. If the corpus is empty, all tokens are unseen.
    """
    texts = select_texts(docs)
    counts = count_tokens(texts)
    lexicon = build_lexicon(counts, config.classes * config.class_size)
    weights = gru.init_weights(lexicon.masses.reshape(config.classes, -1), config.units)
    bucket = pmod(xxhash64("doc_id"), lit(sum(size for size, _ in config.schedule)))
    first_bucket = 0
    for size, learning_rate in config.schedule:
        shard = texts.filter(bucket.between(first_bucket, first_bucket + size - 1))
        weights = _train(shard, lexicon, weights, learning_rate, config)
        first_bucket += size
    return LanguageModel(counts, lexicon, weights)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability, including its end-of-document token.

    Texts are never truncated, and null text is treated as empty. Rows with a null ID are dropped,
    and duplicate IDs keep the lexicographically greatest text. Other columns are ignored. Empty
    input produces empty output.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (the number of those tokens seen in training), the
        model's ``score``, and a unigram ``base_score`` computed from the smoothed counts alone.
    """
    lexicon = model.lexicon
    score_fn = partial(_score_block, lexicon, model.weights)
    scored = materialize(
        map_blocks(select_texts(docs), score_fn, _SCORES_SCHEMA, _SCORE_BYTES), "scores"
    )
    rare_tokens = scored.select("doc_id", explode("rare").alias("token"))
    rare_stats = (
        attach(rare_tokens, model.counts, ["token"], "inner")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") + SMOOTHING)).alias("found"),
        )
    )
    n_unseen = col("n_rare") - coalesce("n_found", lit(0))
    log_count_sum = (
        col("frequent") + coalesce("found", lit(0)) + n_unseen * math.log10(SMOOTHING)
    )
    total_mass = lexicon.total + SMOOTHING * (lexicon.distinct + 1)
    return scored.join(rare_stats, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - n_unseen).alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_count_sum + col("symbols")).alias("score"),
    )


def _train(
    texts: DataFrame,
    lexicon: Lexicon,
    weights: gru.Weights,
    learning_rate: float,
    config: TrainingConfig,
) -> gru.Weights:
    """Train one replica per partition and average them, weighted by token count in thousands."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(weights, learning_rate, config.window, config.lanes)
        n_tokens = 0
        for block in iter_blocks(batches, _TRAIN_BYTES):
            tokens = tokenize_texts(to_utf8_bytes(block["text"]))
            trainer.learn(
                lexicon.look_up(tokens.vocabulary)[0][tokens.codes], tokens.bounds
            )
            n_tokens += len(tokens.codes)
        if n_tokens:
            quantized = np.rint(trainer.vector / _QUANTIZATION_STEP).astype(np.int64)
            sample_weights = np.full(len(quantized), math.ceil(n_tokens / 1000))
            yield pa.record_batch(
                {
                    "place": np.arange(len(quantized)),
                    "value": quantized,
                    "vote": sample_weights,
                }
            )

    replicas = texts.select("text").mapInArrow(
        train_partition, "place long, value long, vote long"
    )
    means = (
        replicas.groupBy("place")
        .agg(expr("sum(value * vote) / sum(vote) AS mean"))
        .toArrow()
    )
    if not len(means):
        return weights
    return weights.over(
        (means.sort_by("place")["mean"].to_numpy() * _QUANTIZATION_STEP).astype(
            np.float32
        )
    )


def _score_block(
    lexicon: Lexicon, weights: gru.Weights, block: pa.RecordBatch
) -> Columns:
    """Compute partial document scores and list the ``rare`` tokens, whose counts are joined later.

    A token's probability is its symbol's probability * its smoothed count / the symbol's mass.
    """
    tokens = tokenize_texts(to_utf8_bytes(block["text"]))
    symbols, counts = lexicon.look_up(tokens.vocabulary)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[tokens.codes], tokens.bounds[:-1])

    log_probs = gru.log_likelihoods(
        weights, symbols[tokens.codes], tokens.bounds
    ) / math.log(10)
    rare_idx = np.flatnonzero((counts == 0)[tokens.codes])
    rare_bounds = np.searchsorted(rare_idx, tokens.bounds)
    return {
        "doc_id": block["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "symbols": log_probs - sum_by_document(np.log10(lexicon.masses)[symbols]),
        "frequent": sum_by_document(
            np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
        ),
        "n_rare": np.diff(rare_bounds),
        "rare": pa.ListArray.from_arrays(
            rare_bounds, tokens.vocabulary.take(tokens.codes[rare_idx])
        ),
    }

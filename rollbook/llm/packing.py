"""Pack tokenized documents into cost-balanced training sequences.

With per-document attention masking, a piece of n tokens costs n + n^2/crossover: a linear term for
the dense layers and a quadratic term for attention. Sequences of equal length can therefore have
very different compute times, and a training step waits for the slowest.

Each task packs pools of a few megabytes of text, or hundreds of sequences. It allocates the minimum
number of sequences for the pool's tokens and greedily assigns documents, longest first, to the
lowest-cost sequence with enough capacity. Packing needs no shuffle and handles one pool at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.llm.blocks import Columns, map_blocks, to_utf8_bytes
from rollbook.llm.corpus import select_texts
from rollbook.llm.tokenizing import Encoder

CAPACITY = 4096
POOL_BYTES = 6 << 20
# Gaps smaller than this are padded instead of being filled by splitting a document.
MIN_CUT_TOKENS = 16

_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", *_PLACEMENT_COLUMNS, "doc_tokens"), pa.int64())
    | {"cost": pa.float64(), "token_ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    eos_id: int,
    capacity: int = CAPACITY,
    crossover: float = 4096,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one position in a sequence.

    A document is split only if it exceeds ``capacity`` or no sequence has enough space left for it.
    An empty text yields only the EOS token. Ties in length are broken by ascending id.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Other columns are ignored. Empty
    input produces empty output.

    Args:
        docs: The corpus.
        tokenizer_file: A ``tokenizers`` definition file. Executors do not need access to it.
        eos_id: Id of the token appended to each document.
        capacity: Maximum number of tokens per sequence.
        crossover: Length at which attention costs as much as the rest of the model.
        pool_bytes: Bytes of text packed together in one pool.

    Returns:
        One row per piece, mapping ``length`` tokens from position ``start`` of document ``doc_id``
        to ``offset`` in ``sequence_id``. Each row also has the document's total ``doc_tokens``, the
        piece's ``cost`` and its ``token_ids`` as little-endian 32-bit integers. Sequence ids are
        unique but not consecutive.
    """
    if capacity < 1 or crossover <= 0:
        raise ValueError("capacity and crossover must be positive")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_id)
    n_sequences = 0

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        nonlocal n_sequences
        token_ids, bounds = encoder.encode(to_utf8_bytes(pool["text"]))
        sizes = np.diff(bounds)
        doc_idx, start, length, seq_idx, offset = np.array(
            [*pack_balanced(sizes, capacity, crossover)]
        ).T
        sequence_id = (TaskContext.get().partitionId() << 32) + n_sequences + seq_idx
        n_sequences += int(seq_idx.max()) + 1
        return dict(zip(_PLACEMENT_COLUMNS, (start, length, sequence_id, offset))) | {
            "doc_id": pool["doc_id"].take(doc_idx),
            "doc_tokens": sizes[doc_idx],
            "cost": piece_cost(length, crossover),
            "token_ids": [
                token_ids[pos : pos + n].tobytes()
                for pos, n in zip(bounds[doc_idx] + start, length)
            ],
        }

    # Sort within partitions so that a retried task produces the same sequences.
    return map_blocks(
        select_texts(docs).sortWithinPartitions("doc_id"),
        pack_pool,
        _PIECES_SCHEMA,
        pool_bytes,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per training sequence.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` excluding padding, ``cost``, the ordered ``doc_ids`` and
        ``offsets`` of its pieces, and the padded ``token_ids``.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        expr("sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"),
    )
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    tokens_expr = "aggregate(pieces.token_ids, X'', (ids, piece) -> concat(ids, piece))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "cost",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"concat({tokens_expr}, {padding_expr}) AS token_ids",
    )


def piece_cost(length: int | np.ndarray, crossover: float) -> float | np.ndarray:
    """Estimate a piece's compute cost, in units of one token's pass through the dense layers."""
    return length + length * length / crossover


def pack_balanced(
    sizes: np.ndarray, capacity: int, crossover: float
) -> Iterator[tuple[int, ...]]:
    """Bin-pack documents, yielding (document index, start, length, sequence index, offset)."""
    full_chunks, remainders = np.divmod(sizes, capacity)
    n_full = 0
    for doc_idx in np.flatnonzero(full_chunks):
        for start in range(0, full_chunks[doc_idx] * capacity, capacity):
            yield doc_idx, start, capacity, n_full, 0
            n_full += 1

    free_space = np.full(-(-remainders.sum() // capacity), capacity)
    costs = np.zeros(len(free_space))
    for doc_idx in np.argsort(-remainders, kind="stable"):
        remaining = remainders[doc_idx]
        while remaining:
            length = min(remaining, free_space.max())
            if length < min(remaining, MIN_CUT_TOKENS):
                free_space = np.append(free_space, capacity)
                costs = np.append(costs, 0)
                length = remaining
            seq_idx = np.where(free_space >= length, costs, np.inf).argmin()
            yield doc_idx, sizes[
                doc_idx
            ] - remaining, length, n_full + seq_idx, capacity - free_space[seq_idx]
            free_space[seq_idx] -= length
            costs[seq_idx] += piece_cost(length, crossover)
            remaining -= length

"""Executor-side NumPy utilities for processing whole texts in size-bounded Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

BLOCK_BYTES = 1 << 20
# By default Spark sends batches of up to 64 MB, and the JVM and worker each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
# Per-row overhead excluding text. Bounds the row count of a block of empty texts.
_ROW_BYTES = 256
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Columns = Mapping[str, object]


class Words(NamedTuple):
    """Flattened, dictionary-encoded words from a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word.
        bounds: Word offsets. Text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a name-to-column mapping, to size-bounded blocks of rows.

    Also sets a small Arrow batch size limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pydict(func(block), schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, flushing after the row that reaches or exceeds ``block_bytes``."""
    _release_memory()
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_row_bytes(batch))
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
                _release_memory()
    if buffer:
        yield pa.concat_batches(buffer)
    _release_memory()


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size as a fixed overhead plus its string and binary column bytes."""
    sizes = np.full(len(batch), _ROW_BYTES, np.int64)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def find_word_boundaries(
    text: bytes, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) byte offsets of each word."""
    is_word_byte = bytearray(b"\1" * 256)
    for separator in separators:
        is_word_byte[separator] = 0
    word_mask = np.frombuffer(b"\0" + text.translate(is_word_byte) + b"\0", bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    return boundaries[::2], boundaries[1::2]


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts into words on the separators. ``lower`` lowercases ASCII letters only."""
    joined = separators[:1].join(texts)
    starts, stops = find_word_boundaries(joined, separators)
    word_bytes = (joined.lower() if lower else joined).translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned values to 64 bits using the SplitMix64 finalizer."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15) + second
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes

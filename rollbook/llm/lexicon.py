"""Count corpus tokens and map them to language model symbols.

A token is an ASCII-lowercased word or the end-of-document marker, represented by the empty string.
The most common tokens get dedicated symbols. All others are hashed into buckets by their last three
bytes, which retains some language and punctuation information. Tokens in a bucket share one symbol
and split its probability in proportion to their smoothed counts.

The counts grow with the corpus, so they stay in a table. Tasks load only frequent tokens' counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from rollbook.llm.blocks import (
    Columns,
    Words,
    map_blocks,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from rollbook.storage import materialize

SMOOTHING = 0.1
# Number of suffix hash buckets. It is prime so that all three bytes affect the hash.
SUFFIX_BUCKETS = 509
# A token is frequent if it is short and makes up at least 1 / FREQUENT_ONE_IN of the corpus. This
# also caps the number of frequent tokens; by Zipf's law, expect about a twentieth of the cap.
FREQUENT_ONE_IN = 2_000_000
_FREQUENT_BYTES = 32

_COUNT_BYTES = 8 << 20
_COUNTS_SCHEMA = pa.schema({"token": pa.binary(), "count": pa.int64()})


class Lexicon(NamedTuple):
    """Training token statistics and symbol mappings needed by each task.

    Attributes:
        total: Total number of tokens.
        distinct: Number of distinct tokens.
        frequent: The frequent tokens.
        counts: Count of each frequent token.
        own_symbols: Dedicated symbol of each frequent token, or -1 if it uses its suffix bucket.
        ending_symbols: Symbol of each suffix bucket.
        masses: Sum of the smoothed token counts for each symbol. Each suffix bucket also includes
            one unseen token.
    """

    total: int
    distinct: int
    frequent: pa.Array
    counts: np.ndarray
    own_symbols: np.ndarray
    ending_symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 unless the token is frequent."""
        indices = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        dedicated = np.append(self.own_symbols, -1)[indices]
        symbols = np.where(
            dedicated >= 0, dedicated, self.ending_symbols[_hash_suffixes(tokens)]
        )
        return symbols.astype(np.int16), np.append(self.counts, 0)[indices]


def tokenize_texts(texts: Sequence[bytes]) -> Words:
    """Split each text into words and append an end-of-document token."""
    words = split_words(texts, lower=True)
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([b""], pa.large_binary())]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Compute and materialize the exact ``count`` of every ``token`` in the texts."""
    block_counts = map_blocks(
        texts.select("text"), _count_block, _COUNTS_SCHEMA, _COUNT_BYTES
    )
    return materialize(
        block_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )


def build_lexicon(counts: DataFrame, symbols: int) -> Lexicon:
    """Map the counted tokens to the given number of symbols, numbered by descending mass."""
    if not SUFFIX_BUCKETS < symbols <= np.iinfo(np.int16).max:
        raise ValueError(
            f"a lexicon has more than {SUFFIX_BUCKETS} and fewer than 32768 symbols"
        )
    suffix_hash = expr(
        f"bigint(conv(concat('0', hex(substring(token, -3))), 16, 10)) % {SUFFIX_BUCKETS}"
    )
    masses = np.full(symbols, SMOOTHING)
    total = 0
    distinct = 0
    for bucket, count, n_unique in (
        counts.groupBy(suffix_hash).agg(F.sum("count"), F.count("*")).collect()
    ):
        masses[bucket] += count + SMOOTHING * n_unique
        total = total + count
        distinct = distinct + n_unique

    short_tokens = counts.filter(length("token") <= _FREQUENT_BYTES)
    table = short_tokens.filter(col("count") >= total / FREQUENT_ONE_IN).toArrow()
    table = table.sort_by([("count", "descending"), ("token", "ascending")])
    frequent = table["token"].combine_chunks().cast(pa.large_binary())
    top_k = min(len(table), symbols - SUFFIX_BUCKETS)
    masses[SUFFIX_BUCKETS : SUFFIX_BUCKETS + top_k] = (
        table["count"][:top_k].to_numpy() + SMOOTHING
    )
    np.subtract.at(
        masses,
        _hash_suffixes(frequent)[:top_k],
        masses[SUFFIX_BUCKETS : SUFFIX_BUCKETS + top_k].copy(),
    )

    by_mass = np.argsort(-masses, kind="stable")
    symbol_ids = np.argsort(by_mass)
    own_symbols = np.append(
        symbol_ids[SUFFIX_BUCKETS : SUFFIX_BUCKETS + top_k],
        np.full(len(table) - top_k, -1),
    )
    frequencies = table["count"].to_numpy()
    return Lexicon(
        total,
        distinct,
        frequent,
        frequencies,
        own_symbols,
        symbol_ids[:SUFFIX_BUCKETS],
        masses[by_mass],
    )


def _count_block(block: pa.RecordBatch) -> Columns:
    tokens = tokenize_texts(to_utf8_bytes(block["text"]))
    return {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last three bytes modulo ``SUFFIX_BUCKETS``. The array must be unsliced."""
    lengths = pc.binary_length(tokens).to_numpy()
    data = np.frombuffer(bytes(3) + bytes(tokens.buffers()[2] or b""), np.uint8)
    last_idx = lengths_to_offsets(lengths)[1:] + 2
    shifted_bytes = (
        data[last_idx - i].astype(np.int64) * (lengths > i) << 8 * i for i in range(3)
    )
    return sum(shifted_bytes) % SUFFIX_BUCKETS

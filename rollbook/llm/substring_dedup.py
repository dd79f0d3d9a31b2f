"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Three Spark passes identify the unique windows,
each examining less text at a finer granularity:

1. Whole texts are compared by digest. Every window of an exact duplicate is a duplicate, and only
   one copy of the text proceeds to the next pass.
2. Recompression assigns a high-level symbol as the anchor of each span of about ten windows. A
   span is unique if its anchor occurs nowhere else, which resolves most of the corpus.
3. Windows with shared anchors are verified individually using a 128-bit digest of their words.

Each pass counts keys and keeps the location of those that occur once. Spark partially aggregates
these counts before the shuffle, so even a passage found in a third of all texts causes no skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sha2, unhex

from rollbook.llm.blocks import (
    Columns,
    map_blocks,
    concat_ranges,
    split_words,
    to_utf8_bytes,
    find_word_boundaries,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.recompression import find_anchors

WINDOW_WORDS = 35

# Parsing stores about twenty numbers per word, so use small blocks to limit memory.
_PARSE_BYTES = 1 << 20
# "stretch" packs a span of windows into an int64: start index in the upper half, count in the lower.
_ANCHORS_SCHEMA = pa.schema(dict.fromkeys(("anchor", "doc_id", "stretch"), pa.int64()))
_WINDOWS_SCHEMA = pa.schema(
    dict.fromkeys(("upper", "lower", "doc_id", "stretch"), pa.int64())
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates may be in
    the same document and may overlap. They are detected on the original input, and all occurrences
    are removed. Texts shorter than one window are unchanged.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped;
    for duplicate ids, the greatest text is kept. Other columns are ignored. Empty input produces
    empty output.

    Returns:
        One row per document with ``doc_id``, the remaining ``text`` with whitespace preserved,
        ``n_words`` before removal, ``n_removed``, and the ``removed`` word spans, each from
        ``start`` (inclusive) to ``stop`` (exclusive).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # All joins below use doc_id as the join key, so Spark shuffles the texts once and reuses that.
    texts = select_texts(docs)
    canonical_ids = texts.groupBy(unhex(sha2("text", 256))).agg(
        F.min("doc_id").alias("doc_id"), (count("*") == 1).alias("alone")
    )
    canonical_ids = canonical_ids.select("doc_id", "alone")
    distinct_texts = texts.join(canonical_ids, "doc_id").drop("alone")

    anchor_spans = map_blocks(
        distinct_texts,
        partial(_build_anchor_spans, window),
        _ANCHORS_SCHEMA,
        _PARSE_BYTES,
    )
    unique_by_anchor = _find_unique_spans(anchor_spans, ["anchor"])
    candidates = distinct_texts.join(unique_by_anchor, "doc_id", "left")
    window_digests = map_blocks(
        candidates, partial(_digest_windows, window), _WINDOWS_SCHEMA, _PARSE_BYTES
    )
    unique_by_digest = _find_unique_spans(window_digests, ["upper", "lower"]).toDF(
        "doc_id", "verified"
    )

    joined = texts
    for right_df in (canonical_ids, unique_by_anchor, unique_by_digest):
        joined = joined.join(right_df, "doc_id", "left")
    unique_spans_expr = (
        "if(alone, flatten(array_compact(array(cleared, verified))), NULL) AS cleared"
    )
    return map_blocks(
        joined.selectExpr("doc_id", "text", unique_spans_expr),
        partial(_remove_duplicate_windows, window),
        _RESULT_SCHEMA,
    )


def _find_unique_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect the spans whose key occurs exactly once into a ``cleared`` array per ``doc_id``."""
    key_counts = spans.groupBy(*key).agg(
        count("*").alias("count"),
        *(F.max(name).alias(name) for name in ("doc_id", "stretch")),
    )
    unique_spans = key_counts.filter("count = 1")
    return unique_spans.groupBy("doc_id").agg(collect_list("stretch").alias("cleared"))


def _build_anchor_spans(window: int, block: pa.RecordBatch) -> Columns:
    """Group consecutive windows that share an anchor occurrence into spans."""
    words = split_words(to_utf8_bytes(block["text"]))
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    signatures, occurrence_ids = find_anchors(words.hashes(), starts, window)
    span_offsets = np.flatnonzero(np.diff(occurrence_ids, prepend=-1))
    doc_idx = np.searchsorted(words.bounds, starts[span_offsets], side="right") - 1
    return {
        "anchor": signatures[span_offsets].view(np.int64),
        "doc_id": block["doc_id"].take(doc_idx),
        "stretch": (starts[span_offsets] - words.bounds[doc_idx]) << 32
        | np.diff(span_offsets, append=len(starts)),
    }


def _digest_windows(window: int, block: pa.RecordBatch) -> Columns:
    """Emit a single-window span, keyed by digest, for each window not yet known to be unique."""
    digests = bytearray()
    window_starts = []
    counts = []
    for text, unique_spans in zip(to_utf8_bytes(block["text"]), block["cleared"]):
        words = text.split()
        pending = [
            start
            for gap in _iter_uncleared_ranges(unique_spans, len(words) - window + 1)
            for start in range(*gap)
        ]
        for start in pending:
            digests += hashlib.blake2b(
                b" ".join(words[start : start + window]), digest_size=16
            ).digest()
        window_starts += pending
        counts.append(len(pending))
    digest_halves = np.frombuffer(digests, np.int64)
    return {
        "upper": digest_halves[::2],
        "lower": digest_halves[1::2],
        "doc_id": np.repeat(block["doc_id"].to_numpy(), counts),
        "stretch": np.array(window_starts, np.int64) << 32 | 1,
    }


def _remove_duplicate_windows(window: int, block: pa.RecordBatch) -> Columns:
    """Remove the words of every window that was not marked as unique."""
    deduped_texts, n_words, removed_spans = [], [], []
    for text, unique_spans in zip(to_utf8_bytes(block["text"]), block["cleared"]):
        word_offsets = np.append(find_word_boundaries(text)[0], len(text))
        spans: list[tuple[int, int]] = []
        for first, stop in _iter_uncleared_ranges(
            unique_spans, len(word_offsets) - window
        ):
            start = spans.pop()[0] if spans and first <= spans[-1][1] else first
            spans.append((start, stop + window - 1))
        slice_bounds = [
            0,
            *(word_offsets[word_idx] for span in spans for word_idx in span),
            len(text),
        ]
        deduped_texts.append(
            b"".join(text[a:b] for a, b in zip(slice_bounds[::2], slice_bounds[1::2]))
        )
        n_words.append(len(word_offsets) - 1)
        removed_spans.append(spans)
    return {
        "doc_id": block["doc_id"],
        "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
        "n_words": n_words,
        "n_removed": [
            sum(stop - start for start, stop in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
    }


def _iter_uncleared_ranges(
    unique_spans: pa.ListScalar, num_windows: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the ranges of a document's windows that are not covered by a unique span."""
    packed_spans = (
        np.sort(unique_spans.values.to_numpy())
        if unique_spans.is_valid
        else np.empty(0, np.int64)
    )
    span_starts, span_lengths = np.divmod(packed_spans, 1 << 32)
    starts = np.append(0, span_starts + span_lengths)
    stops = np.append(span_starts, num_windows)
    return zip(starts[starts < stops].tolist(), stops[starts < stops].tolist())

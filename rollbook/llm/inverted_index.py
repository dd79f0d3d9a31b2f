"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. Each task converts a few megabytes of text at a time into a
segment with one posting list per term. Posting list size is therefore independent of corpus size,
even for common terms, and building the index requires no shuffle.

A search routes each phrase only to the segments containing its rarest term, along with the posting
lists of the query terms. The lists are then shifted by their offset in the phrase and intersected,
shortest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    forall,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.blocks import (
    NON_ALPHANUMERIC,
    Columns,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    to_utf8_bytes,
)
from rollbook.llm.corpus import lower_ascii, select_texts
from rollbook.operators.joins import attach
from rollbook.storage import materialize, create_temp_folder

SEGMENT_BYTES = 8 << 20
# Approximate number of phrases to search a segment for at a time.
PHRASES_PER_BATCH = 100_000
# Query terms are broadcast up to this size; larger sets use a shuffle join.
MAX_BROADCAST_BYTES = 16 << 20

_CANDIDATES_AT_ONCE = 1 << 20
# Sentinel term for a segment's document offsets. Words are never empty, so it cannot collide.
_BOUNDARY = ""
_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "query_id": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing A to Z."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every term of every document, write the index as Parquet, and return it.

    Args:
        docs: The corpus.
        path: A new output directory, which ``spark.read.parquet`` can load for later searches.
            Defaults to a temporary directory that lasts as long as the application.
        segment_bytes: Target bytes of text per segment. Longer documents are never split.
    """
    spark = docs.sparkSession
    path = path or f"{create_temp_folder(spark, 'index')}/postings"
    postings = map_blocks(
        select_texts(docs), _build_segment, _POSTINGS_SCHEMA, segment_bytes
    )
    # Parquet v2 pages delta-encode the ascending positions.
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    postings.write.options(**write_options).parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of every indexed document."""
    boundaries = index.where(col("term") == _BOUNDARY).select(
        "positions", posexplode("doc_ids")
    )
    length_expr = "bigint(positions[pos + 1] - positions[pos]) AS n_words"
    return boundaries.selectExpr("col AS doc_id", length_expr)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all document spans that match the given phrases.

    Args:
        index: An index returned by :func:`build_index`.
        phrases: ``query_id`` and an array of ``terms``. A query may have multiple phrases. Phrases
            with a null ID, no terms, or a null or empty term match nothing.
        slop: Maximum total number of extra words between the terms, which must appear in order.

    Returns:
        ``doc_id``, ``query_id`` as a string, and the zero-based word offsets ``start`` (inclusive)
        and ``stop`` (exclusive). Overlapping matches of the same query are merged into one span.
    """
    if slop < 0:
        raise ValueError("slop cannot be negative")
    phrases = phrases.where("query_id IS NOT NULL AND size(terms) > 0")
    phrases = phrases.where(forall("terms", lambda term: term != _BOUNDARY))
    phrases = materialize(
        phrases.selectExpr("string(query_id)", "terms").distinct(), "phrases"
    )
    phrases, has_split_queries = _batch_phrases(phrases)

    term_col = explode(array_append("terms", _BOUNDARY)).alias("term")
    query_terms = _broadcast_if_small(phrases.select("batch", term_col).distinct())
    posting_lists = attach(index, query_terms, ["term"], "inner")
    term_stats = materialize(
        posting_lists.select("segment", "batch", "term", "frequency"), "terms"
    )
    routed = attach(
        term_stats, _key_by_rarest_term(phrases, term_stats), ["batch", "term"], "inner"
    )
    segment_queries = routed.selectExpr(
        "segment AS part", "batch AS lot", "query_id", "terms"
    )

    def search_segment(postings: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(queries):
            return _MATCHES_SCHEMA.empty_table()
        return pa.Table.from_pydict(
            _Segment(postings).search(queries, slop), _MATCHES_SCHEMA
        )

    cogrouped = posting_lists.groupBy("segment", "batch").cogroup(
        segment_queries.groupBy("part", "lot")
    )
    matches = cogrouped.applyInArrow(search_segment, from_arrow_schema(_MATCHES_SCHEMA))
    return _merge_matches_across_batches(matches) if has_split_queries else matches


def _batch_phrases(phrases: DataFrame) -> tuple[DataFrame, bool]:
    """Return the phrases with a ``batch`` column, and whether any query was split across batches.

    A query's phrases share a batch so that one task can merge their matches, unless that query
    alone exceeds the batch size.
    """
    n_batches = max(1, math.ceil(phrases.count() / PHRASES_PER_BATCH))
    large_queries = (
        phrases.groupBy("query_id").count().where(col("count") > PHRASES_PER_BATCH)
    )
    if n_batches == 1 or large_queries.isEmpty():
        return (
            phrases.withColumn("batch", pmod(xxhash64("query_id"), lit(n_batches))),
            False,
        )
    batch_hash = expr(
        "if(count IS NULL, xxhash64(query_id), xxhash64(query_id, terms))"
    )
    batched = attach(phrases, large_queries, ["query_id"]).withColumn(
        "batch", pmod(batch_hash, lit(n_batches))
    )
    return materialize(batched.drop("count"), "batches"), True


def _merge_matches_across_batches(matches: DataFrame) -> DataFrame:
    """Merge overlapping spans for each document and query."""
    window = Window.partitionBy("doc_id", "query_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") >= coalesce(prev_max_stop, lit(0)), col("start"))
    spans = matches.withColumn("opening", span_start).select(
        "doc_id", "query_id", F.max("opening").over(window).alias("start"), "stop"
    )
    return spans.groupBy("doc_id", "query_id", "start").agg(F.max("stop").alias("stop"))


def _build_segment(block: pa.RecordBatch) -> Columns:
    """Build posting lists for a block of documents, using its first ``doc_id`` as the segment ID."""
    words = split_words(to_utf8_bytes(block["text"]), NON_ALPHANUMERIC, lower=True)
    by_term = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = np.concatenate(
        [words.bounds, by_term], dtype=np.int32, casting="unsafe"
    )
    frequencies = np.append(len(words.bounds), np.bincount(words.codes))
    boundary = pa.array([_BOUNDARY], pa.large_string())
    id_offsets = np.append(0, np.full(len(frequencies), len(block)))
    return {
        "segment": pa.repeat(block["doc_id"][0], len(frequencies)),
        "term": pa.concat_arrays([boundary, words.vocabulary.view(pa.large_string())]),
        "frequency": frequencies,
        "positions": pa.ListArray.from_arrays(
            lengths_to_offsets(frequencies), positions
        ),
        "doc_ids": pa.ListArray.from_arrays(id_offsets, block["doc_id"]),
    }


def _broadcast_if_small(terms: DataFrame) -> DataFrame:
    estimated_bytes = terms.select(F.sum(octet_length("term") + 32)).first()[0] or 0
    return (
        broadcast(terms)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else terms.hint("merge")
    )


def _key_by_rarest_term(phrases: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Key each phrase by its ``term`` with the lowest corpus frequency."""
    totals = term_stats.groupBy("batch", "term").agg(
        F.sum("frequency").alias("frequency")
    )
    phrase_terms = attach(
        phrases.withColumn("term", explode("terms")), totals, ["batch", "term"]
    )
    rarest = expr("min(struct(coalesce(frequency, 0), term)).term").alias("term")
    return phrase_terms.groupBy("batch", "query_id", "terms").agg(rarest)


class _Segment:
    """One segment's posting lists for the terms in a search."""

    def __init__(self, postings: pa.Table) -> None:
        self.terms = postings["term"].combine_chunks()
        self.frequencies = postings["frequency"].to_numpy()
        self.offsets = lengths_to_offsets(self.frequencies)
        self.positions = pc.list_flatten(postings["positions"]).to_numpy()
        prefixes = np.repeat(np.arange(len(postings)) << 32, self.frequencies)
        self.keys = np.append(prefixes | self.positions, np.iinfo(np.int64).max)
        boundary_row = self.terms.index(_BOUNDARY).as_py()
        self.bounds = postings["positions"][boundary_row].values.to_numpy()
        self.doc_ids = postings["doc_ids"][boundary_row].values.to_numpy()

    def search(self, phrases: pa.Table, slop: int) -> Columns:
        """Return the phrase matches in this segment, merging overlaps within each query."""
        queries = phrases["query_id"].combine_chunks().dictionary_encode()
        query_prefixes = queries.indices.to_numpy().astype(np.int64) << 32
        starts = stops = np.empty(0, np.int64)
        for rows, terms in self._chunks(phrases["terms"].combine_chunks(), slop):
            phrase_idx, start, stop = self._occurrences(terms, slop)
            query = query_prefixes[rows[phrase_idx]]
            starts = np.append(starts, query | start)
            stops = np.append(stops, query | stop)
            starts, stops = _merge_intervals(starts, stops)
        query, start = np.divmod(starts, 1 << 32)
        doc_idx = self._document(start)
        start -= self.bounds[doc_idx]
        return {
            "doc_id": self.doc_ids[doc_idx],
            "query_id": queries.dictionary.take(query),
            "start": start,
            "stop": start + stops - starts,
        }

    def _chunks(
        self, phrases: pa.Array, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, term IDs) of equal-length phrases, chunked by candidate count."""
        lengths = phrases.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        codes = pc.index_in(phrases.flatten(), self.terms).fill_null(-1).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            terms = codes[offsets[rows, None] + np.arange(length)].astype(np.int64)
            has_all_terms = (terms >= 0).all(axis=1)
            rows = rows[has_all_terms]
            terms = terms[has_all_terms]
            cumulative_candidates = np.cumsum(self.frequencies[terms].min(axis=1)) * (
                slop + 1
            )
            split_points = (
                np.flatnonzero(np.diff(cumulative_candidates // _CANDIDATES_AT_ONCE))
                + 1
            )
            yield from zip(np.split(rows, split_points), np.split(terms, split_points))

    def _occurrences(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return each match's phrase index, start and stop, given one row of terms per phrase."""
        by_rarity = np.argsort(self.frequencies[terms], axis=1)
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        phrase_idx = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        anchors = self.positions[
            concat_ranges(self.offsets[rarest], self.frequencies[rarest])
        ]
        start = np.subtract.outer(
            anchors - by_rarity[phrase_idx, 0], np.arange(slop + 1)
        ).ravel()
        phrase_idx = np.repeat(phrase_idx, slop + 1)[start >= 0]
        start = start[start >= 0]
        for offsets in by_rarity.T[1:]:
            expected = start + offsets[phrase_idx]
            in_range = (
                self._next(terms[phrase_idx, offsets[phrase_idx]], expected)
                <= expected + slop
            )
            phrase_idx = phrase_idx[in_range]
            start = start[in_range]

        # Every term is within slop of its expected position; now verify the term order.
        stop = start
        for offset, column in enumerate(terms.T):
            stop = self._next(column[phrase_idx], stop) + 1
            within_slop = stop - start <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            stop = stop[within_slop]
        within_doc = stop <= self.bounds[self._document(start) + 1]
        return phrase_idx[within_doc], start[within_doc], stop[within_doc]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term at or after its position; return an out-of-range position if absent."""
        prefixes = terms << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, prefixes + positions)] - prefixes,
            1 << 32,
        )

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    overlaps = np.flatnonzero(starts[1:] < stops[:-1])
    return np.delete(starts, overlaps + 1), np.delete(stops, overlaps)

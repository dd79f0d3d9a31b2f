"""Near-duplicate detection using MinHash LSH, star-graph candidate pairs and exact verification.

Documents that share a signature band fall into the same bucket. Each member is compared only with
the bucket's centre (its smallest id), so a bucket of n documents yields n - 1 candidate pairs. A
pair becomes an edge if its full shingle sets meet the similarity threshold, and the connected
components are the duplicate groups.

A star graph misses pairs that are similar to each other but not to the centre. When a bucket spans
several components, the members outside its largest component (the outliers, counted in ``strays``)
are therefore compared with the rest. Buckets with many outliers, caused by shared boilerplate, are
first rebucketed by their rarest shingles (prefix filtering), which never separates a similar pair.
The result is the same as comparing all pairs in every bucket.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    row_number,
    struct,
    xxhash64,
)

from rollbook.llm.blocks import (
    Columns,
    map_blocks,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from rollbook.llm.corpus import (
    find_duplicates_by_digest,
    select_texts,
    exclude_documents,
)
from rollbook.llm.minhash import (
    PARITY_WORDS,
    MinHasher,
    build_parity_bitmaps,
    shingle_hashes,
)
from rollbook.operators.components import connected_components
from rollbook.operators.joins import (
    attach,
    broadcast_if_few_rows,
    prefilter_if_large,
    salted_join,
)
from rollbook.storage import materialize

# Buckets with more outliers than this are rebucketed before comparison; the result is unchanged.
# Rebucketing shuffles all of a document's shingles, which costs roughly this many comparisons.
MAX_STRAYS = 1024
# Approximate rows per side of a tile when comparing the members of a multi-component bucket.
TILE_SIDE = 1024

_SKETCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)
_SHINGLES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "component_id": pa.int64(), "bucket": pa.int64()}
)
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with a probability of about (1 - s^rows)^bands. With
    the defaults that is 2 in a million at 0.8, and below 1 in a billion at 0.85 and above.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
        percent: Minimum Jaccard similarity of two shingle sets to form an edge, as a percentage.
        bands: Number of LSH bands, and therefore of buckets per document.
        rows: Number of signature bins per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 56
    rows: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage of at most 100"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group directly or transitively similar documents into connected components.

    A text shorter than one shingle is treated as a single shingle. A text with no words has no
    shingles and matches nothing.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Other columns are ignored. Empty
    input produces empty output.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its component) and ``kept`` (true for the document with that id).
    """
    texts = select_texts(docs)
    sketch_fn = partial(
        _sketch_block, similarity, MinHasher(similarity.bands, similarity.rows)
    )
    sketches = materialize(map_blocks(texts, sketch_fn, _SKETCHES_SCHEMA), "sketches")
    exact_duplicates = find_duplicates_by_digest(
        sketches.filter("n_shingles > 0").select("doc_id", "digest"), "doc_id"
    )
    originals = sketches.join(
        broadcast_if_few_rows(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )

    labelled = attach(
        sketches.select("doc_id", "n_shingles"), exact_duplicates, ["doc_id"]
    )
    labelled = labelled.withColumn("component_id", coalesce("original", "doc_id"))
    for components in _build_components(
        _bucket_members(originals), sketches, texts, similarity
    ):
        labelled = _relabel(labelled, "component_id", components)
    kept_expr = "doc_id = component_id AS kept"
    return labelled.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, preserving all columns."""
    return exclude_documents(
        docs, group_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _sketch_block(
    similarity: SimilarityConfig, hasher: MinHasher, block: pa.RecordBatch
) -> Columns:
    texts = to_utf8_bytes(block["text"])
    hash_sets = shingle_hashes(split_words(texts, lower=True), similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in hash_sets])
    buckets = hasher.buckets([hashes for hashes in hash_sets if len(hashes)]).ravel()
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "digest": [hashlib.sha256(text.lower()).digest() for text in texts],
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * hasher.bands), buckets
        ),
        "parity": pa.FixedSizeListArray.from_arrays(
            build_parity_bitmaps(*hash_sets), PARITY_WORDS
        ),
    }


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a multi-document ``bucket``, with the bucket's ``centre``."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("n")
    )
    # A hash join holds one row per shared bucket in the partition; a merge join sorts all entries.
    shared_buckets = bucket_stats.filter("n > 1").hint("shuffle_hash")
    return materialize(attach(entries, shared_buckets, ["bucket"], "inner"), "buckets")


def _build_components(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> list[DataFrame]:
    """Return component mappings to apply in order: star edges, then any cross-component merges."""
    candidate_ids = members.select("doc_id").distinct()
    profiles = sketches.select(
        "doc_id", struct("n_shingles", "parity").alias("profile")
    )
    profiles = materialize(
        profiles.join(candidate_ids, "doc_id", "left_semi"), "profiles"
    )
    texts = prefilter_if_large(texts, profiles, "doc_id").join(
        profiles, "doc_id", "left_semi"
    )
    texts = materialize(texts, "candidates")

    star_pairs = (
        members.filter("doc_id != centre")
        .selectExpr("centre AS a", "doc_id AS b")
        .distinct()
    )
    for side in ("a", "b"):
        star_pairs = attach(
            star_pairs, profiles.toDF(side, f"profile_{side}"), [side], "inner"
        )
    candidate_pairs = materialize(
        star_pairs.filter(_may_be_similar(similarity)).select("a", "b"), "stars"
    )
    components = connected_components(_verify_pairs(candidate_pairs, texts, similarity))
    components = materialize(components, "components")

    non_centres = members.filter("n > 2 AND doc_id != centre")
    labelled = non_centres.selectExpr("bucket", "doc_id", "doc_id AS component_id")
    mixed_buckets = _find_multi_component_buckets(
        _relabel(labelled, "component_id", components)
    )
    if not (hot_buckets := mixed_buckets.filter(col("strays") > MAX_STRAYS)).isEmpty():
        rebucketed = _find_multi_component_buckets(
            _bucket_by_prefix_shingles(hot_buckets, texts, similarity)
        )
        mixed_buckets = mixed_buckets.filter(col("strays") <= MAX_STRAYS).unionByName(
            rebucketed
        )
    cross_pairs = materialize(
        _find_cross_component_pairs(mixed_buckets, profiles, similarity), "pairs"
    )
    if cross_pairs.isEmpty():
        return [components]
    cross_edges = _verify_pairs(cross_pairs, texts, similarity)
    for side in ("a", "b"):
        cross_edges = _relabel(cross_edges, side, components)
    return [components, connected_components(cross_edges.distinct())]


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes the bucket's ``largest`` component, its outlier count (``strays``) and its
    ``total`` size.
    """
    component_sizes = members.groupBy("bucket", "component_id").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        expr("max(struct(count, component_id)).component_id AS largest"),
        expr("sum(count) - max(count) AS strays"),
        expr("sum(count) AS total"),
    )
    return materialize(
        attach(members, bucket_stats.filter("strays > 0"), ["bucket"], "inner"),
        "divided",
    )


def _bucket_by_prefix_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket documents using prefix filtering, with one bucket per prefix shingle.

    A set's prefix is its k + 1 rarest shingles, where k is the most that a similar set can lack.
    The rarest shingle shared by two similar sets is therefore in both prefixes, while boilerplate
    seldom appears in any.
    """

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        words = split_words(to_utf8_bytes(block["text"]), lower=True)
        hash_sets = shingle_hashes(words, similarity.shingle_words)
        row_indices = np.repeat(np.arange(len(hash_sets)), [*map(len, hash_sets)])
        id_columns = {
            name: block[name].take(row_indices) for name in ("doc_id", "component_id")
        }
        return id_columns | {"bucket": np.concatenate(hash_sets).view(np.int64)}

    docs = texts.join(members.select("doc_id", "component_id").distinct(), "doc_id")
    shingles = map_blocks(docs, explode_shingles, _SHINGLES_SCHEMA)
    with_counts = attach(shingles, shingles.groupBy("bucket").count(), ["bucket"])
    frequency_window = Window.partitionBy("doc_id").orderBy("count", "bucket")
    rank = row_number().over(frequency_window) - 1
    size = count("*").over(Window.partitionBy("doc_id"))
    ranked = with_counts.withColumn(
        "in_prefix", 100 * rank <= (100 - similarity.percent) * size
    )
    return materialize(
        ranked.filter("in_prefix AND count > 1").select(*_SHINGLES_SCHEMA.names),
        "prefixes",
    )


def _find_cross_component_pairs(
    mixed_buckets: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that share a bucket, are in different components and pass the profile filter.

    The first document of each pair is an outlier, so the cost is linear in bucket size for a large
    near-duplicate group with only a few outliers.
    """
    tiled = attach(mixed_buckets, profiles, ["doc_id"]).selectExpr(
        "*",
        f"ceil(strays / {TILE_SIDE}) AS slices_a",
        f"ceil(total / {TILE_SIDE}) AS slices_b",
    )

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "bucket",
            f"pmod(xxhash64(doc_id), slices_{side}) AS slice_{side}",
            f"explode(sequence(0, slices_{other_side} - 1)) AS slice_{other_side}",
            f"doc_id AS {side}",
            f"struct(component_id = largest, component_id) AS rank_{side}",
            f"profile AS profile_{side}",
        )

    outliers = build_join_side(tiled.filter("component_id != largest"), "a", "b").hint(
        "merge"
    )
    joined = outliers.join(
        build_join_side(tiled, "b", "a"), ["bucket", "slice_a", "slice_b"]
    )
    pairs = joined.filter("rank_a < rank_b").filter(_may_be_similar(similarity))
    return pairs.select("a", "b").distinct()


def _may_be_similar(similarity: SimilarityConfig) -> Column:
    """Build a predicate that is false only if set sizes or parity bitmaps rule out a match."""
    size_a = col("profile_a.n_shingles")
    size_b = col("profile_b.n_shingles")
    # Unrolling the sum over the bitmap words generates a method too large for the JVM to compile.
    bit_counts_expr = (
        "zip_with(profile_a.parity, profile_b.parity, (x, y) -> bit_count(x ^ y))"
    )
    hamming_distance = expr(
        f"aggregate({bit_counts_expr}, 0L, (total, n) -> total + n)"
    )

    def is_within_threshold(distance: Column) -> Column:
        percent = similarity.percent
        return distance * (100 + percent) <= (size_a + size_b) * (100 - percent)

    return is_within_threshold(F.abs(size_a - size_b)) & is_within_threshold(
        hamming_distance
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return {*zip(*(words[n:] for n in range(similarity.shingle_words)))} or {
            tuple(words)
        }

    def verify_block(block: pa.RecordBatch) -> Columns:
        is_similar = []
        cached_shingles = lru_cache(maxsize=4)(build_shingles)
        for text_a, text_b in zip(
            to_utf8_bytes(block["text_a"]), to_utf8_bytes(block["text_b"])
        ):
            set_a = cached_shingles(text_a)
            set_b = build_shingles(text_b)
            overlap = len(set_a & set_b)
            is_similar.append(
                100 * overlap
                >= similarity.percent * (len(set_a) + len(set_b) - overlap)
            )
        return {side: block[side].filter(is_similar) for side in _EDGES_SCHEMA.names}

    return map_blocks(_with_texts(pairs, texts), verify_block, _EDGES_SCHEMA)


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text_a`` and ``text_b`` onto materialized pairs.

    A single centre may appear in a third of all pairs. The pair rows are too small for Spark to
    detect the skew, but each gets a copy of the centre's text, so the join counts rows per key and
    salts hot keys with a hash of ``b``.
    """
    with_text_a = salted_join(
        pairs, texts.toDF("a", "text_a"), ["a"], "inner", xxhash64("b")
    )
    return attach(with_text_a, texts.toDF("b", "text_b"), ["b"], "inner")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined = attach(
        df, components.select(col("node").alias(column), "component"), [column]
    )
    return joined.withColumn(column, coalesce("component", column)).drop("component")

"""An exact edit-distance self-join that scales near-linearly with block size.

Uses the symmetric delete algorithm: two strings within k edits become equal after deleting up to k
characters from each. In large blocks, edit distance is therefore computed only for pairs that share
a deletion variant. In small blocks, pairwise comparison is cheaper than generating variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    levenshtein,
    lit,
    overlay,
    struct,
    xxhash64,
)

from rollbook.operators.joins import attach, union_all
from rollbook.storage import materialize

# Maximum number of distinct texts of similar length to compare pairwise.
DIRECT_LIMIT = 48
# Approximate rows per side of each tile in the cross join of two matching texts' members.
TILE_SIDE = 256

_LENGTH_BAND = 32
_PARTS = ("head", "tail")


def find_fuzzy_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    """Find all member pairs in each block whose texts are within ``max_edits`` edits.

    Args:
        members: Distinct rows with non-null ``block``, ``text`` and ``member`` columns.
        max_edits: Maximum number of code point insertions, deletions or substitutions.

    Returns:
        One row per matching pair of input rows, with members ``a`` and ``b`` in either order and
        their edit distance in ``edits``.
    """
    texts = _aggregate_texts(members)
    matches = _self_match_duplicates(texts).unionByName(
        _match_similar_texts(texts.drop("count"), max_edits)
    )
    return _expand_to_member_pairs(materialize(matches, "matches"), members)


def find_exact_pairs(members: DataFrame) -> DataFrame:
    """Find all pairs ``a`` < ``b`` per block, given distinct rows of ``block`` and ``member``."""
    members = members.withColumn("text", lit(""))
    return _expand_to_member_pairs(
        materialize(_self_match_duplicates(_aggregate_texts(members)), "matches"),
        members,
    ).drop("edits")


def find_two_part_fuzzy_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    """Find all member pairs in each block whose heads and tails are both within ``max_edits``.

    Args:
        members: Distinct rows with non-null ``block``, ``head``, ``tail`` and ``member`` columns.
        max_edits: Maximum edit distance, applied separately to the head and the tail.

    Returns:
        One row per matching pair of input rows, with members ``a`` and ``b`` in either order.
    """
    members = members.select("block", struct(*_PARTS).alias("text"), "member")
    block_sizes = members.groupBy("block").agg(
        (count("*") > DIRECT_LIMIT).alias("large")
    )
    texts = materialize(
        attach(_aggregate_texts(members), block_sizes, ["block"], "inner"), "texts"
    )
    small_blocks = texts.filter("NOT large")
    pairwise = _join_texts_on_key(small_blocks, small_blocks, ["block"]).filter(
        "text_a < text_b"
    )
    for part in _PARTS:
        pairwise = pairwise.filter(
            levenshtein(f"text_a.{part}", f"text_b.{part}", max_edits) >= 0
        )
    fuzzy_matches = union_all(
        [pairwise, _match_two_part_texts(texts.filter("large"), max_edits)]
    )
    edits = sum(levenshtein(f"text_a.{part}", f"text_b.{part}") for part in _PARTS)
    matches = union_all(
        [_self_match_duplicates(texts), fuzzy_matches.withColumn("edits", edits)]
    )
    return _expand_to_member_pairs(materialize(matches, "matches"), members).drop(
        "edits"
    )


def _match_two_part_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each matching pair of distinct two-part texts once.

    A pair joins on the more frequent of its heads and the more frequent of its tails: either one
    text is rewritten to the other, or one has its head replaced and the other its tail. Only true
    matches join, and a frequent spelling is not replicated for each of its rare misspellings.
    """
    texts = texts.select("block", "text", "slices", "text.*")
    variants = materialize(_find_spelling_variants(texts, max_edits), "spellings")

    def replace_spelling(df: DataFrame, part: str) -> DataFrame:
        lookup = variants.filter(col("part") == part).selectExpr(
            f"rarer AS {part}", "commoner"
        )
        return (
            attach(df, lookup, [part], "inner")
            .drop(part)
            .withColumnRenamed("commoner", part)
        )

    tails = texts.select("block", "tail")
    new_tail = attach(
        replace_spelling(texts, "tail"), tails, tails.columns, "left_semi"
    )
    new_head = replace_spelling(texts, "head")
    new_tail = materialize(new_tail, "tails")
    rewritten = union_all([new_head, new_tail, replace_spelling(new_tail, "head")])
    join_keys = ["block", *_PARTS]
    return union_all(
        [
            _join_texts_on_key(rewritten, texts, join_keys),
            _join_texts_on_key(new_head, new_tail, join_keys),
        ]
    )


def _find_spelling_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of similar spellings for each ``part``, computed once across all blocks."""
    spellings = union_all(
        texts.selectExpr(f"'{p}' AS block", f"{p} AS text") for p in _PARTS
    )
    frequencies = spellings.groupBy("block", "text").count()
    members = frequencies.selectExpr(
        "block", "text", "struct(count, text, block) AS member"
    )
    return find_fuzzy_pairs(materialize(members, "vocabulary"), max_edits).selectExpr(
        "a.block AS part",
        "least(a, b).text AS rarer",
        "greatest(a, b).text AS commoner",
    )


def _join_texts_on_key(
    left: DataFrame, right: DataFrame, place: list[str]
) -> DataFrame:
    """Inner-join the left and right texts on the key columns in ``place``."""
    left = left.selectExpr(*place, "text AS text_a", "slices AS slices_a")
    right = right.selectExpr(*place, "text AS text_b", "slices AS slices_b")
    return attach(left, right, place, "inner").drop(*_PARTS)


def _aggregate_texts(members: DataFrame) -> DataFrame:
    """Return the member ``count`` and number of hash buckets (``slices``) per block and text."""
    frequencies = members.groupBy("block", "text").count()
    return frequencies.withColumn("slices", ceil(col("count") / TILE_SIDE))


def _self_match_duplicates(texts: DataFrame) -> DataFrame:
    """Return a self-match for each text shared by multiple members."""
    return texts.filter("count > 1").selectExpr(
        "block",
        "text AS text_a",
        "slices AS slices_a",
        "text AS text_b",
        "slices AS slices_b",
        "0 AS edits",
    )


def _match_similar_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the pairs of distinct texts within ``max_edits`` edits."""
    return (
        _find_candidate_pairs(texts, max_edits)
        .withColumn("edits", levenshtein("text_a", "text_b", max_edits))
        .filter("edits > 0")
        .distinct()
    )


def _find_candidate_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find the pairs of texts that share a signature.

    Short texts all share the empty variant, so the join for a hot signature is split into tiles.
    """
    index = _signatures(texts, max_edits)
    sizes = index.filter(col("count") > TILE_SIDE).groupBy("signature").count()
    skewed = sizes.selectExpr("signature", f"ceil(count / {TILE_SIDE}) AS cuts").filter(
        "cuts > 1"
    )
    index = attach(index, materialize(skewed, "signatures"), ["signature"]).fillna(
        {"cuts": 1}
    )

    def build_join_side(side: str, other: str) -> DataFrame:
        return index.selectExpr(
            "signature",
            "block",
            f"text AS text_{side}",
            f"slices AS slices_{side}",
            f"pmod(xxhash64(text), cuts) AS cut_{side}",
            f"explode(sequence(0, cuts - 1)) AS cut_{other}",
        )

    tile_keys = ["signature", "cut_a", "cut_b"]
    pairs = _join_tiles(
        build_join_side("a", "b"), build_join_side("b", "a"), [*tile_keys, "block"]
    )
    return pairs.filter("text_a < text_b").drop(*tile_keys)


def _join_tiles(left: DataFrame, right: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Join small inputs with high fan-out, preventing partition coalescing and broadcasting."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_tiles(df: DataFrame, name: str) -> DataFrame:
        keyed = df.withColumns({"lot": xxhash64(*tile_keys), name: struct(*tile_keys)})
        return keyed.drop(*tile_keys).repartition(num_partitions, "lot")

    # Compare tiles with BETWEEN: equality would make the tile a join key and add another shuffle.
    pairs = (
        partition_tiles(left, "tile")
        .hint("merge")
        .join(partition_tiles(right, "other"), "lot")
    )
    pairs = pairs.filter("tile BETWEEN other AND other")
    return pairs.select("tile.*", "*").drop("lot", "tile", "other")


def _signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for each text such that any two matching texts share at least one."""
    # Overlapping length bands put a rare, very long text in a small group, which avoids generating
    # its many deletion variants.
    bands = f"length(text) div {_LENGTH_BAND}, (length(text) + {max_edits}) div {_LENGTH_BAND}"
    banded = texts.selectExpr("*", f"explode(sequence({bands})) AS band")
    band_sizes = banded.groupBy("block", "band").count().filter("count > 1")
    # Variant generation is the expensive step, so repartition to spread each block across tasks.
    sized = attach(banded, band_sizes, ["block", "band"], "inner").repartition(
        "block", "text"
    )
    variant_expr = f"if(count > {DIRECT_LIMIT}, text, '') AS variant"
    variants = sized.selectExpr("*", variant_expr, "1 AS start")
    for _ in range(max_edits):
        variants = _expand_deletion_variants(variants)
    signature_expr = "xxhash64(block, band, variant) AS signature"
    return variants.selectExpr(signature_expr, "block", "text", "slices", "count")


def _expand_deletion_variants(variants: DataFrame) -> DataFrame:
    """Return each variant plus its single-character deletions at or after ``start``."""
    df = variants.selectExpr(
        "*", "explode(sequence(start, length(variant) + 1)) AS cut"
    )
    # Every deletion within a run of equal characters gives the same variant.
    df = df.filter(
        "cut = start OR substr(variant, cut, 1) != substr(variant, cut - 1, 1)"
    )
    deletion_variant = overlay("variant", lit(""), "cut", 1)
    return df.withColumns({"variant": deletion_variant, "start": col("cut")}).drop(
        "cut"
    )


def _expand_to_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matching text pairs into member pairs.

    Members that share a frequent text are hashed into buckets, and each pair of buckets gets its
    own join key. This distributes pair generation for large duplicate groups across tasks.
    """

    def build_join_side(side: str, other: str) -> DataFrame:
        renamed = members.selectExpr(
            "block", f"text AS text_{side}", f"member AS {side}"
        )
        return attach(renamed, matches, ["block", f"text_{side}"], "inner").selectExpr(
            "*",
            f"pmod(xxhash64({side}), slices_{side}) AS slice_{side}",
            f"explode(sequence(0, slices_{other} - 1)) AS slice_{other}",
        )

    tile_keys = ["block", "text_a", "text_b", "edits", "slice_a", "slice_b"]
    pairs = _join_tiles(build_join_side("a", "b"), build_join_side("b", "a"), tile_keys)
    return pairs.filter("edits > 0 OR a < b").select("a", "b", "edits")

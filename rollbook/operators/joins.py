"""Joins and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rollbook.functions.codes import fill_null
from rollbook.functions.columns import quoted
from rollbook.operators.skew import estimated_bytes, hot_keys, key_hash

# Maximum number of keys to inline in an IN filter.
MAX_LISTED_KEYS = 200
# Maximum number of keys to broadcast: about 100 MB as a hash table of longs.
MAX_BROADCAST_KEYS = 3_000_000
# Below this size it is quicker to shuffle all rows than to count and broadcast the keys first.
MIN_NARROWED_BYTES = 128 << 20
# Size in 64-bit words of the Bloom filter used when there are too many keys to broadcast.
# The false positive rate is 1% at 15 million keys and 10% at 40 million.
BLOOM_WORDS = 3_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_keys(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct keys across all DataFrames."""
    return union_all(df.select(key) for df in dfs).distinct()


def attach(
    rows: DataFrame, side: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table ``side`` with few rows per key.

    Spark broadcasts ``side`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    a hot key across tasks, but only if both inputs come directly from a shuffle and no downstream
    step relies on the join's partitioning. Adding a hash of the key to the join keys guarantees
    both, because no adjacent step is partitioned that way.
    """
    exprs = ["*", f"hash({', '.join(map(quoted, on))}) AS _spread"]
    joined_df = _join(
        rows.selectExpr(*exprs), side.selectExpr(*exprs), ["_spread", *on], how
    )
    return joined_df.drop("_spread")


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salt: Column | None = None,
) -> DataFrame:
    """Join like :func:`attach`, salting hot keys in file scans that may contain duplicate rows.

    Spark detects skew by size in bytes, and duplicates compress to almost nothing, so rows are
    counted per key first. Rows with a hot key are salted by input partition, and the matching
    ``side`` rows are replicated for each salt. Without hot keys this is a plain join, which can
    reuse the partitioning of ``side``.

    If a key's rows differ, an integer ``salt`` derived from them distributes them evenly, even when
    they are all in one file.
    """
    hot_keys_df = hot_keys(rows, on)
    if hot_keys_df is None:
        return _join(rows, side, on, how)
    num_salts = col("_pieces")
    salt = pmod(spark_partition_id() if salt is None else salt, num_salts).cast("int")
    salted_df = with_salt_counts(rows, on, hot_keys_df).withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    lookup_df = with_salt_counts(side, on, hot_keys_df).withColumn("_salt", all_salts)
    return attach(salted_df, lookup_df.drop("_pieces"), [*on, "_salt"], how).drop(
        "_salt", "_pieces"
    )


def with_salt_counts(
    rows: DataFrame, key: Sequence[str], hot_df: DataFrame
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for each row's key (1 unless the key is hot)."""
    joined_df = attach(
        rows.select("*", key_hash(key)), broadcast_if_few_rows(hot_df), ["_key_hash"]
    )
    return joined_df.withColumn("_pieces", fill_null("_pieces", 1)).drop("_key_hash")


def broadcast_if_few_rows(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within ``MAX_BROADCAST_KEYS``.

    Triggers a count. Intended for materialized DataFrames with one or two numeric columns.
    """
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def left_join_all(
    base_df: DataFrame, right_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join DataFrames that each have at most one row per key, reusing one partitioning."""
    for right_df in right_dfs:
        base_df = _join(base_df, right_df, [key], "left")
    return base_df


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which may contain duplicates."""
    return salted_join(rows, keys_df.select(key).distinct(), [key], "left_semi")


def prefilter_if_large(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter rows by ``keys_df`` before a shuffle, if the input is large enough to benefit."""
    return (
        rows
        if estimated_bytes(rows) < MIN_NARROWED_BYTES
        else build_key_prefilter(keys_df, key)(rows)
    )


def build_key_prefilter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops nearly all rows not matching ``keys_df`` without shuffling them.

    A small key set becomes an IN filter for Parquet predicate pushdown. Larger sets are broadcast
    directly, and the largest as a fixed-size Bloom filter. The Bloom filter allows false positives,
    so the caller must still check membership after its own shuffle.
    """
    keys_df = keys_df.select(key)
    num_keys = keys_df.count()
    if num_keys <= MAX_LISTED_KEYS:
        key_values = [value for [value] in keys_df.collect()]
        return lambda rows: rows.filter(col(key).isin(key_values))
    if num_keys <= MAX_BROADCAST_KEYS:
        return lambda rows: _join(rows, broadcast(keys_df), [key], "left_semi")
    word_index = pmod(xxhash64(key), lit(BLOOM_WORDS))
    mask = expr(
        " | ".join(f"shiftleft(1L, hash({quoted(key)}, {n}) & 63)" for n in range(3))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return lambda rows: rows.join(broadcast(bloom_df), might_contain, "left_semi")


def flag_members(rows: DataFrame, keys_df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a flag column that is 1 if the row's key is in ``keys_df``, otherwise 0."""
    flags_df = keys_df.select(key).distinct().withColumn(name, lit(1))
    return salted_join(rows, flags_df, [key]).withColumn(name, fill_null(name, 0))


def crosswalk(
    rows: DataFrame, mapping_df: DataFrame, key: str, id_column: str, position: str
) -> DataFrame:
    """Add the ID from each key's first mapping entry by ``position``, even if that ID is null."""
    first_id_df = mapping_df.groupBy(key).agg(
        min_by(id_column, position).alias(id_column)
    )
    return salted_join(rows, first_id_df, [key])


def _join(rows: DataFrame, side: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join, preserving the column order of ``rows`` and rejecting duplicate non-key columns."""
    common_columns = {c.lower() for c in rows.columns} & {
        c.lower() for c in side.columns
    }
    if conflicts := sorted(common_columns - {c.lower() for c in on}):
        raise ValueError(
            f"both sides of the join have the columns {', '.join(conflicts)}"
        )
    joined_df = rows.join(side, list(on), how)
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*rows.columns, *joined_df.columns]))
    )

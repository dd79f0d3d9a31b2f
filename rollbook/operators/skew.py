"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, xxhash64

from rollbook.storage import materialize

# Session config key and default for the maximum number of rows per key in a single task.
GROUP_LIMIT_SETTING = "spark.rollbook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def key_hash(key: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns."""
    return xxhash64(*key).alias("_key_hash")


def hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Find the keys whose row count exceeds the group limit, or return None if there are none.

    Returns:
        ``_key_hash`` and ``_pieces``, the number of salt buckets needed to bring the key within
        the limit. The result size is at most the input row count divided by the limit.
    """
    limit = group_limit(rows.sparkSession)
    if rows.count() <= limit:
        return None
    hot_counts_df = rows.groupBy(key_hash(key)).count().filter(col("count") > limit)
    num_salts = ceil(col("count") / limit).cast("int").alias("_pieces")
    hot_keys_df = materialize(hot_counts_df.select("_key_hash", num_salts), "hot-keys")
    return None if hot_keys_df.isEmpty() else hot_keys_df


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes, based on file sizes, without triggering a job."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))

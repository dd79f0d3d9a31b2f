"""Skew-tolerant row numbering, lag and running aggregates.

A window function sorts each group in a single task. These operators detect skewed groups first and
route them through a range-partitioned sort that distributes each group across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rollbook.operators.joins import attach, union_all, with_salt_counts
from rollbook.operators.skew import group_limit, hot_keys
from rollbook.storage import materialize


def number_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, without gaps or duplicates."""
    regular_df, skewed_df = _split_skewed_groups(df, key)
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    numbered_df = regular_df.withColumn(name, row_number.cast("bigint"))
    if skewed_df is None:
        return numbered_df
    return numbered_df.unionByName(_number_across_tasks(skewed_df, key, order, name))


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    check_skew: bool = True,
) -> DataFrame:
    """Add the previous row's ``value`` (lag) within each group, or null for the first row."""
    regular_df, skewed_df = _split_skewed_groups(df, key) if check_skew else (df, None)
    result = regular_df.withColumn(
        name, lag(value).over(Window.partitionBy(*key).orderBy(*order))
    )
    if skewed_df is None:
        return result

    def build_join_key(offset: int) -> Column:
        return struct(*key, (col("_number") + offset).alias("_number")).alias("_place")

    numbered_df = _number_across_tasks(skewed_df, key, order, "_number")
    lagged_df = numbered_df.select(build_join_key(1), col(value).alias(name))
    joined_df = numbered_df.select(*df.columns, build_join_key(0)).join(
        lagged_df, "_place", "left"
    )
    return result.unionByName(joined_df.drop("_place"))


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    aggs: Mapping[str, Callable[[str], Column]],
    check_skew: bool = True,
) -> DataFrame:
    """Replace columns with their running aggregates within each group.

    ``aggs`` maps each column to an aggregate function, which must be able to merge its own partial
    results, as ``max`` can.
    """

    def accumulate(
        input_df: DataFrame, by: Sequence[str], sort: Sequence[Column]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*by)
            .orderBy(*sort)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: agg(name).over(window) for name, agg in aggs.items()}
        )

    regular_df, skewed_df = _split_skewed_groups(df, key) if check_skew else (df, None)
    result = accumulate(regular_df, key, order)
    if skewed_df is None:
        return result

    # Split skewed groups into chunks and seed each with a row aggregating all preceding chunks.
    chunk = expr(f"_number div {group_limit(df.sparkSession)}")
    chunked_df = _number_across_tasks(skewed_df, key, order, "_number").withColumn(
        "_chunk", chunk
    )
    partials = chunked_df.groupBy(*key, (col("_chunk") + 1).alias("_chunk"))
    partials = partials.agg(*(agg(name).alias(name) for name, agg in aggs.items()))
    seeded_df = union_all([chunked_df, accumulate(partials, key, [col("_chunk")])])
    running_df = accumulate(seeded_df, [*key, "_chunk"], [asc_nulls_first("_number")])
    return result.unionByName(
        running_df.filter("_number IS NOT NULL").select(*df.columns)
    )


def apply_with_skew_split(
    df: DataFrame, key: Sequence[str], steps: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``steps`` separately to regular and skewed groups, then union the results.

    ``steps`` receives one subset and a flag indicating whether it is skewed, which it should pass
    on as ``check_skew``. Regular groups are then counted once rather than at every step, and their
    windows can share a shuffle. The steps must not combine groups or increase their size.
    """
    regular_df, skewed_df = _split_skewed_groups(df, key)
    result = steps(regular_df, False)
    if skewed_df is None:
        return result
    return result.unionByName(steps(materialize(skewed_df, "crowded"), True))


def _split_skewed_groups(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and skewed groups. The latter is None if there are no hot keys."""
    hot_keys_df = hot_keys(df, key)
    if hot_keys_df is None:
        return df, None
    sized_df = with_salt_counts(df, key, hot_keys_df)
    return sized_df.filter("_pieces = 1").drop("_pieces"), sized_df.filter(
        "_pieces > 1"
    ).drop("_pieces")


def _number_across_tasks(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number the rows in each group using a global sort and per-partition offsets."""
    # Using the input partition as the last sort key lets even identical rows span several ranges.
    # A fixed partition count stops Spark from coalescing those ranges because they compress well.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    by = [*key, *order, "_origin"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tagged_df.repartitionByRange(num_partitions, *by).sortWithinPartitions(
        *by
    )
    run_key = struct(struct(*key).alias("group"), spark_partition_id().alias("task"))
    position_columns = {"_run": run_key, "_position": monotonically_increasing_id()}
    # Spark resamples the range boundaries for every job, so the positions must be materialized.
    indexed_df = materialize(sorted_df.withColumns(position_columns), "ranking")

    runs_df = indexed_df.groupBy("_run").agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("_run.group").orderBy("_run.task")
    )
    offset = running_count - col("size") - col("start") + 1
    # Materialize the offsets so Spark knows their size and can broadcast them if small enough.
    offsets_df = materialize(runs_df.select("_run", offset.alias("_shift")), "shifts")
    joined_df = attach(indexed_df, offsets_df, ["_run"])
    return joined_df.select(*df.columns, (col("_position") + col("_shift")).alias(name))

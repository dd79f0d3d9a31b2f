"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from rollbook.sources.stored_table import StoredTable
from rollbook.storage import exists, runs_locally

# Spark keeps state on the executor heap by default, where one row per key would not fit.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_path(output: str) -> str:
    """Return the path of the stored table in a stream's output folder."""
    return f"{output}/table"


def process_available_batches(
    stream_df: DataFrame, output: str, write_batch: Callable[[DataFrame, int], bool]
) -> None:
    """Process all available input, passing each micro-batch's updated rows to ``write_batch``.

    After an interruption, Spark replays the last batch with the same batch ID. ``write_batch``
    returns ``False`` if it skipped reading a batch because it was already written.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{output}/checkpoint"
    if exists(spark, table_path(output)) and not exists(spark, checkpoint_path):
        # Batch IDs would restart, so new batches would be mistaken for ones already written.
        raise FileExistsError(
            f"{output} has a table but no checkpoint; choose a new output"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Force evaluation: Spark commits a batch's state only after computing all its rows.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    with _state_settings(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_stream_to_table(
    stream_df: DataFrame, output: str, key: Sequence[str] = ()
) -> DataFrame:
    """Upsert a stream's rows by key, or append if no key is given, and return the stored table."""
    table = StoredTable(
        stream_df.sparkSession, table_path(output), stream_df.schema, key
    )
    process_available_batches(stream_df, output, table.apply)
    return table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the first batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and latest batch times are equal.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to unset state store settings while a query starts on a cluster."""
    defaults = {} if runs_locally(spark) else ROCKSDB_STATE_SETTINGS
    missing_settings = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in missing_settings:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)

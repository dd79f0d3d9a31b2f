"""Utilities for the cluster's shared storage and for materializing intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder shared by all executors and deleted on application exit."""
    folder = (
        f"{_get_shared_folder(spark).rstrip('/')}/rollbook-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the result is columnar
    and has a known size, which enables column pruning and better join planning downstream.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer whose ``save`` overwrites a previous run's output in the folder.

    The first run creates a marker file next to the folder. An existing folder without that marker
    was not written by rollbook, so it raises ``FileExistsError``.
    """
    spark = rows.sparkSession
    parent, slash, name = folder.rstrip("/").rpartition("/")
    marker_path = f"{parent}{slash}_{name}.rollbook"
    if not exists(spark, marker_path):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by rollbook, so it is not replaced"
            )
        touch(spark, marker_path)
    return rows.write.mode("overwrite").option("path", folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, so that equivalent paths can be compared."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path).close()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if runs_locally(spark):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Bind source tables to storage locations and read them with their declared schemas."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from pathlib import Path

from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.functions.columns import quoted
from rollbook.sources.part_files import find_files_missing_columns
from rollbook.sources.schemas import (
    PERSON,
    SCHEMAS,
    get_tables_with_column,
    get_string_columns,
)
from rollbook.storage import is_file, runs_locally

# Limit the files per micro-batch so that an interruption during a backlog loses little work.
FILES_PER_BATCH = 10_000
# By default Spark skips files over a week older than the newest, such as moved or restored files.
MAX_FILE_AGE = "36500d"


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


class _NoFilesError(SourceError):
    """A table's folder has no files. This is allowed for a stream that has no data yet."""


@dataclass(frozen=True)
class Location:
    """Storage location and read options for a source table.

    Attributes:
        path: A file or folder. Omit for a catalog table or a format such as JDBC.
        table: The name of a catalog table or view.
        format: Any Spark data source format.
        options: Options for that data source.
        columns: Mapping from declared to stored column names, where they differ.
        convert: Cast mismatched column types instead of raising. Needed for text formats.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    convert: bool = False


# A folder containing ``<table>.parquet`` for each table, or a mapping from table name to binding.
Source = str | os.PathLike | Mapping[str, str | Location | DataFrame]


def bindings(source: Source) -> dict[str, str | Location | DataFrame]:
    """Return each table's binding. Override one with ``bindings(folder) | {"visas": other}``."""
    if isinstance(source, Mapping):
        return dict(source)
    return {name: f"{os.fspath(source).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


def bindings_from_toml(path: str | Path) -> dict[str, str | Location | DataFrame]:
    """Read bindings from a TOML file.

    Each section holds the :class:`Location` fields for one table. A top-level ``folder`` sets
    the default location for tables without a section.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    default_bindings = bindings(config.pop("folder", {}))
    if unknown_tables := sorted(config.keys() - SCHEMAS.keys()):
        raise SourceError(f"{path} names unknown tables: {', '.join(unknown_tables)}")
    try:
        return default_bindings | {
            name: Location(**section) for name, section in config.items()
        }
    except TypeError as error:
        raise SourceError(f"{path} has an invalid location: {error}") from error


class Tables:
    """A job's source tables, each loaded and validated on first access."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._bindings = bindings(source)
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> Location:
        """Return the table's location, or an empty location if it is bound to a DataFrame."""
        if name not in self._bindings:
            raise SourceError(f"no location is given for the table {name}")
        binding = self._bindings[name]
        if isinstance(binding, DataFrame):
            return Location()
        return (
            binding if isinstance(binding, Location) else Location(os.fspath(binding))
        )

    def raw(self, name: str) -> DataFrame:
        """Return the table's declared columns without cleaning their values."""
        if name not in self._opened:
            source_df = self._open(name)
            conformed_df = _conform_to_schema(source_df, name, self.location(name))
            self._check_every_file(name, source_df)
            self._opened[name] = conformed_df
        return self._opened[name]

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read the table, replacing empty strings with null.

        ``predicate`` is applied to the raw values so that Spark can push it down to the file
        scan. It must therefore treat empty strings and nulls alike, as ``is_blank`` does.
        """
        return clean_table(self.raw(name), name, predicate)

    def stream(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read the table as a stream, with the same filtering and cleaning as :meth:`read`."""
        return clean_table(
            _conform_to_schema(self._follow(name), name, self.location(name)),
            name,
            predicate,
        )

    def _open(self, name: str) -> DataFrame:
        location = self.location(name)
        if isinstance(self._bindings[name], DataFrame):
            return self._bindings[name]
        reader = self.spark.read.options(**location.options)
        if self._has_declared_footer(name):
            reader = reader.schema(SCHEMAS[name])
        try:
            if location.table:
                return reader.table(location.table)
            return reader.load(location.path, location.format)
        except AnalysisException as error:
            error_cls = (
                _NoFilesError
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
                else SourceError
            )
            raise error_cls(
                f"cannot open the table {name}: {error.getMessage()}"
            ) from error

    def _check_every_file(self, name: str, source_df: DataFrame) -> None:
        """Validate that every Parquet part file has the declared columns.

        Spark infers the schema from one file and reads columns missing from the others as null.
        """
        location = self.location(name)
        if (
            location.format != "parquet"
            or not location.path
            or is_file(self.spark, location.path)
        ):
            return
        projected_df = source_df.select(
            *(quoted(location.columns.get(c, c)) for c in SCHEMAS[name].names)
        )
        for file, missing_columns in find_files_missing_columns(
            projected_df, location.path, location.options
        ):
            errors = "; ".join(
                f"column {column} is missing from {file}" for column in missing_columns
            )
            raise SourceError(f"the table {name} does not fit its schema: {errors}")

    def _has_declared_footer(self, name: str) -> bool:
        """Check a local Parquet footer against the declared schema, avoiding a Spark job."""
        location = self.location(name)
        return (
            location.format == "parquet"
            and os.path.isfile(location.path or "")
            and runs_locally(self.spark)
            and parquet.read_schema(location.path) == to_arrow_schema(SCHEMAS[name])
        )

    def _follow(self, name: str) -> DataFrame:
        location = self.location(name)
        binding = self._bindings[name]
        if isinstance(binding, DataFrame) and binding.isStreaming:
            return binding
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        reader = reader.options(**location.options)
        if location.table:
            return reader.table(location.table)
        if not location.path:
            raise SourceError(
                f"the table {name} has no location at which rows can arrive"
            )
        if not any(
            option.lower().endswith("pertrigger") for option in location.options
        ):
            reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        path = location.path
        if is_file(self.spark, path):
            # The file stream source only accepts a folder or a glob, so pass the file as a glob.
            parent, slash, filename = path.rpartition("/")
            path = f"{parent}{slash}{{{filename}}}"
        return reader.load(path, location.format, self._feed_schema(name))

    def _feed_schema(self, name: str) -> StructType:
        """Return the streaming read schema, using the stored column names.

        With ``convert``, this is the source's own schema. Otherwise it is the declared schema,
        and any existing files are validated against it first.
        """
        location = self.location(name)
        if location.convert:
            return self._open(name).schema
        with suppress(_NoFilesError):
            self.raw(name)
        return StructType(
            [
                StructField(location.columns.get(c.name, c.name), c.dataType)
                for c in SCHEMAS[name]
            ]
        )


def with_cohort(
    spark: SparkSession, source: Source, person_ids: Iterable[int] | None
) -> Source:
    """Return the source with ``person_ids`` as its cohort, or unchanged if that is ``None``.

    Every table with a person column is restricted to those IDs by a pushed-down filter. Each
    person keeps their study ID from the existing cohort table, if they have one.
    """
    if person_ids is None:
        return source
    ids = sorted(set(person_ids))
    tables = Tables(spark, source)
    table_bindings = bindings(source)
    for name in table_bindings.keys() & set(get_tables_with_column(PERSON)):
        table_bindings[name] = tables.raw(name).where(col(PERSON).isin(ids))
    fallback_rows = [
        (2**63 - 1 - n, person_id, None) for n, person_id in enumerate(reversed(ids))
    ]
    cohort_df = spark.createDataFrame(fallback_rows, SCHEMAS["study_cohort"])
    if "study_cohort" in table_bindings:
        unmatched_df = cohort_df.join(
            table_bindings["study_cohort"], PERSON, "left_anti"
        )
        cohort_df = table_bindings["study_cohort"].unionByName(unmatched_df)
    return table_bindings | {"study_cohort": cohort_df}


def _conform_to_schema(
    source_df: DataFrame, name: str, location: Location
) -> DataFrame:
    """Select and cast the declared columns, or raise an error listing every schema mismatch."""
    expected_dtypes = [
        (column.name, column.dataType.simpleString()) for column in SCHEMAS[name]
    ]
    if source_df.dtypes == expected_dtypes and not location.columns:
        return source_df
    source_dtypes = {column.lower(): dtype for column, dtype in source_df.dtypes}
    errors, select_exprs = [], []
    for column, dtype in expected_dtypes:
        source_column = location.columns.get(column, column)
        source_dtype = source_dtypes.get(source_column.lower())
        if source_dtype is None:
            errors.append(f"column {source_column} is missing")
        elif source_dtype != dtype and not location.convert:
            errors.append(
                f"column {source_column} is {source_dtype} but must be {dtype}"
            )
        select_exprs.append(f"CAST({quoted(source_column)} AS {dtype}) AS {column}")
    if errors:
        raise SourceError(
            f"the table {name} does not fit its schema: {'; '.join(errors)}"
        )
    return source_df.selectExpr(*select_exprs)


def clean_table(df: DataFrame, name: str, predicate: Column | None = None) -> DataFrame:
    """Apply an optional filter to a table's raw rows, then replace empty strings with null."""
    string_columns = get_string_columns(SCHEMAS[name])
    filtered_df = df if predicate is None else df.where(predicate)
    return filtered_df.selectExpr(
        *(
            f"if({c} = '', NULL, {c}) AS {c}" if c in string_columns else c
            for c in SCHEMAS[name].names
        )
    )

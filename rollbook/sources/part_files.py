"""Detect Parquet part files that are missing some of the table's columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from rollbook.functions.columns import quoted

# A sentinel value for each type, outside the range of real data.
_SENTINELS_BY_TYPE = {
    "string": "'\U0010ffff'",
    "long": f"{-(2**63) + 1}L",
    "integer": f"{-(2**31) + 1}",
    "short": "-32767",
    "byte": "-127",
    "double": "-1e308",
    "float": "-1e38",
    "date": "'9999-12-30'",
    "timestamp": "'9999-12-31 23:59:59.999998'",
    "timestamp_ntz": "'9999-12-31 23:59:59.999998'",
}


def find_files_missing_columns(
    df: DataFrame, path: str, options: Mapping[str, str]
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``(file, missing_columns)`` for each non-empty file that lacks columns of ``df``.

    Each column gets a sentinel as its default value, and the executors filter all files for it.
    If the column exists, its Parquet statistics exclude the sentinel, so only the footer is read.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files) < 2:
        return
    # Partition columns are stored in folder names, not in the data files.
    data_columns = [
        c for c in df.schema if f"/{c.name.lower()}=" not in files[0].lower()
    ]
    defaults = {
        c.name: f"CAST({_get_sentinel(c)} AS {c.dataType.simpleString()})"
        for c in data_columns
    }
    schema = StructType()
    for column in data_columns:
        schema.add(
            column.name,
            column.dataType,
            metadata={"EXISTS_DEFAULT": defaults[column.name]},
        )
    has_sentinel = " OR ".join(
        f"{quoted(name)} = {value}" for name, value in defaults.items()
    )
    sentinel_df = (
        spark.read.options(**options).schema(schema).parquet(path).filter(has_sentinel)
    )
    for [file_uri] in (
        sentinel_df.select("_metadata.file_path").distinct().toLocalIterator()
    ):
        file = unquote(file_uri)
        file_columns = {
            name.lower() for name in spark.read.options(**options).parquet(file).columns
        }
        if missing_columns := [
            name for name in defaults if name.lower() not in file_columns
        ]:
            yield file, missing_columns


def _get_sentinel(column: StructField) -> str:
    data_type = column.dataType
    if data_type.typeName() == "decimal":
        return f"'-{'9' * data_type.precision}e-{data_type.scale}'"
    return _SENTINELS_BY_TYPE.get(data_type.typeName(), "'0'")

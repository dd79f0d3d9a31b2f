"""Write cleaned copies of the source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from rollbook.operators.joins import union_all
from rollbook.operators.profile import profile_columns
from rollbook.sources.schemas import SCHEMAS, get_string_columns
from rollbook.sources.tables import Source, SourceError, Tables, bindings, clean_table
from rollbook.storage import qualify_path, get_overwrite_writer, create_temp_folder


def source_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy all source tables, converting empty strings to null, and profile each column.

    Copies are written to ``<output>/<table>.parquet``, so any job can use ``output`` as its source.
    All schemas are validated before anything is written, and a rerun overwrites the copies.
    """
    tables = Tables(spark, source)
    raw_dfs = {name: tables.raw(name) for name in SCHEMAS}
    output_paths = bindings(output or create_temp_folder(spark, "load"))
    source_paths = {
        qualify_path(spark, path) for n in SCHEMAS if (path := tables.location(n).path)
    }
    if source_paths & {qualify_path(spark, path) for path in output_paths.values()}:
        raise SourceError(
            f"copies in {output} would replace the tables that they are made from"
        )

    @inheritable_thread_target(spark)
    def load_table(name: str) -> DataFrame:
        empty_counts = _write_cleaned_table(name, raw_dfs[name], output_paths[name])
        return _build_load_report(
            name,
            spark.read.schema(SCHEMAS[name]).parquet(output_paths[name]),
            empty_counts,
        )

    # Load concurrently so small tables can use the cores that large tables leave idle.
    with ThreadPoolExecutor(len(raw_dfs)) as pool:
        return union_all(pool.map(load_table, raw_dfs))


def _write_cleaned_table(
    table_name: str, raw_df: DataFrame, path: str
) -> dict[str, int]:
    """Write the cleaned table and return empty-string counts observed per string column."""
    count_exprs = [
        expr(f"count_if({c} = '') AS {c}")
        for c in get_string_columns(SCHEMAS[table_name])
    ]
    observation = Observation()
    observed_df = raw_df.observe(observation, *count_exprs) if count_exprs else raw_df
    get_overwrite_writer(clean_table(observed_df, table_name), path).save(
        format="parquet"
    )
    return observation.get if count_exprs else {}


def _build_load_report(
    table_name: str, cleaned_df: DataFrame, empty_counts: dict[str, int]
) -> DataFrame:
    def build_metrics(column: StructField) -> dict[str, str]:
        return {
            "table_name": f"'{table_name}'",
            "column_name": f"'{column.name}'",
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column.name})",
            "blanked_count": f"bigint({empty_counts.get(column.name, 0)})",
            "max_length": (
                f"max(length({column.name}))"
                if column.name in empty_counts
                else "int(NULL)"
            ),
        }

    return profile_columns(cleaned_df, build_metrics)

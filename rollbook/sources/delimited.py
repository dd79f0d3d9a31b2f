"""Read and write the CSV submission format.

Null is written as an empty field. A field is quoted only if it contains a comma, a double quote or
a line break. Embedded quotes are doubled and backslashes are literal. A submission has no header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.columns import quoted
from rollbook.storage import get_overwrite_writer

# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = _DIALECT | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class SubmissionError(RuntimeError):
    """Raised when the written output fails validation."""


def encode_record(schema: StructType) -> Column:
    """Encode the schema's columns as one CSV record, without a line terminator."""
    return expr(f"concat_ws(',', {', '.join(map(_encode_field, schema))})")


def read_records(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read a folder of CSV records. A malformed record fails the job that reads it."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, header=header).csv(path)


def write_records(
    df: DataFrame, path: str, header: bool = False, order_by: Sequence[str] = ()
) -> int:
    """Write ``df`` as CSV, overwriting any existing output, and return the record count.

    The files are read back for validation. Their record count and checksum over all fields must
    match the metrics observed during the write.
    """
    metrics = [
        count("*").alias("records"),
        F.sum(xxhash64("*").cast("decimal(20)")).alias("checksum"),
    ]
    observation = Observation()
    observed_df = (df.orderBy(*order_by) if order_by else df).observe(
        observation, *metrics
    )
    get_overwrite_writer(observed_df, path).save(
        format="csv", header=header, **_WRITE_OPTIONS
    )

    parsed_df = read_records(df.sparkSession, path, df.schema, header)
    actual = parsed_df.agg(*metrics).first()
    expected = observation.get
    if actual.records != expected["records"]:
        raise SubmissionError(
            f"{path} holds {actual.records} records, not {expected['records']}"
        )
    if actual.checksum != expected["checksum"]:
        raise SubmissionError(
            f"the records in {path} do not read back as they were written"
        )
    return actual.records


def _encode_field(field: StructField) -> str:
    name = quoted(field.name)
    if not isinstance(field.dataType, StringType):
        return f"coalesce(CAST({name} AS string), '')"
    quoted_value = f"""concat('"', replace({name}, '"', '""'), '"')"""
    return rf"""coalesce(if({name} RLIKE '[,"\r\n]', {quoted_value}, {name}), '')"""

"""Write web pages to ``.warc.gz`` archives and read archives of any size in parallel.

Spark reads a gzip file in a single task. WARC files compress each record separately, so this
reader splits them into byte ranges: each task scans its range for the first valid record and reads
the records that start within the range. Executors open files through ``pyarrow.fs``, so the files
must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, sha2, try_element_at
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.blocks import BLOCK_BYTES, iter_blocks
from rollbook.llm.corpus import find_duplicates_by_digest, deduplicate_by_id
from rollbook.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    records_in_range,
)
from rollbook.operators.joins import attach
from rollbook.storage import exists, materialize, qualify_path, touch

# Below this size, storing the payload takes less space than referencing another record.
MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured: datetime | None = None,
    level: int = 4,
) -> None:
    """Write one record per page and one archive per task, followed by a ``_SUCCESS`` marker.

    Among pages with identical payloads, the one with the smallest id is written as a response
    record and the rest as revisit records. A null ``html`` becomes an empty payload, and a null
    ``url`` omits the target URI. Rows with a null id are dropped; for duplicate ids, the row with
    the greatest ``html`` is kept. Payloads are never split, and empty input produces no archives.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored.
        output_dir: Output directory, which must not already exist.
        min_revisit_bytes: Payloads smaller than this are always written in full.
        captured: Capture timestamp of the records. Defaults to the current time.
        level: The gzip compression level.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    output_dir = qualify_path(spark, output_dir)
    warc_date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = deduplicate_by_id(
        pages.selectExpr(
            "bigint(page_id)", "url", "binary(coalesce(html, '')) AS text"
        ),
        "page_id",
    )
    digest = sha2("text", 256).alias("digest")
    revisit_candidates = payloads.where(length("text") >= min_revisit_bytes).select(
        "page_id", digest
    )
    records = attach(
        payloads,
        find_duplicates_by_digest(
            materialize(revisit_candidates, "payloads"), "page_id"
        ),
        ["page_id"],
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for block in iter_blocks(batches) for row in block.to_pylist())
        if first_row := next(rows, None):
            members = (
                _encode_page(row, output_dir, warc_date, level)
                for row in chain([first_row], rows)
            )
            _write_file(output_dir, f"pages-{first_row['page_id']}.warc.gz", members)
        yield from ()

    # Sort each partition so that a retried task writes the same file.
    sorted_records = records.sortWithinPartitions("page_id").select("*", digest)
    sorted_records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    touch(spark, f"{output_dir}/_SUCCESS")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at a path. A corrupt file fails the job.

    Args:
        spark: The Spark session.
        path: A file, directory or glob pattern.
        split_bytes: Bytes per input split. Defaults to ``spark.sql.files.maxPartitionBytes``.

    Returns:
        One row per record with ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, the
        referenced id in ``refers_to``, all header ``fields`` by lowercase name, and ``payload``.
    """
    split_size = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts_expr = f"explode(sequence(0L, length - 1, {split_size}L)) AS start"
    splits = files.where("length > 0").selectExpr("path", "length", starts_expr)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_uri, file_size, start in zip(*batch.to_pydict().values()):
                yield from _read_range(
                    unquote(file_uri), file_size, start, start + split_size
                )

    partitioned_splits = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    )
    return partitioned_splits.mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    ).select(
        "file",
        "offset",
        field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To").alias("refers_to"),
        "fields",
        "payload",
    )


def field(name: str) -> Column:
    """Return a header field from the output of :func:`read_warc`, or null if it is missing."""
    return try_element_at("fields", lit(name.lower()))


def _encode_page(page: dict, output_dir: str, warc_date: str, level: int) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{output_dir}#{page_id}').urn}>"

    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER + (b"" if is_revisit else page["text"]), level
    )


def _write_file(output_dir: str, filename: str, members: Iterable[bytes]) -> None:
    """Write to a hidden temp file and rename it, so a failed task exposes no partial archive."""
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for member in members:
            file.write(member)
    fs.move(temp_path, f"{path}/{filename}")


def _read_range(
    uri: str, file_size: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
        try:
            for record in records_in_range(file, file_size, start, stop):
                values = (uri, record.start, record.fields, record.payload())
                rows.append(dict(zip(_RECORDS_SCHEMA.names, values)))
                buffered_bytes += len(record.block) + record.stop - record.start
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    arrow_uri = quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe="/:@")
    return FileSystem.from_uri(arrow_uri)

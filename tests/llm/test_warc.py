"""Tests for writing WARC archives and reading them from arbitrary byte ranges."""

import gzip
import io
import random
from datetime import UTC, datetime

import pytest

from rollbook.llm.warc import PAGE_ID_FIELD, field, read_warc, write_warc
from rollbook.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    records_in_range,
)
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from tests.llm.support import collect_by_id, make_corpus_df, random_words


def read_blocks_by_range(archive, split_bytes):
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in records_in_range(
            io.BytesIO(archive), len(archive), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("step", [37, 1000, 70_000, 10**7])
def test_reads_each_record_once_for_any_split_size(step):
    # Synthetic false record boundaries: gzip magic bytes, a non-WARC gzip member, nested archives.
    nested_record = encode_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(4000)
    )
    edge_cases = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"WARC/ no"),
        nested_record * 20,
        b"",
        nested_record,
    ]
    blocks = [b"first", random.Random(0).randbytes(100_000), *edge_cases]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert nested_record in archive
    assert read_blocks_by_range(archive, step) == blocks


def test_handles_split_boundary_inside_gzip_magic_bytes():
    archive = b"".join(encode_record({}, bytes([n])) for n in range(5))
    assert read_blocks_by_range(archive, 1) == [bytes([n]) for n in range(5)]


@pytest.mark.parametrize("step", [500, 30_000, 10**7])
def test_raises_on_corruption_at_any_offset(step):
    archive = b"".join(
        encode_record({}, random.Random(n).randbytes(3000)) for n in range(60)
    )
    # Deliberately corrupt the archive with either a bit flip or truncation.
    for offset in (0, 1500, 95_000, len(archive) - 9):
        flipped = (
            archive[:offset] + bytes([archive[offset] ^ 1]) + archive[offset + 1 :]
        )
        for corrupted in (flipped, archive[: offset + 1]):
            with pytest.raises(CorruptArchiveError):
                read_blocks_by_range(corrupted, step)


def test_pages_round_trip_across_many_small_splits(spark, tmp_path, settings):
    settings({GROUP_LIMIT_SETTING: "5"})
    duplicate_html = "é" * 50
    html = {
        n: (
            duplicate_html
            if n % 3 == 1
            else " ".join(random_words(n, 20 * n)) + "\r\n\r\n"
        )
        for n in range(45)
    }
    html |= {50: None, 51: "", 52: "x" * 99, 53: "x" * 99}
    urls = {n: f"http://a.example/{n}" for n in html} | {
        0: None,
        2: "http://a/\r\nWARC-Type: x",
    }
    pages_df = make_corpus_df(
        spark, "pages", [(n, urls[n], html[n]) for n in html]
    ).repartition(3)
    output_dir = tmp_path / "odd name 100%"
    write_warc(pages_df, str(output_dir), captured=datetime(2020, 1, 2, tzinfo=UTC))

    records_df = read_warc(spark, str(output_dir), split_bytes=3000)
    assert records_df.rdd.getNumPartitions() > 10
    rows = collect_by_id(
        records_df.withColumn("id", field(PAGE_ID_FIELD).cast("long")), "id"
    )
    revisits = {n for n in html if html[n] == duplicate_html} - {1}
    assert {n for n in html if rows[n].record_type == "revisit"} == revisits
    assert all(
        rows[n].refers_to == rows[1].record_id and not rows[n].payload for n in revisits
    )
    assert all(
        rows[n].payload.decode() == (html[n] or "") for n in html.keys() - revisits
    )
    assert [rows[n].url for n in (0, 1, 2)] == [
        None,
        urls[1],
        "http://a/%0D%0AWARC-Type: x",
    ]

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n") == len(html)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_reads_third_party_archive(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: two\r\n\tlines\r\n"
    warcinfo += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(warcinfo))
    (tmp_path / "empty.warc.gz").touch()
    [record] = read_warc(spark, str(tmp_path)).collect()
    assert (record.record_type, record.payload) == ("warcinfo", b"hi")
    assert record.fields["note"] == "two lines"

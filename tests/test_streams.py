"""Streams give the batch result however their rows arrive and wherever they are stopped."""

import os
import time

import pytest

from rollbook import Location, bindings, storage
from rollbook.jobs import GROUPS
from rollbook.sources.stored_table import StoredTable
from rollbook.streaming import runner
from rollbook.streaming.persons import stream_latest_addresses
from rollbook.streaming.veterans import stream_veteran_roster
from tests.messy import generate_messy_rows
from tests.support import (
    assert_same_as_sql,
    to_multiset,
    make_student_rows,
    inject_failure_after,
    inject_failure_before,
    write_rows,
    write_tables,
)

STREAMING_TABLES = ("addresses", "emails", "account_txns", "person_codes")
NUM_CHUNKS = 5


class FeedSimulator:
    """Feeds that receive the rows of the messy tables in pieces, unrelated to their dates."""

    def __init__(self, folder):
        self.folder = folder
        self.tables = generate_messy_rows(seed=3)
        self.arrived = 0
        for feed in STREAMING_TABLES:
            (folder / feed).mkdir()
        one_by_one = {"maxFilesPerTrigger": "1"}
        feeds = {
            feed: Location(str(folder / feed), options=one_by_one)
            for feed in STREAMING_TABLES
        }
        self.source = bindings(self.so_far()) | feeds

    def next_piece(self, days_old=0):
        for feed in STREAMING_TABLES:
            rows = self.tables[feed][self.arrived :: NUM_CHUNKS]
            file = self.folder / feed / f"{self.arrived}.parquet"
            write_rows(file, feed, rows)
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        self.arrived += 1

    def so_far(self):
        feeds = {
            feed: [
                row
                for n, row in enumerate(self.tables[feed])
                if n % NUM_CHUNKS < self.arrived
            ]
            for feed in STREAMING_TABLES
        }
        return write_tables(
            self.folder / f"after-{self.arrived}", **self.tables | feeds
        )


@pytest.mark.parametrize("job", GROUPS["streams"], ids=lambda job: job.__name__)
def test_a_stream_neither_loses_nor_doubles_rows(spark, tmp_path, job):
    arrivals = FeedSimulator(tmp_path)

    def run():
        return job(spark, arrivals.source, output=str(tmp_path / "output"))

    assert run().isEmpty()

    arrivals.next_piece()
    arrivals.next_piece()
    assert_same_as_sql(run(), job.__name__, arrivals.so_far())

    arrivals.next_piece()
    with inject_failure_before(storage, "touch", "table/batch-2"):
        run()
    assert_same_as_sql(run(), job.__name__, arrivals.so_far())

    # The table has the batch, but Spark does not know that and offers it again.
    arrivals.next_piece()
    with inject_failure_after(StoredTable, "apply"):
        run()
    # A file that is moved into place keeps its old date.
    arrivals.next_piece(days_old=200)
    assert_same_as_sql(run(), job.__name__, arrivals.so_far())
    assert_same_as_sql(run(), job.__name__, arrivals.so_far())


def test_a_veteran_who_becomes_a_student_later_joins_the_roster_then(spark, tmp_path):
    evidence = [
        {"person_id": p, "code_type": "ATTRIBUTE", "code": "VFOR"} for p in (1, 2)
    ]
    source = write_tables(tmp_path, person_codes=evidence, **make_student_rows(1))
    output = tmp_path / "out"
    assert to_multiset(
        stream_veteran_roster(spark, source, output=str(output))
    ) == to_multiset([(1, 1001)])
    for table, rows in make_student_rows(1, 2, 3).items():
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    roster = stream_veteran_roster(spark, source, output=str(output))
    assert to_multiset(roster) == to_multiset([(1, 1001), (2, 1002)])


def test_state_is_kept_on_disk_on_a_cluster(spark, messy, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "runs_locally", lambda _: False)
    result = stream_latest_addresses(spark, messy, output=str(tmp_path))

    assert_same_as_sql(result, "stream_latest_addresses", messy)
    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert not any(spark.conf.get(name, None) for name in runner.ROCKSDB_STATE_SETTINGS)


def test_a_feed_may_be_partitioned_into_folders(spark, messy, tmp_path):
    feed = str(tmp_path / "feed")
    spark.read.parquet(f"{messy}/addresses.parquet").write.partitionBy(
        "addr_type"
    ).parquet(feed)
    result = stream_latest_addresses(spark, {"addresses": feed})
    assert_same_as_sql(result, "stream_latest_addresses", messy)


def test_a_table_without_its_checkpoint_is_refused(spark, messy, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        stream_latest_addresses(spark, messy, output=str(tmp_path))

"""Tests for StoredTable and StoredExtract: idempotency, failure recovery and snapshots."""

import pytest
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.plans.extract.incremental import DELIVERED_TABLES, StoredExtract
from rollbook.sources.stored_table import StoredTable
from rollbook.sql import sql_for
from tests.messy import generate_messy_rows
from tests.support import (
    to_multiset,
    make_df,
    run_sql,
    inject_failure_before,
    write_tables,
)


def rows(spark, *pairs):
    return make_df(
        spark, key=[key for key, _ in pairs], value=[value for _, value in pairs]
    )


@pytest.fixture
def table(spark, tmp_path):
    def open_table(**options):
        return StoredTable(
            spark, str(tmp_path / "table"), rows(spark, (0, "")).schema, **options
        )

    return open_table


def test_upsert_replaces_all_rows_for_matching_keys(spark, table):
    stored_table = table(key=["key"])
    assert stored_table.read().isEmpty()
    stored_table.apply(rows(spark, (1, "a"), (1, "a"), (2, "b"), (2, "b")), 0)
    stored_table.apply(rows(spark, (1, "c"), (3, "d"), (3, "e")), 4)

    assert to_multiset(stored_table.read()) == to_multiset(
        [(1, "c"), (2, "b"), (2, "b"), (3, "d"), (3, "e")]
    )
    assert to_multiset(stored_table.read(before=4)) == to_multiset(
        [(1, "a"), (1, "a"), (2, "b"), (2, "b")]
    )
    assert stored_table.batches() == [0, 4]
    with pytest.raises(ValueError, match="out of order"):
        stored_table.apply(rows(spark, (1, "late")), 2)


def test_batch_is_applied_exactly_once_after_failure_or_replay(spark, table):
    stored_table = table()
    with inject_failure_before(storage, "touch", "batch-0"):
        stored_table.apply(rows(spark, (1, "cut short")), 0)
    assert stored_table.read().isEmpty()
    assert stored_table.apply(rows(spark, (1, "a")), 0)
    assert not stored_table.apply(rows(spark, (1, "a")), 0)
    assert to_multiset(stored_table.read()) == to_multiset([(1, "a")])


@pytest.mark.parametrize("key", [["key"], []])
def test_snapshots_limit_directories_scanned_without_changing_results(
    spark, table, key
):
    stored_table = table(key=key, snapshot_every=3)
    history = []
    for batch_id in range(8):
        history.append((batch_id % 5, f"from {batch_id}"))
        stored_table.apply(rows(spark, history[-1]), batch_id)
        assert to_multiset(stored_table.read()) == to_multiset(
            dict(history).items() if key else history
        )
        assert (
            len({file.rsplit("/", 1)[0] for file in stored_table.read().inputFiles()})
            <= 3
        )


def test_compaction_skips_older_larger_snapshots(spark, table, tmp_path):
    stored_table = table(snapshot_every=3)
    for batch_id in range(7):
        stored_table.apply(rows(spark, (batch_id, "")), batch_id)
    snapshots = sorted(
        folder.name for folder in (tmp_path / "table").glob("snapshot-*")
    )
    assert snapshots == ["snapshot-0-3", "snapshot-4-6"]
    assert [
        stored_table.read(before=batch_id).count() for batch_id in (3, 4, 6, 7)
    ] == [3, 4, 6, 7]


def test_snapshot_can_aggregate_appended_rows(spark, table):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    stored_table = table(snapshot_every=2, condense=get_max_per_key)
    for batch_id, value in enumerate("acb"):
        stored_table.apply(rows(spark, (1, value)), batch_id)
    assert to_multiset(stored_table.read()) == to_multiset([(1, "c")])
    assert to_multiset(stored_table.changes(2)) == to_multiset([(1, "b")])


def test_stored_extract_matches_full_recompute_after_each_delivery(spark, tmp_path):
    tables = generate_messy_rows(seed=2)

    def write_source_slice(start, end):
        """Write a source with a percentage range of each delivered table, ignoring row dates."""
        slices = {
            t: r[len(r) * start // 100 : len(r) * end // 100] for t, r in tables.items()
        }
        source_tables = tables | {name: slices[name] for name in DELIVERED_TABLES}
        affected_ids = {
            row["person_id"] for name in DELIVERED_TABLES for row in source_tables[name]
        }
        return write_tables(tmp_path / f"{start}-{end}", **source_tables), affected_ids

    def open_extract():
        return StoredExtract(spark, str(tmp_path / "stored"))

    last_delivery_by_person = {}
    for delivery_id, (start, end) in enumerate([(0, 60), (60, 99), (99, 100)]):
        delivery, affected_ids = write_source_slice(start, end)
        if delivery_id == 1:
            with inject_failure_before(storage, "touch", "records/batch-1"):
                open_extract().apply(delivery_id, delivery)
            with pytest.raises(ValueError, match="delivery 1 has to be applied before"):
                open_extract().apply(2, delivery)
        open_extract().apply(delivery_id, delivery)
        open_extract().apply(delivery_id, delivery)

        last_delivery_by_person |= dict.fromkeys(affected_ids, delivery_id)
        _, expected = run_sql(write_source_slice(0, end)[0], sql_for("build_extract"))
        assert to_multiset(open_extract().read()) == to_multiset(
            (*r, last_delivery_by_person[r[3]]) for r in expected
        )
    assert open_extract().deliveries() == [0, 1, 2]

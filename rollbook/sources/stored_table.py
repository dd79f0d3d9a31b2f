"""A Parquet table with exactly-once writes of numbered batches."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook import storage
from rollbook.functions.columns import quoted
from rollbook.operators.joins import salted_join

_COMMIT_MARKER = "_APPLIED"
_BATCH_ID_COLUMN = "_written_in"

Compactor = Callable[[DataFrame], DataFrame]


class _CommittedFolder(NamedTuple):
    """A committed folder and the IDs of the batches it contains."""

    name: str
    batches: Sequence[int]


@dataclass(frozen=True)
class StoredTable:
    """A sink for idempotent upserts and appends that can be interrupted and retried at any point.

    A batch is written to ``<path>/batch-<n>`` and committed by adding a marker file to that folder.
    Each batch writes only its changed rows, a partial write stays invisible until it is retried,
    and a replayed batch is ignored. When a read would scan too many folders, the newest are
    compacted into ``<path>/snapshot-<first>-<last>``. A folder is compacted again only once it is
    followed by as many batches as it covers, so each row is rewritten only a logarithmic number
    of times.

    Attributes:
        key: The non-null upsert key columns. Several rows may share a key; they are replaced
            together. Without a key, batches are appended.
        snapshot_every: The maximum number of folders a read scans.
        condense: Aggregates rows during compaction, for tables whose readers aggregate them anyway.
        order: The columns each file is sorted by, to enable data skipping for filters on them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    snapshot_every: int = 16
    condense: Compactor | None = None
    order: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [batch_id for folder in self._folders() for batch_id in folder.batches]

    def apply(self, df: DataFrame, batch_id: int) -> bool:
        """Commit a batch and return True, or return False if it was already committed."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"batch {batch_id} is out of order for {self.path}, which has {committed_ids}"
            )
        self._write(df, f"batch-{batch_id}", batch_id)
        if len(folders := self._folders()) > self.snapshot_every:
            self._merge_newest(folders)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._combined([folder.name for folder in self._folders(before)])

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._combined([f"batch-{batch_id}"])

    def _combined(self, folder_names: Sequence[str]) -> DataFrame:
        df = self._scan(folder_names)
        if self.key and len(folder_names) > 1:
            # The first folder is the large base, so it is only probed for keys updated later.
            updates_by_key = self._scan(folder_names[1:]).groupBy(*self.key)
            df = salted_join(
                df,
                updates_by_key.agg(F.max(_BATCH_ID_COLUMN).alias("_newest")),
                self.key,
            )
            df = df.filter(f"_newest IS NULL OR _newest = {_BATCH_ID_COLUMN}")
        return df.drop(_BATCH_ID_COLUMN, "_newest")

    def _merge_newest(self, folders: Sequence[_CommittedFolder]) -> None:
        folder_names, batch_ids = [], []
        for folder in reversed(folders):
            if len(folder_names) > 1 and len(folder.batches) > len(batch_ids):
                break
            folder_names = [folder.name, *folder_names]
            batch_ids = [*folder.batches, *batch_ids]
        df = self._combined(folder_names)
        snapshot_name = f"snapshot-{batch_ids[0]}-{batch_ids[-1]}"
        self._write(
            self.condense(df) if self.condense else df, snapshot_name, batch_ids[-1]
        )

    def _folders(self, before: int | None = None) -> list[_CommittedFolder]:
        """Return the fewest folders that cover every batch exactly once, oldest first."""
        batch_ids, widest_spans = [], {}
        for marker in storage.glob_paths(self.spark, self.path, f"*/{_COMMIT_MARKER}"):
            name = marker.split("/")[-2]
            folder_type, first_id, last_id = re.fullmatch(
                r"([a-z]+)(?:-(\d+))?-(\d+)", name
            ).groups("0")
            if folder_type == "batch":
                batch_ids.append(int(last_id))
            span = (int(last_id if folder_type == "batch" else first_id), name)
            widest_spans[int(last_id)] = min(span, widest_spans.get(int(last_id), span))
        remaining_ids = sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )
        folders = []
        while remaining_ids:
            first_id, name = widest_spans[remaining_ids[-1]]
            start = bisect_left(remaining_ids, first_id)
            folders = [_CommittedFolder(name, remaining_ids[start:]), *folders]
            remaining_ids = remaining_ids[:start]
        return folders

    def _write(self, df: DataFrame, folder_name: str, batch_id: int) -> None:
        batch_id_expr = f"bigint({batch_id}) AS {_BATCH_ID_COLUMN}"
        batch_df = df.selectExpr(*map(quoted, self.schema.names), batch_id_expr)
        output_df = (
            batch_df.sortWithinPartitions(*self.order) if self.order else batch_df
        )
        output_df.write.mode("overwrite").parquet(f"{self.path}/{folder_name}")
        storage.touch(self.spark, f"{self.path}/{folder_name}/{_COMMIT_MARKER}")

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_ID_COLUMN, LongType())])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folder_names)
        )

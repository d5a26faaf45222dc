"""Parquet tables updated in numbered batches, for incremental loads and streams.

Each batch is written to its own folder and becomes visible once its commit marker exists. An interrupted
batch has no marker and is overwritten on retry; a committed batch is never rewritten.
Committed batches are immutable, so a job can read a table while writing the next batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from tillhouse.operators.checkpoints import Checkpoint, checkpoint, observe_row_count
from tillhouse.operators.joins import (
    join_groups,
    build_key_range_filter,
    prefilter_by_keys,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources import files
from tillhouse.sources.tables import create_report_df

# Batch kinds: a full snapshot, all changes since the last snapshot, or a single batch's changes.
SNAPSHOT, ALL_CHANGES, CHANGES = KINDS = "snapshot", "all_changes", "changes"


@dataclass(frozen=True)
class _BatchFolders:
    spark: SparkSession
    path: str
    schema: str

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Return committed batch IDs mapped to their kinds, in ascending ID order."""
        marker_dir = files.child(self.path, "_batches")
        names = (
            files.list_names(self.spark, marker_dir)
            if files.exists(self.spark, marker_dir)
            else []
        )
        markers = (name.split(".", 1) for name in names)
        committed = sorted(
            (int(batch_id), kind) for batch_id, kind in markers if kind in KINDS
        )
        return {
            batch_id: kind
            for batch_id, kind in committed
            if before is None or batch_id < before
        }

    def is_pending(self, batch_id: int) -> bool:
        """Return whether the batch is uncommitted. Raise if it was skipped and a later batch is committed."""
        committed = self.batches()
        if batch_id not in committed and batch_id < max(committed, default=batch_id):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {max(committed)} of {self.path}"
            )
        return batch_id not in committed

    def _write(self, batch_id: int, df: DataFrame, kind: str) -> None:
        fields = StructType.fromDDL(self.schema).fields
        df, observation = observe_row_count(
            df.select(*(col(field.name).cast(field.dataType) for field in fields))
        )
        df.write.parquet(self._folder(batch_id), mode="overwrite")
        files.create_text(
            self.spark,
            self._marker(batch_id, kind),
            f"{observation.get['row_count']} rows\n",
        )

    def _row_count(self, batch_ids: Sequence[int]) -> int:
        kinds = self.batches()
        return sum(
            int(
                files.read_text(
                    self.spark, self._marker(batch_id, kinds[batch_id])
                ).split()[0]
            )
            for batch_id in batch_ids
        )

    def _marker(self, batch_id: int, kind: str) -> str:
        return files.child(files.child(self.path, "_batches"), f"{batch_id}.{kind}")

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_report_df(self.spark, [], schema).limit(0)
        paths = [files.escape_glob(self._folder(batch_id)) for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return files.child(self.path, f"batch={batch_id}")


@dataclass(frozen=True)
class AppendTable(_BatchFolders):
    """An append-only table written in batches."""

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its committed rows."""
        if self.is_pending(batch_id):
            self._write(batch_id, df, CHANGES)
        return self._read([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches with an ID below ``before``."""
        return self._read(list(self.batches(before))).drop("batch")

    def candidates(
        self, incoming_df: DataFrame, keys: Sequence[str], before: int
    ) -> DataFrame:
        """Return rows from earlier batches that may match ``incoming_df`` on ``keys``."""
        existing_df = self.read(before)
        return (
            prefilter_by_keys(existing_df, incoming_df, keys)
            if self.batches(before)
            else existing_df
        )


@dataclass(frozen=True)
class KeyedTable(_BatchFolders):
    """A merge-on-read table in which each batch upserts rows by key.

    A batch stores only changed rows, so write cost scales with the change rather than the table. Readers apply
    the changes to the latest snapshot. After ``max_changes`` batches the changes are compacted; the snapshot is
    rewritten only once they reach half its row count. Both are sorted by key, so looking up a batch's keys
    skips most files. Superseded folders are left for the user's retention policy to clean up.
    """

    keys: Sequence[str]
    max_changes: int = 16

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert ``df``, replacing rows with the same keys. Only the first batch may contain duplicate keys."""
        if not self.is_pending(batch_id):
            return
        active_ids = self._live_batches()
        if not active_ids:
            self._write(batch_id, self._in_key_order(df), SNAPSHOT)
        elif len(active_ids) <= self.max_changes:
            self._write(batch_id, df.sortWithinPartitions(*self.keys), CHANGES)
        else:
            needs_snapshot = 2 * self._row_count(active_ids[1:]) >= self._row_count(
                active_ids[:1]
            )
            base_df, kind = (
                (self.read(), SNAPSHOT)
                if needs_snapshot
                else (self._newest(self._read(active_ids[1:])), ALL_CHANGES)
            )
            self._write(
                batch_id,
                self._in_key_order(self._overlay(base_df, checkpoint(df).rows)),
                kind,
            )

    def merge(self, batch_id: int, df: DataFrame, **aggregations: Column) -> None:
        """Upsert one row per key, combining it with the existing row using one aggregation per non-key column."""
        if not self.is_pending(batch_id):
            return
        if self.batches():
            incoming = checkpoint(df)
            combined_df = self.matching(incoming, before=batch_id).unionByName(
                incoming.rows
            )
            df = combined_df.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            )
        self.upsert(batch_id, df)

    def matching(self, incoming: Checkpoint, before: int) -> DataFrame:
        """Return the rows whose keys appear in ``incoming``, as they were prior to batch ``before``."""
        if not self.batches(before):
            return self.read(before)
        range_filter, _ = build_key_range_filter(incoming.rows, self.keys[0])
        keys_df = incoming.lookup(incoming.rows.select(*self.keys))
        return self._current(
            before,
            lambda df: join_groups(
                df.filter(range_filter), keys_df, self.keys, "left_semi"
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        return self._current(before, lambda df: df)

    def _current(
        self, before: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        active_ids = self._live_batches(before)
        snapshot_df = filter_fn(self._read(active_ids[:1])).drop("batch")
        return (
            snapshot_df
            if len(active_ids) <= 1
            else self._overlay(
                snapshot_df, self._newest(filter_fn(self._read(active_ids[1:])))
            )
        )

    def _live_batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the latest snapshot and any later change batches not superseded by compaction."""
        active_ids: list[int] = []
        for batch_id, kind in self.batches(before).items():
            active_ids = [
                *{SNAPSHOT: [], ALL_CHANGES: active_ids[:1], CHANGES: active_ids}[kind],
                batch_id,
            ]
        return active_ids

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return top_per_group(changes_df, self.keys, [desc("batch")], 1).drop(
            "batch", "position"
        )

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_groups(
            base_df, updates_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(updates_df.select(*base_df.columns))

"""Merge-on-read upserts for plain Parquet: changes are appended, and rows are combined by key at read time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.session import run_for_side_effects
from carespark.sources import tables

# Takes rows with a ``load_id``, possibly several per key, and returns the current rows without that column.
# Must be incremental: combining its own output with later rows must equal combining all rows at once.
Combine = Callable[[DataFrame], DataFrame]

_SNAPSHOT, _COMPACTED = "snapshot", "compacted"


def _sequenced_load_id(sequence_number: int, load_id: str) -> str:
    return f"{sequence_number:010d}-{load_id}"


class KeyedTable:
    """A table that supports upserts by key, with one writer at a time.

    Each merge appends one load, which is visible once written and costs only as much as the changes it holds. Load
    IDs have a sequence number prefix, so they sort in write order. Use :meth:`compact` to keep reads fast.
    """

    def __init__(self, spark: SparkSession, name: str, combine: Combine):
        self.name = name
        self._spark, self._combine = spark, combine

    def create(self, columns: str) -> KeyedTable:
        tables.create_load_table(self._spark, self.name, columns)
        return self

    def load(self) -> DataFrame:
        """Return the current rows, skipping loads superseded by the latest compaction."""
        df = tables.load_table(self._spark, self.name)
        commit_markers = [
            load for load in self._loads() if load.endswith(f"-{_COMPACTED}")
        ]
        min_load_id = (
            _sequenced_load_id(int(max(commit_markers).partition("-")[0]) - 1, "")
            if commit_markers
            else ""
        )
        load_id = F.col(tables.LOAD_ID)
        is_uncommitted_snapshot = load_id.endswith(f"-{_SNAPSHOT}") & (
            load_id > max(commit_markers, default="")
        )
        return self._combine(
            df.filter((load_id >= min_load_id) & ~is_uncommitted_snapshot)
        )

    def merge(self, changes: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``changes``, unless ``load_id`` was already merged. New columns are added to the table schema."""
        existing_loads = [
            load for load in self._loads() if load.partition("-")[2] == load_id
        ]
        if existing_loads:
            # A replayed micro-batch must still be evaluated so that the stream commits its state.
            run_for_side_effects(changes)
        sequenced_id = (
            existing_loads[0]
            if existing_loads
            else self._next(load_id or tables.new_load_id())
        )
        tables.append_load(changes.hint("rebalance"), self.name, sequenced_id)

    def compact(self) -> None:
        """Write the current rows as a snapshot that supersedes all earlier loads. Safe to interrupt at any point.

        An empty load written afterwards acts as the commit marker, so readers never see a partial snapshot.
        """
        snapshot_df = self.load()
        tables.append_load(
            snapshot_df, self.name, self._next(f"{tables.new_load_id()}-{_SNAPSHOT}")
        )
        tables.append_load(snapshot_df.limit(0), self.name, self._next(_COMPACTED))

    def _loads(self) -> list[str]:
        partitions = self._spark.sql(
            f"SHOW PARTITIONS {tables.quote_identifier(self.name)}"
        ).collect()
        return [row[0].partition("=")[2] for row in partitions]

    def _next(self, load_id: str) -> str:
        return _sequenced_load_id(
            max((int(load.partition("-")[0]) + 1 for load in self._loads()), default=0),
            load_id,
        )

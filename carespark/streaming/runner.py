"""Run streaming queries with one checkpoint per target table, so restarts neither lose nor duplicate data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carespark.operators.sizing import num_file_partitions, num_stream_partitions
from carespark.session import cached, temporary_settings, workspace
from carespark.sources import folders, scopes, tables
from carespark.sources.listing import FILES_PER_TRIGGER, NO_FILE_AGE_LIMIT_OPTIONS
from carespark.sources.merge import KeyedTable
from carespark.validation import require_positive

# Small files needed per task to amortize the overhead of planning, writing and committing a micro-batch.
BACKLOG_FILES_PER_TASK = 5000
# Cap the batch size: driver planning cost grows per file, and an interrupted micro-batch is reprocessed in full.
MAX_FILES_PER_BATCH = 100_000
# State is never evicted by a watermark, so use RocksDB to keep it off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Renames on mounted storage are already atomic. Spark's default manager spawns several processes per rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger and micro-batch size configuration for a streaming job.

    By default, a job processes all available data and then returns. With a ``processing_time`` such as
    ``"1 minute"``, it returns immediately and its queries keep running. ``state_partitions`` overrides the
    session's shuffle partition count, which is fixed for the lifetime of a stream's checkpoint.
    If ``files_per_trigger`` is unset, a micro-batch reads up to 1,000 files unless the job uses :meth:`for_backlog`.
    """

    processing_time: str | None = None
    available_now: bool | None = None
    files_per_trigger: int | None = None
    state_partitions: int | None = None

    def __post_init__(self):
        require_positive(files_per_trigger=self.batch_files)
        if self.available_now is not None and self.available_now != self.drains:
            raise ValueError(
                "Choose exactly one trigger: processing_time or available_now"
            )

    @property
    def drains(self) -> bool:
        """Whether the job uses the available-now trigger and stops after processing all available data."""
        return not self.processing_time

    @property
    def batch_files(self) -> int:
        """The maximum number of files per micro-batch."""
        return (
            FILES_PER_TRIGGER
            if self.files_per_trigger is None
            else self.files_per_trigger
        )

    def for_backlog(self, spark: SparkSession) -> Schedule:
        """Return a schedule with micro-batches sized to use the whole cluster.

        Applies only to available-now schedules without an explicit ``files_per_trigger``. Use it for a stage
        that blocks downstream stages: smaller batches wouldn't produce results any sooner, and each has a
        fixed overhead that more cores can't reduce.
        """
        if self.files_per_trigger is not None or not self.drains:
            return self
        return replace(
            self,
            files_per_trigger=min(
                num_stream_partitions(spark) * BACKLOG_FILES_PER_TASK,
                MAX_FILES_PER_BATCH,
            ),
        )


AVAILABLE_NOW = Schedule()


def read_table_stream(
    spark: SparkSession, table: str, schedule: Schedule | None = AVAILABLE_NOW
) -> DataFrame:
    """Stream rows appended to a table, regardless of file age. If ``schedule`` is None, a batch reads all new files."""
    tables.load_table(spark, table)
    rate_limit_options = (
        {"maxFilesPerTrigger": schedule.batch_files} if schedule else {}
    )
    return spark.readStream.options(
        **rate_limit_options, **NO_FILE_AGE_LIMIT_OPTIONS
    ).table(table)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    This retains every key in state indefinitely.

    Spark's stateful deduplication has no map-side combine, so all duplicates of a row would be shuffled to
    one task. To reduce that skew, each task first drops exact duplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def run_batches(
    stream_df: DataFrame,
    table: str,
    checkpoint_folder: str,
    batch_fn: Callable[[DataFrame, str], None],
    schedule: Schedule = AVAILABLE_NOW,
    writer: str = "",
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, load_id)`` for each micro-batch, checkpointing to ``<checkpoint_folder>/<table>``.

    Load IDs are unique across batches and streams, and stable when a batch is replayed. A second stream
    writing to the same table must set ``writer`` to get its own checkpoint. Each batch runs in a
    workspace, so its temporary data is cleaned up when it finishes.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with workspace(batch_df.sparkSession):
            batch_fn(batch_df, f"{query_id}-{batch_id}")

    default_conf = _ROCKSDB_STATE_SETTINGS | (
        _CHECKPOINT_MANAGER_SETTINGS
        if folders.is_mounted(spark, checkpoint_folder)
        else {}
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": schedule.state_partitions}
        if schedule.state_partitions
        else {}
    )
    trigger_options = (
        {"availableNow": True}
        if schedule.drains
        else {"processingTime": schedule.processing_time}
    )
    checkpoint_location = (
        f"{checkpoint_folder}/{table}-{writer}"
        if writer
        else f"{checkpoint_folder}/{table}"
    )
    # A query copies the session configuration when it starts.
    with _query_start_lock, temporary_settings(spark, default_conf), temporary_settings(
        spark, shuffle_conf, override=True
    ):
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_location)
            .trigger(**trigger_options)
            .start()
        )
    if schedule.drains:
        query.awaitTermination()
    return query


def append_stream(
    stream_df: DataFrame,
    table: str,
    checkpoint_folder: str,
    schedule: Schedule = AVAILABLE_NOW,
    options: Mapping[str, object] | None = None,
    scope: str = "",
) -> StreamingQuery:
    """Append a stream to a table exactly once, creating the table if it doesn't exist.

    ``scope`` is a parent folder of all files the rows refer to. It lets lookups for other folders skip these rows.
    """
    tables.create_load_table(
        stream_df.sparkSession, table, stream_df.schema.toNullable().toDDL()
    )
    num_partitions = num_file_partitions(stream_df)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        # Rebalance to avoid small files: the file count should depend on data size, not on the number of tasks.
        tables.append_load(
            batch_df.hint("rebalance", num_partitions),
            table,
            scopes.scoped_load_id(scope, load_id),
            options,
        )

    return run_batches(stream_df, table, checkpoint_folder, append_batch, schedule)


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_folder: str,
    schedule: Schedule = AVAILABLE_NOW,
    transform_fn: Callable[
        [DataFrame, str], DataFrame
    ] = lambda batch_df, load_id: batch_df,
    reads_twice: bool = False,
) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table exactly once, after applying ``transform_fn(batch_df, load_id)``.

    Each batch is merged into the table before it is committed. Set ``reads_twice`` if ``transform_fn`` causes
    the batch to be read more than once, to cache it until the merge completes.
    """

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df) if reads_twice else nullcontext(batch_df) as source_df:
            table.merge(transform_fn(source_df, load_id), load_id)

    return run_batches(stream_df, table.name, checkpoint_folder, upsert_batch, schedule)

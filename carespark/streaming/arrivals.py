"""Incremental file discovery using an *arrivals manifest*: a table of a folder's files, listed by the executors.

Spark's file source lists the entire folder on the driver and tracks every file name there. A stream that reads
the manifest tracks only the manifest's data files, each of which records up to 1,000 source files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carespark.session import new_scratch_folder, workspace, write_through
from carespark.sources import scopes, tables
from carespark.sources.listing import FILES_PER_TRIGGER, get_base_folder, walk_folder
from carespark.streaming.runner import AVAILABLE_NOW, Schedule, read_table_stream

MANIFEST_SCHEMA = "path string, modification_time timestamp, length bigint"
ARRIVALS_PER_FILE = FILES_PER_TRIGGER


def record_arrivals(
    spark: SparkSession,
    folder: str,
    manifest: str,
    pattern: str = "*",
    **listing_options: bool,
) -> int:
    """Append new files from a folder or glob to the manifest, and return the number added.

    ``listing_options`` are passed to :func:`walk_folder`. Each path is recorded once, regardless of file age
    or later modifications. The append is atomic, so an interrupted run is safe to retry. Concurrent runs on
    overlapping folders must not share a manifest.
    """
    tables.create_load_table(spark, manifest, MANIFEST_SCHEMA)
    base_folder = get_base_folder(spark, folder)
    with workspace(spark):
        listed_df = walk_folder(
            spark, folder, pattern, may_match_nothing=True, **listing_options
        )
        existing_df = scopes.read_rows_under_folder(
            tables.load_table(spark, manifest), base_folder
        )
        new_files_df = write_through(listed_df.join(existing_df, "path", "left_anti"))
        if num_new_files := new_files_df.count():
            load_id = scopes.scoped_load_id(base_folder, tables.new_load_id())
            options = {"maxRecordsPerFile": ARRIVALS_PER_FILE}
            tables.append_load(
                new_files_df.hint("rebalance"), manifest, load_id, options
            )
    return num_new_files


def watch_folder(
    spark: SparkSession,
    folder: str,
    manifest: str,
    pattern: str = "*",
    recurse: bool = True,
    hidden: bool = False,
    empty: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Record new files from a folder or glob in a manifest table, which streams can read instead of the folder.

    The executors list the folder once or at the schedule's trigger interval. Set ``hidden`` and ``empty`` to
    include hidden and empty files, which Spark's file source skips. The manifest is the only state required.
    """

    def update_manifest(*_) -> None:
        record_arrivals(
            spark,
            folder,
            manifest,
            pattern,
            recurse=recurse,
            hidden=hidden,
            empty=empty,
        )

    update_manifest()
    if schedule.drains:
        return None
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_df.writeStream.option(
        "checkpointLocation", new_scratch_folder(spark, "watch")
    ).foreachBatch(update_manifest)
    return writer.trigger(processingTime=schedule.processing_time).start()


def read_arrivals_stream(
    spark: SparkSession, manifest: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Stream the entries of a manifest. Each micro-batch reads one or more whole manifest files."""
    tables.create_load_table(spark, manifest, MANIFEST_SCHEMA)
    manifest_schedule = replace(
        schedule, files_per_trigger=max(schedule.batch_files // ARRIVALS_PER_FILE, 1)
    )
    return read_table_stream(spark, manifest, manifest_schedule).drop(tables.LOAD_ID)

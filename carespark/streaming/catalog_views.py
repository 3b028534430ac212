"""Streaming jobs that incrementally maintain tables derived from the append-only image catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carespark.functions import headers
from carespark.operators.imaging import bursts
from carespark.operators.imaging.inventory import ROW_VERSION_COLUMNS
from carespark.operators.ordering import latest_per_key
from carespark.sources import tables
from carespark.sources.merge import KeyedTable
from carespark.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    deduplicate_stream,
    read_table_stream,
    upsert_stream,
)


def current_catalog(spark: SparkSession, table: str) -> KeyedTable:
    """Return the table maintained by :func:`keep_current_catalog`, for loading or compaction."""
    return KeyedTable(
        spark,
        table,
        lambda df: latest_per_key(
            df.drop(tables.LOAD_ID), ["path"], ROW_VERSION_COLUMNS
        ),
    )


def keep_current_catalog(
    spark: SparkSession,
    table: str,
    current_table: str,
    checkpoint_folder: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table with the latest row per path of an append-only catalog, regardless of arrival order."""
    catalog_df = read_table_stream(spark, table, schedule).drop(tables.LOAD_ID)
    target_table = current_catalog(spark, current_table).create(
        catalog_df.schema.toDDL()
    )
    return upsert_stream(catalog_df, target_table, checkpoint_folder, schedule)


def series_bursts(
    spark: SparkSession, table: str, gap_seconds: int = bursts.GAP_SECONDS
) -> KeyedTable:
    """Return the table maintained by :func:`track_bursts` with the same ``gap_seconds``, for loading or compaction."""
    return KeyedTable(spark, table, lambda df: bursts.merge_bursts(df, gap_seconds))


def track_bursts(
    spark: SparkSession,
    table: str,
    burst_table: str,
    checkpoint_folder: str,
    gap_seconds: int = bursts.GAP_SECONDS,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize each series' slices into a table of transfer bursts, splitting on gaps above ``gap_seconds``.

    The table shows when a series stopped receiving slices and which slices arrived late. A late row may
    merge two existing bursts. There is no watermark, so late rows are never dropped.
    """

    def preaggregate_batch(batch_df: DataFrame, load_id: str) -> DataFrame:
        return bursts.preaggregate_bursts(batch_df, gap_seconds)

    target_table = series_bursts(spark, burst_table, gap_seconds).create(
        bursts.BURST_SCHEMA
    )
    arrivals_df = (
        headers.with_header_fields(
            read_table_stream(spark, table, schedule), series_uid=headers.SERIES_UID
        )
        .filter("series_uid IS NOT NULL")
        .select("series_uid", "path", "modification_time")
    )
    deduplicated_df = deduplicate_stream(arrivals_df, arrivals_df.columns)
    return upsert_stream(
        deduplicated_df, target_table, checkpoint_folder, schedule, preaggregate_batch
    )

"""Read and compact the keyed tables maintained by the merge job and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.operators.imaging.bursts import GAP_SECONDS
from carespark.plans.clinical.jobs import resource_store
from carespark.sources.merge import KeyedTable
from carespark.streaming.catalog_views import current_catalog, series_bursts
from carespark.streaming.clinical import current_claims
from carespark.streaming.pharmacy import hourly_counts
from carespark.validation import require_choice

_TABLE_FACTORIES = {
    "resources": resource_store,
    "claims": current_claims,
    "catalog": current_catalog,
    "searches": hourly_counts,
}


def _get_keyed_table(
    spark: SparkSession, kind: str, table: str, gap_seconds: int
) -> KeyedTable:
    require_choice("kind", kind, [*_TABLE_FACTORIES, "bursts"])
    return (
        series_bursts(spark, table, gap_seconds)
        if kind == "bursts"
        else _TABLE_FACTORIES[kind](spark, table)
    )


def current_rows(
    spark: SparkSession, kind: str, table: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return the current row for each key in a keyed table.

    ``kind`` is ``resources``, ``claims``, ``catalog``, ``bursts`` or ``searches``. For ``bursts``,
    ``gap_seconds`` must match the value used by the stream.
    """
    return _get_keyed_table(spark, kind, table, gap_seconds).load()


def compact_table(
    spark: SparkSession, kind: str, table: str, gap_seconds: int = GAP_SECONDS
) -> None:
    """Compact a keyed table's current rows into a single load, so that readers skip all earlier loads.

    Run this only while the table's job or stream is stopped. ``kind`` is ``resources``, ``claims``, ``catalog``,
    ``bursts`` or ``searches``. For ``bursts``, ``gap_seconds`` must match the value used by the stream.
    """
    _get_keyed_table(spark, kind, table, gap_seconds).compact()

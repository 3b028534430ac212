"""Sessionize each series' slice arrivals into transfer bursts, separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.validation import require_positive

GAP_SECONDS = 600
BURST_SCHEMA = "series_uid string, first_arrival timestamp, last_arrival timestamp, arrivals bigint"


def preaggregate_bursts(
    arrivals: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate already deduplicated arrivals by series and time bucket of ``gap_seconds``.

    Arrivals in one bucket always belong to the same burst. :func:`merge_bursts` then processes at most one
    row per series and bucket, regardless of how many slices the series has.
    """
    require_positive(gap_seconds=gap_seconds)
    time_bucket = F.floor(F.unix_seconds("modification_time") / gap_seconds)
    return (
        arrivals.groupBy("series_uid", time_bucket.alias("slot"))
        .agg(
            F.min("modification_time").alias("first_arrival"),
            F.max("modification_time").alias("last_arrival"),
            F.count("*").alias("arrivals"),
        )
        .drop("slot")
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge the bursts of a series that overlap or are at most ``gap_seconds`` apart, summing their arrivals."""
    series_window = Window.partitionBy("series_uid").orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_arrival") - F.unix_micros(previous_end)
    return (
        bursts.withColumn("is_new", gap_micros > gap_seconds * 1_000_000)
        .withColumn("burst", F.count_if("is_new").over(series_window))
        .groupBy("series_uid", "burst")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("arrivals").alias("arrivals"),
        )
        .drop("burst")
    )

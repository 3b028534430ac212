"""Number, rank and select rows without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.joins import lookup_join
from carespark.session import cut_lineage


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``version_cols`` (nulls sort lowest) for each key, plus any ``extra_aggs``.

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("_latest"), *extra_aggs
    )
    output_cols = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return aggregated_df.select(*output_cols, *aggregated_df.columns[len(keys) + 1 :])


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits at most ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive global row number, starting at 1 and ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition, and then offset by the row count of the
    preceding partitions. Range boundaries are sampled, so the sorted rows are checkpointed.
    """
    sorted_df = cut_lineage(
        # The input partition ID is a tiebreaker, so that duplicate rows can span several range partitions.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift")
    )
    # Safe to broadcast: there is only one offset per partition.
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_id + _shift").alias(output_col)
    )


def _with_group_offset(
    numbered_df: DataFrame,
    group_cols: Sequence[str],
    row_number_col: str,
    most_groups: int | None,
) -> DataFrame:
    # Wrap the group columns in a struct to make the join null-safe.
    keyed_df = numbered_df.withColumn("_group", F.struct(*group_cols))
    offsets = keyed_df.groupBy("_group").agg(F.min(row_number_col).alias("_start"))
    if most_groups is not None and most_groups <= 10_000:
        return keyed_df.join(F.broadcast(offsets), "_group").drop("_group")
    return lookup_join(keyed_df, offsets, ["_group"]).drop("_group")


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
    most_groups: int | None = None,
) -> DataFrame:
    """Add a row number within each group, starting at 1. Scales to groups of any size.

    If an upper bound on the number of groups is known, pass it as ``most_groups`` to avoid a shuffle.
    """
    numbered_df = _with_group_offset(
        with_row_number(df, [*group_cols, *order_by], output_col),
        group_cols,
        output_col,
        most_groups,
    )
    return numbered_df.withColumn(
        output_col, F.col(output_col) - F.col("_start") + 1
    ).drop("_start")


def with_descending_rank(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add each row's rank by descending ``order_col``. As with SQL ``RANK``, ties share a rank and leave gaps."""
    numbered_df = _with_group_offset(
        with_row_number(df, [F.desc(order_col)], output_col),
        [order_col],
        output_col,
        None,
    )
    return numbered_df.withColumn(output_col, F.col("_start")).drop("_start")

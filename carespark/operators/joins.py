"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and it
detects skew by input size. It misses joins against an aggregate, and keys whose output is far larger
than their input. So unless one side is small enough to broadcast, these joins first count rows per key
in a separate job, then salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from carespark.operators.sizing import fits_broadcast, inputs_fit_broadcast, spread
from carespark.session import get_parallelism
from carespark.validation import require_choice

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8
_MIN_SALT_BUCKET_ROWS = 200


def _num_join_partitions(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        get_parallelism(df.sparkSession),
    )


def _find_hot_keys(key_stats: DataFrame) -> DataFrame | None:
    """Return the key hashes whose ``work`` exceeds one salt bucket, with their bucket count in ``pieces``.

    The number of hot keys is bounded by the total number of buckets, regardless of input size, so they are
    safe to collect and broadcast. Returns None if there are no hot keys.
    """
    total_work = key_stats.agg(F.sum("work")).scalar()
    bucket_size = F.greatest(
        total_work / (_SALT_BUCKETS_PER_TASK * _num_join_partitions(key_stats)),
        F.lit(_MIN_SALT_BUCKET_ROWS),
    )
    hot_keys = (
        key_stats.withColumn("pieces", F.ceil(F.col("work") / bucket_size).cast("int"))
        .filter("pieces > 1")
        .toArrow()
    )
    return (
        key_stats.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def _mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )


def _piece(df: DataFrame, num_buckets_col: str) -> Column:
    """Compute each row's salt. It doesn't depend on row order, so a retried task assigns the same salt.

    The input partition ID is included in the hash so that duplicate rows are also split across buckets.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    return F.pmod(
        F.xxhash64(*hash_cols, F.spark_partition_id()),
        F.coalesce(num_buckets_col, F.lit(1)),
    ).cast("int")


def _explode_salts(num_buckets_col: str) -> Column:
    return F.expr(f"explode(sequence(0, coalesce({num_buckets_col}, 1) - 1))")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup``, which has one or a few rows per key.

    A small lookup table is broadcast. Otherwise each hot key, including null, is salted, and its
    lookup rows are replicated to every salt bucket.
    """
    require_choice("how", how, {"inner", "left", "left_semi", "left_anti"})
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    if inputs_fit_broadcast(df) and inputs_fit_broadcast(lookup):
        return df.join(lookup, keys, how)
    hot_keys = _find_hot_keys(
        df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count("*").alias("work"))
    )
    if hot_keys is None:
        return df.join(lookup, keys, how)
    hot_keys = hot_keys.selectExpr("_key", "pieces AS _pieces")
    salted_df = _mark_hot_keys(df, keys, hot_keys).select(
        *df.columns, _piece(df, "_pieces").alias("_piece")
    )
    replicated_df = _mark_hot_keys(lookup, keys, hot_keys).select(
        *lookup.columns, _explode_salts("_pieces").alias("_piece")
    )
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return each hot key's number of salt buckets on the left (``_across``) and on the right (``_down``)."""
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = _find_hot_keys(
        left.select(
            key_hash, F.lit(1.0).alias("left_rows"), F.lit(0.0).alias("right_rows")
        )
        .union(right.select(key_hash, F.lit(0.0), F.lit(1.0)))
        .groupBy("_key")
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
        )
        .withColumn("work", F.expr("left_rows * right_rows + left_rows + right_rows"))
    )
    if hot_keys is None:
        return None
    # Grid cells with equal row counts from both sides minimize replication.
    left_buckets = (
        "int(least(pieces, ceil(sqrt(pieces * (left_rows + 1) / (right_rows + 1)))))"
    )
    return hot_keys.selectExpr(
        "_key",
        f"{left_buckets} AS _across",
        f"int(ceil(pieces / {left_buckets})) AS _down",
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Broadcasts the right side if it is small enough, and otherwise uses :func:`salted_join`.
    """
    if fits_broadcast(right):
        return spread(left).join(F.broadcast(right), list(keys))
    return salted_join(left, right, keys)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join without broadcasting either side, regardless of size estimates.

    Hot keys are salted on both sides. This splits each one's output evenly over a grid of cells,
    and every cell has its own join key.
    """
    keys = list(keys)
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    salt_grids = _plan_salt_grids(left, right, keys)
    join_keys = keys
    if salt_grids is not None:
        left = (
            _mark_hot_keys(left, keys, salt_grids)
            .withColumn("_x", _piece(left, "_across"))
            .select(*left.columns, "_x", _explode_salts("_down").alias("_y"))
        )
        right = (
            _mark_hot_keys(right, keys, salt_grids)
            .withColumn("_y", _piece(right, "_down"))
            .select(*right.columns, "_y", _explode_salts("_across").alias("_x"))
        )
        join_keys = [*keys, "_x", "_y"]
    # Set the partition count explicitly, or AQE would see only the small inputs and coalesce the salted partitions.
    num_partitions = _num_join_partitions(left)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .drop("_x", "_y")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key isn't in ``keys_df`` early, if its key hashes are small enough to broadcast.

    This never shuffles ``df``. It may keep unmatched rows, so it must be followed by an exact join.
    """
    key_hashes = keys_df.select(F.xxhash64(*keys).alias("_key")).distinct()
    if not fits_broadcast(key_hashes):
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_key"), "left_semi"
    )

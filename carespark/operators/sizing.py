"""Size estimates for choosing join strategies and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.session import get_parallelism

# Spark doesn't create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
# Below this stored size, parsing the data in a single task is faster than shuffling it.
MIN_REPARTITION_BYTES = 256 << 10
# A streaming query may be planned before all executors have registered.
_MIN_STREAM_PARTITIONS = 4


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without reading any data."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_threshold(df)
    return threshold > 0 and estimate_size_bytes(df) <= threshold


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold. Joins don't inflate this size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _plan_size_bytes(leaves.apply(i)) for i in range(leaves.size())
    ) <= _broadcast_threshold(df)


def spread(df: DataFrame, by: str | None = None, from_bytes: int = 0) -> DataFrame:
    """Repartition a small input across all task slots, either round-robin or ``by`` a unique column.

    Inputs that are large enough to fill the slots already, or smaller than ``from_bytes``, are returned unchanged.
    """
    parallelism = get_parallelism(df.sparkSession)
    if (
        df.isStreaming
        or not from_bytes
        <= estimate_size_bytes(df)
        < parallelism * _MIN_SPLIT_BYTES * 3 // 4
    ):
        return df
    return df.repartition(parallelism, by) if by else df.repartition(parallelism)


def num_stream_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a micro-batch.

    A stream launches new tasks for every micro-batch, while the shuffle partition count is tuned for whole tables.
    Streams therefore get one task per core, except under dynamic allocation, which needs pending tasks to scale up.
    """
    sc = spark.sparkContext
    parallelism = get_parallelism(spark)
    if sc.getConf().get("spark.dynamicAllocation.enabled", "").lower() == "true":
        return parallelism
    return min(parallelism, max(sc.defaultParallelism, _MIN_STREAM_PARTITIONS))


def num_file_partitions(files: DataFrame) -> int:
    """Return the number of partitions to use for reading the files listed in ``files``."""
    return (
        num_stream_partitions(files.sparkSession)
        if files.isStreaming
        else get_parallelism(files.sparkSession)
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by path for parallel reads. Rows that already include ``content`` aren't shuffled.

    A path row is tiny relative to the work it represents, so size-based partitioning would give too few partitions.
    """
    if "content" in files.columns:
        return files
    return files.repartition(num_file_partitions(files), "path")

"""Send each key in a stream to a model once, despite duplicates, late data and restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carespark.session import cached
from carespark.sources import tables
from carespark.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_batches,
    read_table_stream,
)


def send_once(
    requests_df: DataFrame,
    key_col: str,
    result_table: str,
    checkpoint_folder: str,
    inference_fn: Callable[[DataFrame], DataFrame],
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply ``inference_fn`` to one row of ``requests_df`` per new key, and append the output to the result table.

    Seen keys are tracked in the state store, so micro-batches don't rescan history. The result table is also
    streamed into that state. The first batch of a new checkpoint reads the entire table to bootstrap the state,
    so nothing is resent even after checkpoint loss. Later batches read only new results, including those
    written by other jobs.
    """
    payload_cols = [name for name in requests_df.columns if name != key_col]
    processed_keys_df = read_table_stream(
        requests_df.sparkSession, result_table, None
    ).select(key_col, F.lit(True).alias("_recorded"))
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped_df = requests_df.select(
        key_col,
        F.struct(key_col, *payload_cols).alias("_row"),
        F.current_timestamp().alias("_batch"),
    )
    updated_keys_df = (
        timestamped_df.unionByName(processed_keys_df, allowMissingColumns=True)
        .groupBy(key_col)
        .agg(
            F.min("_row").alias("_row"),
            F.expr("count(_recorded) = 0 AND min(_batch) = max(_batch) AS _is_new"),
        )
    )

    def send_new_requests(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.filter("_is_new").select("_row.*")) as new_requests_df:
            # count() evaluates every partition, which commits the state. An empty load would trigger another batch.
            if new_requests_df.count():
                tables.append_load(
                    inference_fn(new_requests_df).hint("rebalance"),
                    result_table,
                    load_id,
                )

    return run_batches(
        updated_keys_df, result_table, checkpoint_folder, send_new_requests, schedule
    )

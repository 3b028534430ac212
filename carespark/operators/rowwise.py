"""The single entry point for running Python on rows, for work Spark can't express: file bytes, pixels and models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carespark.session import ship_package, get_parallelism

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000


def _payload_bytes(value: object) -> int:
    if isinstance(value, tuple):
        return sum(map(_payload_bytes, value))
    return (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 0)
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[Column | str],
    schema: StructType | str,
    keep: Sequence[str],
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Call ``func(*inputs)`` per row, and emit a row of ``keep`` plus ``schema`` columns for each tuple it yields.

    Only ``inputs`` are converted to Python values; the ``keep`` columns stay in Arrow. Output batches have a
    bounded size, regardless of how much one row yields. If ``setup`` is given, it runs once per non-empty
    task, and its result is passed as the first argument. ``teardown`` receives that result when the task ends.
    ``func`` may yield a lazy iterator in place of a tuple; it is consumed when its batch is emitted.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    keep = [name for name in keep if name not in result_schema.names]
    input_cols = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_input{i}")
        for i, c in enumerate(inputs)
    ]
    projected_df = df.select(*keep, *input_cols)
    arrow_types = to_arrow_schema(result_schema).types
    output_names = [*keep, *result_schema.names]

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices, pa.int32())
        passthrough_arrays = [
            column.take(indices) for column in batch.columns[: len(keep)]
        ]
        result_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), arrow_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, output_names
        )

    def process_batch(
        batch: pa.RecordBatch, context: tuple
    ) -> Iterator[pa.RecordBatch]:
        source_indices, rows, size_bytes = [], [], 0
        for index, values in enumerate(
            zip(*(c.to_pylist() for c in batch.columns[len(keep) :]))
        ):
            for row in func(*context, *values):
                source_indices.append(index)
                rows.append(row)
                size_bytes += _payload_bytes(row)
                if size_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield build_batch(batch, source_indices, rows)
                    source_indices, rows, size_bytes = [], [], 0
        if rows:
            yield build_batch(batch, source_indices, rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        context = None
        with ExitStack() as stack:
            for batch in batches:
                if context is None:
                    context = (setup(),) if setup else ()
                    if teardown:
                        stack.callback(teardown, *context)
                yield from process_batch(batch, context)

    return projected_df.mapInArrow(
        process_partition,
        StructType(projected_df.schema.fields[: len(keep)] + result_schema.fields),
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Call ``func(key_value, rows)`` per group and return one row of ``key`` plus ``schema`` columns for each.

    Rows are streamed as dicts sorted by ``order_by``, so a whole group is never held in memory.
    """
    ship_package(df.sparkSession)
    output_schema = StructType([df.schema[key], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        )
        output_rows = (
            dict(zip(arrow_schema.names, (value, *func(value, rows))))
            for value, rows in groups
        )
        while chunk := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(get_parallelism(df.sparkSession), key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, output_schema)
    )

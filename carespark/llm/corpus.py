"""Helpers to load a corpus, apply batch functions to its texts, and join per-document decisions back to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carespark.llm.arrays import release_memory, slice_by_weight
from carespark.session import ship_package, get_parallelism, temporary_settings
from carespark.sources import folders

SLICE_BYTES = 2 << 20
BROADCAST_BYTES = 32 << 20
_SINGLE_TASK_BYTES = 24 << 20


class TextMapper(NamedTuple):
    """Arguments for :func:`map_texts`: a function over a slice of texts, and the DDL schema of its output."""

    function: Callable[[pa.Array], Sequence]
    columns: str


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily shrink the Arrow batches sent to Python so their buffers are reused, unless the user has set a size."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES * 7 // 8}
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, repartitioning it across all cores if it is too small for a parallel scan."""
    docs = load(spark, data_dir, "documents")
    is_small = (
        folders.size_in_bytes(spark, f"{data_dir}/documents.parquet")
        < _SINGLE_TASK_BYTES
    )
    return docs.repartition(get_parallelism(spark)) if is_small else docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ids and texts, plus a ``text_key`` hash that distinguishes different texts with the same id."""
    return select_id_and_text(docs).withColumn("text_key", F.xxhash64("text"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``limit`` text bytes, or one oversized text. The text must be the last column."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch.columns[-1]).to_numpy(), limit
        ):
            yield batch[row_slice]
        release_memory()


def map_texts(
    docs: DataFrame,
    function: Callable[..., Sequence],
    columns: str,
    inputs: Sequence[str] = (),
    keep_text: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``columns`` that ``function(texts, *inputs)`` computes for each slice of rows, without a shuffle."""
    ship_package(docs.sparkSession)
    added_schema = StructType.fromDDL(columns)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_schema = docs.drop(
        *added_schema.names, *([] if keep_text else ["text"])
    ).schema
    n_passthrough = len(passthrough_schema)
    output_names = passthrough_schema.names + added_schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            results = function(batch.columns[-1], *batch.columns[n_passthrough:-1])
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_passthrough] + arrays, output_names
            )

    input_columns = [
        *(
            F.col("`" + name.replace("`", "``") + "`")
            for name in [*passthrough_schema.names, *inputs]
        ),
        text_or_empty(),
    ]
    input_df = docs.select(
        *[column.alias(f"c{index}") for index, column in enumerate(input_columns)]
    )
    return input_df.mapInArrow(
        map_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_decisions(
    docs: DataFrame, decisions: DataFrame, name: str, how: str = "inner"
) -> DataFrame:
    """Join ``decisions`` to the documents on ``doc_id`` and ``text_key``, adding the matching row as struct ``name``.

    ``decisions`` should be materialized because it is scanned twice. It is broadcast if its estimated size is
    at most ``BROADCAST_BYTES``; otherwise both sides are shuffled on the join keys.
    """
    size_bytes = (
        decisions.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    struct_df = decisions.select(F.struct("*").alias(name))
    same_id = F.col("doc_id").cast("long").eqNullSafe(F.col(name)["doc_id"])
    same_text = F.xxhash64(text_or_empty()) == F.col(name)["text_key"]
    return docs.join(
        F.broadcast(struct_df) if size_bytes <= BROADCAST_BYTES else struct_df,
        same_id & same_text,
        how,
    )

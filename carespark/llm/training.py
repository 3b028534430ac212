"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.corpus import select_id_and_text
from carespark.session import write_through
from carespark.validation import require_positive

MAX_EXAMPLES = 8000
MAX_SAMPLE_BYTES = 24 << 20


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their 0/1 labels in order of id hash, as many as fit within both limits.

    Null ids and labels are ignored. Multiple labels for an id are averaged, and multiple texts
    for an id are deduplicated by taking the minimum.
    """
    require_positive(max_examples=max_examples, max_bytes=max_bytes)
    docs = select_id_and_text(docs)
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("target"))
        .dropna()
    )
    sampled_targets = (
        targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    sample = write_through(
        docs.join(F.broadcast(sampled_targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min("text").alias("text"))
    )
    selected_ids, remaining_bytes = [], max_bytes
    for doc_id, size in (
        sample.select("doc_id", F.octet_length("text"))
        .orderBy(*sort_keys)
        .take(max_examples)
    ):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    table = sample.join(F.broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["target"].to_numpy()

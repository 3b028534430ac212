"""Deduplicate lines shared by many documents. Only line hashes are sorted, and keep/drop decisions are bitmaps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.arrays import run_start_mask
from carespark.llm.corpus import (
    select_keyed_texts,
    map_texts,
    unique_column_name,
    join_decisions,
)
from carespark.session import write_through
from carespark.validation import require_positive

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5
_MIN_DOC_ID = -(2**63)


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and 128-bit ``hash`` of each normalized line of at least ``min_length`` code points."""

    def hash_lines(text: bytes) -> list[tuple[bytes, int]]:
        keys = enumerate(map(bytes.strip, text.lower().split(b"\n")))
        return [
            (xxhash.xxh3_128_digest(key), position)
            for position, key in keys
            if len(key.decode()) >= min_length
        ]

    lines = map_texts(
        select_keyed_texts(docs),
        lambda texts: [
            [hash_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
        ],
        "lines array<struct<hash:binary,position:int>>",
        keep_text=False,
    )
    return lines.selectExpr("doc_id", "text_key", "inline(lines)")


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Find the line occurrences to drop by scanning them in order of hash, descending id and position.

    The range partitioning key includes the id, so a very common line is spread over many tasks. The first
    and last runs of a batch may therefore continue in other batches. Their first ``min_documents`` documents
    are flagged ``is_open`` and resolved in a global aggregation; later documents drop the line in any case.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_run_start = run_start_mask(
                batch["hash"].dictionary_encode().indices.to_numpy()
            )
            run_id = np.cumsum(is_run_start) - 1
            doc_index = np.cumsum(run_start_mask(run_id, batch["holder"].to_numpy()))
            doc_rank = doc_index - doc_index[is_run_start][run_id]
            is_common = (
                np.maximum.reduceat(doc_rank, np.flatnonzero(is_run_start))[run_id] + 1
                >= min_documents
            )
            is_open = ((run_id == 0) | (run_id == run_id[-1])) & (
                doc_rank < min_documents
            )
            yield batch.append_column("is_open", pa.array(is_open)).filter(
                is_open | (is_common & (doc_rank > 0))
            )

    non_null_doc_id = F.coalesce("doc_id", F.lit(_MIN_DOC_ID)).alias("holder")
    sort_keys = ["hash", F.desc("holder"), "position"]
    candidates = write_through(
        occurrences.select("hash", non_null_doc_id, "doc_id", "text_key", "position")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            scan_partition,
            "hash binary, holder long, doc_id long, text_key long, position int, is_open boolean",
        )
    )
    unresolved = candidates.filter("is_open")
    hash_stats = unresolved.groupBy("hash").agg(
        F.max("holder").alias("owner"), F.count_distinct("holder").alias("holders")
    )
    boundary_duplicates = unresolved.join(
        hash_stats.filter(F.col("holders") >= min_documents), "hash"
    ).filter("holder != owner")
    columns = ["doc_id", "text_key", "position"]
    return (
        candidates.filter("NOT is_open")
        .select(columns)
        .union(boundary_duplicates.select(columns))
    )


def _encode_keep_bitmap(dropped_positions: np.ndarray) -> bytes:
    keep_mask = np.ones((dropped_positions.max() // 8 + 1) * 8, bool)
    keep_mask[dropped_positions] = False
    return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=-9)


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and a deflated ``keep`` bitmap for each document with lines to drop.

    A line's deduplication key is the line with surrounding ASCII whitespace stripped and A-Z lower-cased. A key
    of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the largest id. Rows with the same id count as one document, and a null id is treated as the
    smallest. Bitmaps have one bit per line; lines past the end of a bitmap are kept.
    """
    require_positive(min_documents=min_documents)

    def encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = [
                _encode_keep_bitmap(positions)
                for positions in batch["dropped"].to_numpy(zero_copy_only=False)
            ]
            yield batch.select(["doc_id", "text_key"]).append_column(
                "keep", pa.array(bitmaps, pa.binary())
            )

    duplicate_lines = _find_duplicate_lines(
        write_through(_explode_line_hashes(docs, min_length)), min_documents
    )
    dropped_by_doc = duplicate_lines.groupBy("doc_id", "text_key").agg(
        F.collect_set("position").alias("dropped")
    )
    return write_through(
        dropped_by_doc.mapInArrow(
            encode_bitmaps, "doc_id long, text_key long, keep binary"
        )
    )


def _filter_lines(text: str, bitmap: bytes | None) -> tuple[str, int, int]:
    if bitmap is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    keep_mask = np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=-9), np.uint8)
    )
    kept_lines = list(compress(lines, chain(keep_mask.tolist(), repeat(1))))
    return "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text`` and add ``n_lines`` and ``n_dropped``. A null text counts as one empty line."""

    def filter_texts(texts: pa.Array, decisions: pa.StructArray) -> list:
        return list(
            zip(
                *map(
                    _filter_lines,
                    texts.to_pylist(),
                    decisions.flatten()[-1].to_pylist(),
                )
            )
        )

    bitmap_col = unique_column_name(docs, "bitmap")
    joined = join_decisions(
        docs, bitmaps.select("doc_id", "text_key", "keep"), bitmap_col, "left"
    )
    return map_texts(
        joined, filter_texts, "text string, n_lines long, n_dropped long", [bitmap_col]
    ).drop(bitmap_col)

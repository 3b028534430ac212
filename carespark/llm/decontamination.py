"""Benchmark decontamination of training texts, using one suffix array per corpus shard (Lee et al., 2022)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.arrays import (
    TokenizedTexts,
    fold_ascii,
    concat_ranges,
    run_start_mask,
)
from carespark.llm.corpus import map_texts, unique_column_name, text_or_empty
from carespark.session import new_scratch_folder
from carespark.sources import storage
from carespark.validation import require_positive

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20
_ITEM_BATCH_SIZE = 256
_OVERLAP_SCHEMA = "struct<n_words:long,n_hit:long,item_ids:array<string>,matches:array<struct<start:long,length:long>>>"
# Sentinel codes: one terminates each document; the other marks item ends and out-of-vocabulary words, and never matches.
_DOCUMENT_END = 0
_NO_MATCH = -1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A batch of benchmark items that are searched together."""

    ids: list[str | None]
    words: TokenizedTexts


def build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of non-negative codes.

    The first pass sorts by as many codes as fit in a machine word. Prefix doubling then re-sorts only the ties.
    """
    size = len(codes)
    bits_per_code = (int(codes.max()) + 1).bit_length()
    depth = 63 // bits_per_code
    padded = np.append(codes + 1, np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << bits_per_code | padded[shift : shift + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = positions = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[positions] = np.maximum.accumulate(np.where(is_run_start, tied, 0)) + 1
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[order[tied]] * (size + 1) + rank[np.minimum(order[tied] + depth, size)]
        )
        depth *= 2
    return order


def _insert_end_markers(
    words: TokenizedTexts, codes: np.ndarray, end_marker: int
) -> np.ndarray:
    return np.insert(codes.astype(np.int64), words.offsets[1:], end_marker)


def _redundant_suffix_mask(
    starts: np.ndarray, prev_counts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the item suffixes whose occurrences are all preceded by the item's previous word.

    ``prev_counts`` and ``counts`` are the occurrence counts before and after one search step. All matches of
    such a suffix are contained in those of the previous suffix. Without pruning them, the search would be
    quadratic in the length of a copied passage.
    """
    return np.append(False, (np.diff(starts) == 1) & (prev_counts[1:] == counts[:-1]))


class _DocumentShard:
    """A batch of documents concatenated into one sequence of word codes and indexed by a suffix array."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts.of(fold_ascii(texts))
        self.codes = _insert_end_markers(
            self.words, self.words.codes + 1, _DOCUMENT_END
        )
        self.row_at = np.repeat(np.arange(len(texts)), self.words.counts + 1)
        self.suffixes = build_suffix_array(self.codes)

    def _lower_bounds(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word code at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.codes[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start positions of the suffixes in the given ranges. Any two ranges must be equal or disjoint."""
        low, first_indices = np.unique(low, return_index=True)
        return self.suffixes[concat_ranges(low, high[first_indices] - low)]

    def search(
        self, block: _BenchmarkBlock, window: int
    ) -> tuple[list[set], list[list]]:
        """Return each document's matched item ids and the ``(start, length)`` of its maximal matches."""
        items = block.words
        shard_codes = (
            pc.index_in(items.vocabulary, self.words.vocabulary)
            .fill_null(_NO_MATCH - 1)
            .to_numpy()
            + 1
        )
        query = _insert_end_markers(items, shard_codes[items.codes], _NO_MATCH)
        item_indices = np.repeat(np.arange(len(block.ids)), items.counts + 1)
        min_lengths = np.minimum(items.counts, window)[item_indices]
        matched_ids = [set() for _ in self.words.counts]
        match_lengths = np.zeros(len(self.codes), np.int64)
        # Each step extends every item suffix by one word and narrows its range in the suffix array.
        starts, depth = np.arange(len(query)), 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.codes))
        while len(starts):
            targets = query[starts + depth]
            prev_counts = high - low
            low = self._lower_bounds(low, high, depth, targets)
            high = self._lower_bounds(low, high, depth, targets + 1)
            is_active = low < high
            if depth >= window:
                is_active &= ~_redundant_suffix_mask(starts, prev_counts, high - low)
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            depth = depth + 1
            long_enough = min_lengths[starts] <= depth
            match_lengths[self._positions(low[long_enough], high[long_enough])] = depth
            window_hits = np.flatnonzero(min_lengths[starts] == depth)
            for item_hits in np.split(
                window_hits,
                np.flatnonzero(run_start_mask(item_indices[starts[window_hits]])),
            )[1:]:
                for row in np.unique(
                    self.row_at[self._positions(low[item_hits], high[item_hits])]
                ):
                    matched_ids[row].add(block.ids[item_indices[starts[item_hits[0]]]])
        matches = [[] for _ in matched_ids]
        match_starts = np.flatnonzero(match_lengths)
        for position in match_starts[
            run_start_mask(
                np.maximum.accumulate(match_starts + match_lengths[match_starts])
            )
        ]:
            row = self.row_at[position]
            matches[row].append(
                (
                    int(position - self.words.offsets[row] - row),
                    int(match_lengths[position]),
                )
            )
        return matched_ids, matches


def _summarize_overlap(n_words: int, item_ids: set, matches: set) -> dict:
    """Merge one document's matches from all blocks into its overlap record, dropping matches contained in another."""
    maximal_matches, n_hit, covered_end = [], 0, 0
    for start, length in sorted(matches, key=lambda match: (match[0], -match[1])):
        if start + length > covered_end:
            maximal_matches.append({"start": start, "length": length})
            n_hit += start + length - max(start, covered_end)
            covered_end = start + length
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": sorted(item_ids - {None}),
        "matches": maximal_matches,
    }


def _read_benchmark_items(folder: str) -> Iterator[tuple[str | None, str]]:
    """Yield the id and text of each item in a folder of Parquet files. Runs on executors."""
    for entry in storage.list_folder(folder):
        if entry.extension == "parquet":
            with storage.open_file(f"{folder}/{entry.base_name}") as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _ITEM_BATCH_SIZE, use_threads=False
                ):
                    yield from zip(
                        batch["item_id"].to_pylist(), batch["text"].to_pylist()
                    )


def _iter_benchmark_blocks(
    items: Iterable[tuple[str | None, str]], limit: int
) -> Iterator[_BenchmarkBlock]:
    """Group items into blocks of at most ``limit`` bytes. An oversized item gets its own block."""

    def build_block(block_items: list) -> _BenchmarkBlock:
        texts = pa.array([text for _, text in block_items], pa.string())
        return _BenchmarkBlock(
            [item_id for item_id, _ in block_items],
            TokenizedTexts.of(fold_ascii(texts)),
        )

    buffered, buffered_bytes = [], 0
    for item_id, text in items:
        item_bytes = len(f"{item_id}{text}".encode())
        if buffered and buffered_bytes + item_bytes > limit:
            yield build_block(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append((item_id, text))
        buffered_bytes += item_bytes
    if buffered:
        yield build_block(buffered)


def _find_overlaps(
    texts: pa.Array, blocks: Iterable[_BenchmarkBlock], window: int
) -> list[dict]:
    """Return the overlap record of each text. The suffix array is built once and reused for every block."""
    shard = _DocumentShard(texts)
    item_ids, matches = ([set() for _ in range(len(texts))] for _ in range(2))
    for block in blocks:
        for row, (matched_ids, spans) in enumerate(zip(*shard.search(block, window))):
            item_ids[row].update(matched_ids)
            matches[row].update(spans)
    return list(map(_summarize_overlap, shard.words.counts.tolist(), item_ids, matches))


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "overlap",
    window: int = WINDOW_WORDS,
    keep_text: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column describing each row's verbatim overlap with the ``(item_id, text)`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match spans
    at least ``window`` words, or an entire shorter item. The struct contains ``n_words``, the maximal
    ``matches`` as word positions, ``n_hit`` (the number of words they cover), the sorted ``item_ids``, and
    ``contaminated``, which is true if at least 5% of the words are covered.

    The corpus is scanned once and never shuffled. The benchmark is written to a shared scratch folder, and each task
    reads it in blocks of ``block_bytes``, so neither side is collected or broadcast. Null and empty texts match nothing,
    duplicate items count once, items with a null id count toward ``n_hit`` but are omitted from ``item_ids``, and
    duplicate documents are preserved.
    """
    require_positive(window=window, shard_bytes=shard_bytes, block_bytes=block_bytes)
    folder = new_scratch_folder(docs.sparkSession, "benchmark")
    benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).write.parquet(folder)

    def search_shard(texts: pa.Array) -> list:
        return [
            _find_overlaps(
                texts,
                _iter_benchmark_blocks(_read_benchmark_items(folder), block_bytes),
                window,
            )
        ]

    docs = map_texts(
        docs,
        search_shard,
        f"{name} {_OVERLAP_SCHEMA}",
        keep_text=keep_text,
        slice_bytes=shard_bytes,
    )
    overlap = F.col(name)
    is_contaminated = (overlap["n_hit"] > 0) & (
        WORDS_PER_HIT * overlap["n_hit"] >= overlap["n_words"]
    )
    return docs.withColumn(name, overlap.withField("contaminated", is_contaminated))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Filter out the rows that :func:`with_overlap` flags as contaminated, leaving the columns unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    return (
        with_overlap(docs, benchmark, overlap_col, window)
        .filter(~F.col(overlap_col)["contaminated"])
        .drop(overlap_col)
    )

"""An online logistic context mixing language model (Mahoney, 2005) that scores texts in bits per byte.

A text is encoded as UTF-8 with A-Z lowercased, followed by an end byte. Each bit is predicted in three steps:

1. Every *predictor* hashes one context of the bit and looks up how often 0 and 1 followed it in the corpus.
2. The *mixer* computes a weighted sum of their log odds using one of several weight sets. The *gate* selects the set
   by whether the word predictor is neutral, more confident than the longest fixed-order predictor, or neither.
3. The *refiner* rescales the mixed log odds by a gain specific to their confidence level.

Weights and gains are learned online: each block of a text is first predicted and then used for an update. They
are reset for every text, so a score never depends on neighboring rows. Their initial values are fitted on
every bit of the corpus.

Log odds are stored relative to the observed bit. All three steps are odd functions of the log odds, so this
gives the same probabilities as predicting a 1, without unpacking bytes into bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.arrays import splitmix64, release_memory, to_utf8_buffers
from carespark.llm.corpus import (
    TextMapper,
    map_texts,
    small_arrow_batches,
    iter_text_slices,
    text_or_empty,
)
from carespark.session import ship_package
from carespark.validation import require_positive

# Context lengths in bytes. One additional predictor uses the current word prefix as its context.
CONTEXT_ORDERS = (1, 2, 4)
SLOT_BITS = 20
BLOCK_BYTES = 256
# This byte never occurs in valid UTF-8. It terminates every text and pads the history before its start.
END = 0xFF
PREDICTORS = len(CONTEXT_ORDERS) + 1
GATES = 3
LEVELS = 11
PRIOR_COUNT = 0.4
STEPS_PER_NAT = 12
MIXER_RATE, REFINER_RATE = 6e-4, 3e-4

_HISTORY_BYTES = 8
_LANES = 24
_COUNT_CHUNK_BYTES = 1 << 14
_SHARD_CELLS = 1 << 16
# A task flushes its 32-bit counts after this many bytes of text to prevent overflow.
_SPILL_BYTES = 256 << 20
# A bit's *pattern* is its gate plus each predictor's log odds binned into bands. An odd width centers a band on zero.
_BANDS, _BAND_STEPS = 32, 9
_PATTERN_SHAPE = (GATES, *[_BANDS] * PREDICTORS)
_WEIGHT_RANGE, _GAIN_RANGE = (-1, 2), (0.25, 2)
# Odd hash multipliers: one for each predictor's context, and one for the high nibble.
*_SPREADS, _SPREAD_HALF = splitmix64(
    np.arange(1, PREDICTORS + 2, dtype=np.uint64)
) | np.uint64(1)


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each left-padded with end bytes. Return the bytes and the start offset of each padding."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    pad_positions = np.append(
        np.repeat(offsets, _HISTORY_BYTES), np.full(BLOCK_BYTES, len(data))
    )
    return np.insert(data, pad_positions, END), offsets + _HISTORY_BYTES * np.arange(
        len(offsets)
    )


def compute_cell_indices(windows: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return each byte's hash table cells, indexed by row, predictor and nibble. Rows start with eight history bytes.

    A context hashes to a slot of 16 cells, one per nibble value. The context of the low nibble
    includes the high nibble.
    """
    n_rows, width = windows.shape
    history = np.ndarray(
        (n_rows, width - _HISTORY_BYTES), "<u8", windows, strides=(width, 1)
    ).copy()
    in_word = (windows > 0x20) & (windows != END)
    same_word = np.ones(history.shape, bool)
    bytes_to_drop = np.full(history.shape, _HISTORY_BYTES, np.uint8)
    for lag in range(1, _HISTORY_BYTES + 1):
        same_word &= in_word[:, _HISTORY_BYTES - lag : width - lag]
        bytes_to_drop -= same_word.view(np.uint8)
    shifts = [
        *(np.uint64(8 * (_HISTORY_BYTES - order)) for order in CONTEXT_ORDERS),
        (8 * bytes_to_drop).astype(np.uint64),
    ]

    nibbles = np.stack(
        [windows[:, _HISTORY_BYTES:] >> 4, windows[:, _HISTORY_BYTES:] & 15], axis=1
    ).astype(np.uint64)
    high_nibble_hash = (nibbles[:, 0] + np.uint64(1)) * _SPREAD_HALF
    cell_indices = np.empty((n_rows, PREDICTORS, *nibbles.shape[1:]), np.uint64)
    for predictor, shift in enumerate(shifts):
        np.multiply(
            history >> shift, _SPREADS[predictor], out=cell_indices[:, predictor, 0]
        )
        np.add(
            cell_indices[:, predictor, 0],
            high_nibble_hash,
            out=cell_indices[:, predictor, 1],
        )
    cell_indices >>= np.uint64(64 - slot_bits)
    cell_indices <<= np.uint64(4)
    cell_indices += nibbles[:, None]
    return cell_indices.view(np.int64)


def _iter_cell_chunks(
    texts: pa.Array, slot_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`compute_cell_indices` for each chunk of bytes, with the positions of the padding between texts."""
    data, starts = _to_padded_bytes(texts)
    is_padding = np.zeros(starts[-1], bool)
    is_padding[starts[1:, None] - np.arange(1, _HISTORY_BYTES)] = True
    for offset in range(0, len(is_padding), _COUNT_CHUNK_BYTES):
        pad_mask = is_padding[offset : offset + _COUNT_CHUNK_BYTES]
        yield compute_cell_indices(
            data[None, offset : offset + _HISTORY_BYTES + len(pad_mask)], slot_bits
        ), np.flatnonzero(pad_mask)


def _count_cells(slot_bits: int, counts: np.ndarray, texts: pa.Array) -> None:
    """Increment ``counts`` in place for every byte of the texts. Padding is counted in the extra last cell."""
    for cell_indices, pad_positions in _iter_cell_chunks(texts, slot_bits):
        cell_indices[..., pad_positions] = len(counts) - 1
        np.add.at(counts, cell_indices.ravel(), counts.dtype.type(1))


def _encode_shard(shard_offset: int, counts: np.ndarray) -> pa.RecordBatch:
    """Compress the counts starting at cell ``shard_offset`` as a bitmap of nonzero cells followed by their values."""
    is_nonzero = counts != 0
    packed = pa.compress(
        np.packbits(is_nonzero).tobytes() + counts[is_nonzero].astype("<i8").tobytes(),
        "zstd",
        asbytes=True,
    )
    return pa.record_batch(
        {
            "shard": [shard_offset],
            "cells": [len(is_nonzero)],
            "used": [is_nonzero.sum()],
            "packed": [packed],
        }
    )


def _accumulate_shard(total: np.ndarray, row: dict) -> None:
    bitmap_bytes = row["cells"] // 8
    data = np.frombuffer(
        pa.decompress(row["packed"], bitmap_bytes + 8 * row["used"], "zstd"), np.uint8
    )
    total[np.flatnonzero(np.unpackbits(data[:bitmap_bytes]).view(bool))] += data[
        bitmap_bytes:
    ].view("<i8")


def _count_partition(
    tally: Callable, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = iter_text_slices(batches)
    for first_batch in slices:
        counts = np.zeros(length + 1, np.uint32)
        bytes_read = 0
        for batch in chain([first_batch], slices):
            tally(counts, batch.columns[-1])
            if (bytes_read := bytes_read + batch.nbytes) >= _SPILL_BYTES:
                break
        for offset in range(0, len(counts) - 1, _SHARD_CELLS):
            yield _encode_shard(offset, counts[:-1][offset : offset + _SHARD_CELLS])


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SHARD_CELLS, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            _accumulate_shard(total, row)
    yield _encode_shard(row["shard"], total)


def _aggregate_counts(
    docs: DataFrame, tally: Callable[[np.ndarray, pa.Array], None], length: int
) -> np.ndarray:
    """Aggregate ``tally`` over all texts. Each task computes partial counts, which the executors then merge by shard."""
    ship_package(docs.sparkSession)
    schema = "shard long, cells long, used long, packed binary"
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        partial(_count_partition, tally, length), schema
    )
    with small_arrow_batches(docs.sparkSession):
        shards = (
            partial_counts.groupBy("shard").applyInArrow(_merge_shard, schema).toArrow()
        )
    counts = np.zeros(length + 1, np.int64)
    for row in shards.to_pylist():
        _accumulate_shard(counts[row["shard"] :], row)
    return counts


def count_corpus_cells(docs: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """Count the occurrences of each hash table cell across the corpus."""
    return _aggregate_counts(docs, partial(_count_cells, slot_bits), 16 << slot_bits)


def _packed_log_odds(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Return the quantized log odds of the four bits of each cell's nibble, packed as four int8 values in a uint32.

    ``left_out`` is first subtracted from each bit's own count, for leave-one-out estimates.
    """
    slots = counts[:-1].reshape(-1, 16)
    odds = np.zeros((len(slots), 16, 4), np.int8)
    used_slots = np.flatnonzero(slots.any(axis=1))
    for chunk in np.array_split(used_slots, len(used_slots) // _COUNT_CHUNK_BYTES + 1):
        branch_counts = slots[chunk]
        for bit in (3, 2, 1, 0):
            log_counts = np.log(branch_counts + PRIOR_COUNT)
            log_observed = (
                np.log(np.maximum(branch_counts - left_out, 0) + PRIOR_COUNT)
                if left_out
                else log_counts
            )
            quantized_odds = np.rint(
                STEPS_PER_NAT * (log_observed - log_counts[:, np.arange(2 << bit) ^ 1])
            )
            odds[chunk, :, bit] = np.repeat(
                quantized_odds.clip(-127, 127), 8 >> bit, axis=1
            )
            branch_counts = branch_counts[:, ::2] + branch_counts[:, 1::2]
    return odds.view(np.uint32).ravel()


def _select_gate(odds: np.ndarray) -> np.ndarray:
    return (odds[:, -1] != 0).view(np.int8) + (
        np.abs(odds[:, -1]) > np.abs(odds[:, -2])
    ).view(np.int8)


def predict_and_update(
    odds: np.ndarray, weights: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the log loss in bits of each lane's block, and apply a gradient step to ``weights`` and ``gains`` in place.

    ``odds`` has shape (lanes, predictors, bits). A bit with all-zero log odds has a loss of exactly 1 and no gradient.
    """
    gate_mask = (
        _select_gate(odds)[:, None] == np.arange(GATES, dtype=np.int8)[:, None]
    ).astype(np.float32)
    inputs = odds.astype(np.float32)
    mixed = np.einsum("lgb,lgb->lb", (weights / STEPS_PER_NAT) @ inputs, gate_mask)
    mixed.clip(0.5 - LEVELS, LEVELS - 0.5, out=mixed)
    level = (
        np.abs(mixed.astype(np.int16))
        + np.arange(0, gains.size, LEVELS, dtype=np.int16)[:, None]
    )
    level = level.astype(np.intp)
    odds_against = np.exp(mixed * (-gains).take(level, mode="wrap"))
    inverse_prob = odds_against + 1
    error = np.divide(odds_against, inverse_prob, out=odds_against)

    gate_mask *= error[:, None]
    weights += (
        MIXER_RATE / STEPS_PER_NAT * (inputs[:, None] @ gate_mask[..., None])[..., 0]
    )
    gain_gradients = np.zeros(gains.size, np.float32)
    np.add.at(
        gain_gradients, level.ravel(), np.multiply(error, mixed, out=mixed).ravel()
    )
    gains += REFINER_RATE * gain_gradients.reshape(gains.shape)
    # Clip to prevent divergence: a block of one repeated byte adds up hundreds of gradients in the same direction.
    weights.clip(*_WEIGHT_RANGE, out=weights)
    gains.clip(*_GAIN_RANGE, out=gains)
    # Take one logarithm per four bits. Their log odds are at most 21 each, so the product fits in a float32.
    return np.log2(inverse_prob.reshape(len(odds), 4, -1).prod(axis=1)).sum(axis=1)


@dataclass
class ContextMixingModel:
    """The predictors' log odds table, plus the initial mixer ``weights`` and refiner ``gains`` used for every text."""

    slot_bits: int
    odds: np.ndarray
    weights: np.ndarray
    gains: np.ndarray

    def __getstate__(self) -> dict:
        """Compress the table for serialization, since unused slots are zero and cells in a slot share most of their odds."""
        return vars(self) | {"odds": pa.compress(self.odds, "zstd", asbytes=True)}

    def __setstate__(self, state: dict) -> None:
        table = pa.decompress(state["odds"], 64 << state["slot_bits"], "zstd")
        vars(self).update(state, odds=np.frombuffer(table, np.uint32).copy())

    def _read(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score texts sorted by descending size block by block, one per lane. Return their bits and final weights and gains."""
        bits = np.zeros(len(starts))
        weights, gains = (
            np.repeat(initial[None], len(starts), axis=0)
            for initial in (self.weights, self.gains)
        )
        windows = sliding_window_view(data, _HISTORY_BYTES + BLOCK_BYTES)
        offset = 0
        while n_lanes := np.count_nonzero(sizes > offset):
            # Lookups don't depend on the online updates, so batch several full blocks when few lanes are active.
            n_blocks = max(
                1, min(_LANES // n_lanes, (sizes[n_lanes - 1] - offset) // BLOCK_BYTES)
            )
            block_starts = (
                starts[:n_lanes] + offset + BLOCK_BYTES * np.arange(n_blocks)[:, None]
            )
            odds = self.odds.take(
                compute_cell_indices(windows[block_starts.ravel()], self.slot_bits),
                mode="clip",
            )
            for lane in np.flatnonzero(sizes[:n_lanes] < offset + BLOCK_BYTES):
                odds[lane, ..., sizes[lane] - offset :] = 0
                bits[lane] -= 8 * (offset + BLOCK_BYTES - sizes[lane])
            for block in odds.view(np.int8).reshape(n_blocks, n_lanes, PREDICTORS, -1):
                bits[:n_lanes] += predict_and_update(
                    block, weights[:n_lanes], gains[:n_lanes]
                )
            offset += n_blocks * BLOCK_BYTES
        return bits, weights, gains

    def _readings(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices and :meth:`_read` results for each batch of similarly sized texts, shortest first."""
        data, starts = _to_padded_bytes(texts)
        sizes = np.diff(starts) - _HISTORY_BYTES + 1
        order = np.argsort(sizes, kind="stable")
        for offset in range(0, len(order), _LANES):
            rows = order[offset : offset + _LANES][::-1]
            yield rows, *self._read(data, starts[rows], sizes[rows])

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the negative log2 probability of each text, including its end byte."""
        total = np.zeros(len(texts))
        for rows, bits, _, _ in self._readings(texts):
            total[rows] = bits
        return total

    def tally_patterns(self, counts: np.ndarray, texts: pa.Array) -> None:
        """Increment ``counts`` in place for the pattern of every bit. Padding is counted in the extra last element."""
        for cell_indices, pad_positions in _iter_cell_chunks(texts, self.slot_bits):
            odds = (
                self.odds.take(cell_indices, mode="clip")
                .view(np.int8)
                .reshape(1, PREDICTORS, -1)
            )
            pattern = _select_gate(odds)[0].astype(np.int32)
            for predictor_odds in odds[0]:
                pattern *= _BANDS
                pattern += (
                    predictor_odds.astype(np.int16) + _BAND_STEPS * (_BANDS + 1) // 2
                ) // _BAND_STEPS
            pattern.reshape(2, -1, 4)[:, pad_positions] = len(counts) - 1
            np.add.at(counts, pattern.astype(np.intp), counts.dtype.type(1))

    def fit_start(self, pattern_counts: np.ndarray) -> None:
        """Fit the initial weights, and then the gains, to minimize log loss on the output of :func:`count_patterns`."""
        observed = np.flatnonzero(pattern_counts)
        gate, *bands = np.unravel_index(observed, _PATTERN_SHAPE)
        inputs = (np.stack(bands, axis=1) - _BANDS // 2) * (_BAND_STEPS / STEPS_PER_NAT)
        counts = pattern_counts[observed]
        for i, initial in enumerate(self.weights):
            self.weights[i] = _fit_logistic_regression(
                inputs[gate == i], counts[gate == i], initial, MIXER_RATE
            ).clip(*_WEIGHT_RANGE)
        mixed = (
            (inputs * self.weights[gate]).sum(axis=1).clip(0.5 - LEVELS, LEVELS - 0.5)
        )
        level = np.abs(mixed).astype(int)
        for i, initial in enumerate(self.gains[:, None]):
            fitted = _fit_logistic_regression(
                mixed[level == i, None], counts[level == i], initial, REFINER_RATE
            )
            self.gains[i] = fitted[0].clip(*_GAIN_RANGE)


def _fit_logistic_regression(
    inputs: np.ndarray, counts: np.ndarray, initial: np.ndarray, rate: float
) -> np.ndarray:
    """Fit a logistic regression by Newton's method on rows of log odds, with ``counts`` as sample weights.

    An L2 penalty of ``1 / rate`` around ``initial`` keeps a small sample from moving the coefficients further
    than online learning would.
    """

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, -(inputs @ coefs)) + np.square(
            coefs - initial
        ).sum() / (2 * rate)

    coefs = initial.astype(float)
    while True:
        error = np.exp(-np.logaddexp(0, inputs @ coefs))
        hessian = (inputs.T * (counts * error * (1 - error))) @ inputs + np.eye(
            len(initial)
        ) / rate
        step = np.linalg.solve(
            hessian, (counts * error) @ inputs - (coefs - initial) / rate
        )
        current_loss = loss(coefs)
        while loss(coefs + step) > current_loss:
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-4:
            return coefs


def count_patterns(docs: DataFrame, model: ContextMixingModel) -> np.ndarray:
    """Count the bits in the corpus by pattern, using the model's log odds table."""
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    try:
        return _aggregate_counts(
            docs,
            lambda counts, texts: bc_model.value.tally_patterns(counts, texts),
            math.prod(_PATTERN_SHAPE),
        )
    finally:
        bc_model.destroy()


def train(docs: DataFrame, slot_bits: int = SLOT_BITS) -> ContextMixingModel:
    """Train a model by counting the contexts of every byte in the corpus and fitting the initial weights and gains.

    The predictors share ``2 ** slot_bits`` slots of 64 bytes, which bounds the size of the broadcast model.
    A second pass counts the pattern of every bit, and the initial values are fitted to those counts. That pass uses
    leave-one-out predictions; otherwise the mixer would overfit to memorized contexts. Both passes sum
    integers, so the model doesn't depend on partitioning. Duplicate rows are counted each time. With an empty
    corpus, every bit has probability 0.5.
    """
    require_positive(slot_bits=slot_bits)
    counts = count_corpus_cells(docs, slot_bits)
    uniform_weights = np.full((GATES, PREDICTORS), 1 / PREDICTORS, np.float32)
    model = ContextMixingModel(
        slot_bits,
        _packed_log_odds(counts, left_out=1),
        uniform_weights,
        np.ones(LEVELS, np.float32),
    )
    model.fit_start(count_patterns(docs, model))
    del model.odds
    model.odds = _packed_log_odds(counts)
    del counts
    release_memory()
    return model


def build_scorer(spark: SparkSession, model: ContextMixingModel) -> TextMapper:
    """Broadcast the model and return a mapper that computes each text's ``score`` (log10 probability) and ``bits_per_byte``."""
    bc_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[np.ndarray]:
        bits = bc_model.value.bits(texts)
        return [-math.log10(2) * bits, bits / (pc.binary_length(texts).to_numpy() + 1)]

    return TextMapper(score, "score double, bits_per_byte double")


def with_scores(
    docs: DataFrame, model: ContextMixingModel, keep_text: bool = True
) -> DataFrame:
    """Add the output columns of :func:`build_scorer` to every row, without a shuffle.

    The end byte is counted, so null and empty texts also get a score. Identical texts get identical scores.
    """
    return map_texts(docs, *build_scorer(docs.sparkSession, model), keep_text=keep_text)

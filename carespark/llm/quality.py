"""Text quality classifier based on averaged word and subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.arrays import (
    TokenizedTexts,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    sigmoid,
    hash_strings,
    slice_by_weight,
)
from carespark.llm.corpus import map_texts, unique_column_name
from carespark.llm.training import MAX_EXAMPLES, MAX_SAMPLE_BYTES, sample_labelled_texts

NUM_BUCKETS = 1 << 18
NGRAM_SIZES = (2, 3, 4)
QUALITY_THRESHOLD = 0.3
# All bigrams that repeat a word share one embedding, so repetition is also detected for unseen words.
_REPEAT_BUCKET = NUM_BUCKETS
# Every example updates the output layer, so it uses a lower learning rate than the embeddings.
_OUTPUT_LR_SCALE = 0.01
# Each character expands to over 100 bytes of n-gram hashes, so hash in small chunks, even within one long word.
_SPELLING_BYTES = 32 << 10
_BAGGING_BYTES = 256 << 10


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(NUM_BUCKETS)).astype(np.int32)


def _iter_subword_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ascending word indices and their hash buckets.

    Each word has one bucket for the whole word and one per character n-gram of ``<word>``.
    """
    for word_slice in slice_by_weight(
        pc.binary_length(vocabulary).to_numpy(), _SPELLING_BYTES
    ):
        yield np.arange(word_slice.start, word_slice.stop), _hashes_to_buckets(
            hash_strings(vocabulary[word_slice])
        )
        delimited_words = "".join(
            f"<{word}>"
            for word in vocabulary[word_slice].to_numpy(zero_copy_only=False)
        )
        word_offsets = lengths_to_offsets(
            pc.utf8_length(vocabulary[word_slice]).to_numpy() + 2
        )
        for start in range(0, len(delimited_words), _SPELLING_BYTES):
            # Each chunk overlaps the next, but only yields the n-grams that start before the overlap.
            chunk = delimited_words[
                start : start + _SPELLING_BYTES + max(NGRAM_SIZES) - 1
            ]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            word_indices = np.repeat(
                np.arange(word_slice.start, word_slice.stop),
                np.diff(word_offsets.clip(start, start + len(chunk))),
            )
            ngram_hashes = splitmix64(code_points)
            for size in range(2, max(NGRAM_SIZES) + 1):
                ngram_hashes = splitmix64(ngram_hashes[:-1] + code_points[size - 1 :])
                valid_starts = np.flatnonzero(
                    (word_indices[: len(ngram_hashes)] == word_indices[size - 1 :])[
                        :_SPELLING_BYTES
                    ]
                )
                if size in NGRAM_SIZES and len(valid_starts):
                    yield word_indices[valid_starts], _hashes_to_buckets(
                        ngram_hashes[valid_starts]
                    )


def _count_repeats(words: TokenizedTexts) -> np.ndarray:
    rows = words.rows
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    return np.bincount(rows[1:][is_repeat], minlength=len(words.counts))


def _iter_short_text_bags(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    empty = np.zeros(0, np.int32)
    word_indices, buckets = map(
        np.concatenate, zip((empty, empty), *_iter_subword_buckets(words.vocabulary))
    )
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    sizes = np.bincount(word_indices)
    offsets = lengths_to_offsets(sizes)
    for codes, num_repeats in zip(
        np.split(words.codes, words.offsets[1:-1]), _count_repeats(words)
    ):
        features = np.append(
            buckets[concat_ranges(offsets[codes], sizes[codes])],
            np.full(num_repeats, _REPEAT_BUCKET, np.int32),
        )
        yield np.unique(features, return_counts=True)


def _build_long_text_bag(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Build the feature bag for a single text that is too long to materialize all of its features."""
    word_counts = np.bincount(words.codes)
    bucket_counts = np.zeros(NUM_BUCKETS + 1, np.int64)
    bucket_counts[_REPEAT_BUCKET] = _count_repeats(words)[0]
    for word_indices, buckets in _iter_subword_buckets(words.vocabulary):
        np.add.at(bucket_counts, buckets, word_counts[word_indices])
    return np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and the feature count for each bucket."""
    lengths = pc.binary_length(texts).to_numpy()
    for row_slice in slice_by_weight(lengths, _BAGGING_BYTES):
        words = TokenizedTexts.of(texts[row_slice])
        for buckets, counts in (
            [_build_long_text_bag(words)]
            if lengths[row_slice.start] > _BAGGING_BYTES
            else _iter_short_text_bags(words)
        ):
            yield buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))
    release_memory()


@dataclass
class QualityModel:
    """One embedding per hash bucket, with a softmax output layer over the low- and high-quality classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        # Averaging is linear, so the output layer can be applied to each embedding in advance.
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def _word_sums(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of feature margins and the feature count for each word."""
        margins, feature_counts = np.zeros((2, len(vocabulary)))
        for word_indices, buckets in _iter_subword_buckets(vocabulary):
            margins[word_indices[0] : word_indices[-1] + 1] += np.bincount(
                word_indices - word_indices[0], self._bucket_margins[buckets]
            )
            feature_counts[word_indices[0] : word_indices[-1] + 1] += np.bincount(
                word_indices - word_indices[0]
            )
        return margins, feature_counts

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of the high-quality class. Texts with no words are scored by the bias alone."""
        words = TokenizedTexts.of(texts)
        rows = words.rows
        repeat_counts = _count_repeats(words)
        word_sums = self._word_sums(words.vocabulary)
        total_margins, feature_counts = (
            np.bincount(rows, sums[words.codes], len(texts)) for sums in word_sums
        )
        mean_margins = (
            total_margins + repeat_counts * self._bucket_margins[_REPEAT_BUCKET]
        ) / np.maximum(feature_counts + repeat_counts, 1)
        return sigmoid(mean_margins + self.bias[1] - self.bias[0])


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
    embedding_dim: int = 8,
    epochs: int = 5,
    learning_rate: float = 1.0,
) -> QualityModel:
    """Train with stochastic gradient descent on up to ``max_examples`` labelled texts, at most ``max_bytes`` in total.

    Training is deterministic and independent of partitioning. If there are no labels, every score is 0.5.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label_col, max_examples, max_bytes
    )
    bags = list(_iter_feature_bags(texts))
    rng = np.random.default_rng(0)
    embeddings = np.zeros((NUM_BUCKETS + 1, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(example_order):
        current_lr = learning_rate * (1 - step / len(example_order))
        buckets, counts = bags[example_idx]
        weights = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        exp_logits = np.exp(logits - logits.max())
        scaled_grad = current_lr * (
            exp_logits / exp_logits.sum()
            - np.float32([1 - targets[example_idx], targets[example_idx]])
        )
        # Divide by the squared norm so the mean embedding gets the same step size for short and long texts.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights or 1), output @ scaled_grad
        )
        output -= (
            _OUTPUT_LR_SCALE * np.outer(hidden, scaled_grad) / (1 + hidden @ hidden)
        )
        # Renormalize, or noisy updates would shrink the output layer to zero and stall training.
        output *= 2**0.5 / np.linalg.norm(output[:, 1] - output[:, 0])
        bias -= _OUTPUT_LR_SCALE * scaled_grad
    del bags
    release_memory()
    return QualityModel(embeddings, output, bias)


def with_scores(
    docs: DataFrame, model: QualityModel, name: str = "score", keep_text: bool = True
) -> DataFrame:
    """Add each row's probability of being high quality. Null texts are scored as empty, and duplicate rows are kept."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.predict(texts)],
        f"{name} double",
        keep_text=keep_text,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input columns."""
    score_col = unique_column_name(docs, "score")
    return (
        with_scores(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )

"""A toxicity classifier: a factorization machine (Rendle, 2010) over the hashed terms of a text.

The margin is the sum of a bias, a weight per term, and the dot product of the factor vectors of each pair of
terms. Pairwise interactions capture what no single term does, such as an insult combined with a group's name.
Interactions are not normalized by text length. That is safe because the factors are sparse: a text has
hundreds of thousands of pairs, and nearly all of them involve a term whose vector is zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carespark.llm.arrays import (
    TokenizedTexts,
    fold_ascii,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sigmoid,
    hash_strings,
    slice_by_weight,
)
from carespark.llm.corpus import SLICE_BYTES, map_texts
from carespark.llm.training import MAX_EXAMPLES, MAX_SAMPLE_BYTES, sample_labelled_texts

NUM_BUCKETS = 1 << 22
MAX_FACTOR_TERMS = 512
STEM_LENGTHS = (4, 5, 6, 7)
THRESHOLD = 0.3
_MIN_TERMS_PER_PASS = 16
_RIDGE_PENALTY = 0.02
_FACTOR_PENALTY = 0.05
_POWER_STEPS, _FIRST_FACTOR_SIZE = 40, 0.03
_FACTOR_STEPS_PER_PASS, _FORGETTING = 10, 0.1
# The L1 penalty on weights decays by a factor of _EASING in each of the first _EASING_PASSES passes.
_EASING = 1.2
_EASING_PASSES = 15
_LEAST_PASSES = 20


def _hash_terms(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct hash buckets for its lower-cased words and their stems, which inflections share."""
    terms = []
    for rows in slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        tokenized = TokenizedTexts.of(fold_ascii(texts[rows]))
        lowered = pc.utf8_lower(tokenized.vocabulary)
        forms = [
            lowered,
            *(pc.utf8_slice_codeunits(lowered, 0, length) for length in STEM_LENGTHS),
        ]
        buckets = (
            np.stack([hash_strings(form) for form in forms], axis=1)
            % np.uint64(NUM_BUCKETS)
        ).astype(np.int32)
        for codes in np.split(tokenized.codes, tokenized.offsets[1:-1]):
            sorted_buckets = np.sort(buckets.take(codes, axis=0), axis=None)
            terms.append(sorted_buckets[run_start_mask(sorted_buckets)])
    return terms


def _pairwise_interactions(features: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum the dot products of all factor pairs for each row, weighted by both feature values, in linear time."""
    return (
        ((features @ factors) ** 2).sum(axis=-1)
        - features**2 @ (factors**2).sum(axis=1)
    ) / 2


@dataclass
class ToxicityModel:
    """Model parameters: ``weights`` has one value per hash bucket, ``factors`` one vector per ``factor_terms`` entry."""

    bias: float
    weights: np.ndarray
    factor_terms: np.ndarray
    factors: np.ndarray

    def margin(self, terms: np.ndarray) -> float:
        """Return the log odds of a text, given its sorted terms."""
        features = np.searchsorted(terms, self.factor_terms, "right") - np.searchsorted(
            terms, self.factor_terms
        )
        return float(
            self.bias
            + self.weights[terms].sum()
            + _pairwise_interactions(features.astype(np.float32), self.factors)
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(np.array([self.margin(terms) for terms in _hash_terms(texts)]))


class _InvertedIndex:
    """Maps each distinct term, by its index in ``terms``, to the examples that contain it."""

    def __init__(self, examples: list[np.ndarray]):
        terms = np.concatenate(examples)
        order = np.argsort(terms, kind="stable")
        self.terms, self._starts, self.sizes = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self._rows = np.repeat(
            np.arange(len(examples), dtype=np.int32), list(map(len, examples))
        )[order]
        self._examples = len(examples)

    def holders(self, place: int) -> np.ndarray:
        return self._rows[self._starts[place] :][: self.sizes[place]]

    def all_holders(self, term_indices: np.ndarray) -> np.ndarray:
        return self._rows[
            concat_ranges(self._starts[term_indices], self.sizes[term_indices])
        ]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum ``values`` over the examples that contain it."""
        return np.add.reduceat(values[self._rows], self._starts)

    def matrix(self, term_indices: np.ndarray) -> np.ndarray:
        """Build a binary feature matrix with one row per example and one column per given term."""
        features = np.zeros((self._examples, len(term_indices)), np.float32)
        features[
            self.all_holders(term_indices),
            np.repeat(np.arange(len(term_indices)), self.sizes[term_indices]),
        ] = 1
        return features


def _init_factors(
    postings: _InvertedIndex, errors: np.ndarray, rank: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select at most ``max_terms`` terms and return their indices and initial factor vectors.

    Half are the most predictive individual terms, with small random vectors. The rest dominate the sparse
    eigenvectors of the error-weighted term co-occurrence matrix, along which factors reduce the loss fastest.
    Truncated power iteration (Yuan and Zhang, 2013) finds those in linear time, without enumerating pairs.
    """
    rng = np.random.default_rng(0)
    scales = np.sqrt(postings.sums(errors**2) + 1)
    candidates = np.flatnonzero(postings.sizes > 1)
    vectors = rng.normal(size=(rank, len(candidates)))
    for _ in range(_POWER_STEPS if len(candidates) else 0):
        rows = postings.all_holders(candidates)
        sizes = postings.sizes[candidates]
        starts = lengths_to_offsets(sizes)[:-1]
        diagonal = np.add.reduceat(errors[rows], starts)
        for vector in vectors:
            vector /= scales[candidates]
            totals = np.bincount(rows, np.repeat(vector, sizes), len(errors))
            product = (
                np.add.reduceat((errors * (totals - totals.mean()))[rows], starts)
                - diagonal * vector
            )
            vector[:] = (
                product
                / scales[candidates]
                / (np.linalg.norm(product / scales[candidates]) or 1)
            )
        norms = np.linalg.norm(vectors, axis=0)
        top_indices = np.argsort(-norms, kind="stable")[
            : max(len(candidates) * 4 // 5, max_terms // 2)
        ]
        candidates = candidates[top_indices]
        vectors = vectors[:, top_indices]

    top_candidates = candidates[: max_terms // 2]
    selected = np.union1d(
        top_candidates,
        np.argsort(-np.abs(postings.sums(errors)) / scales, kind="stable")[
            : max_terms // 2
        ],
    )
    factors = rng.normal(0, _FIRST_FACTOR_SIZE, (len(selected), rank))
    factors[np.searchsorted(selected, top_candidates)] += (
        vectors.T[: len(top_candidates)] / 4
    )
    return selected, factors.astype(np.float32)


class _Trainer:
    """Minimises the logistic loss over all parameters, regularizing each weight and factor vector."""

    def __init__(
        self,
        examples: list[np.ndarray],
        targets: np.ndarray,
        rank: int,
        factor_terms: int,
    ):
        self._postings = _InvertedIndex(examples)
        self._targets = targets
        term_indices, factors = _init_factors(
            self._postings, targets - targets.mean(), rank, factor_terms
        )
        self.model = ToxicityModel(
            0.0,
            np.zeros(NUM_BUCKETS, np.float32),
            self._postings.terms[term_indices],
            factors,
        )
        # Mean-centre the features so that the gradients of the many frequent terms don't all align with the bias.
        self._means = (self._postings.sizes[term_indices] / len(examples)).astype(
            np.float32
        )
        self._held = self._postings.matrix(term_indices) - self._means
        self._margins = _pairwise_interactions(self._held, self.model.factors).astype(
            float
        )
        self._admitted: list[int] = []
        self._squared_slopes = np.ones((len(term_indices), 1), np.float32)
        # A frequent term appears in many pairs, so its vector gets a larger penalty.
        self._costs = _FACTOR_PENALTY * np.sqrt(
            self._postings.sizes[term_indices, None], dtype=np.float32
        )

    def step_factors(self, learning_rate: float) -> None:
        """Take one RMSProp step on all factors, then soft-threshold each vector's norm by its penalty."""
        factors, features = self.model.factors, self._held
        errors = (self._targets - sigmoid(self._margins)).astype(np.float32)
        gradients = (
            features.T @ (errors[:, None] * (features @ factors))
            - (errors @ features**2)[:, None] * factors
        )
        self._squared_slopes += _FORGETTING * (
            (gradients**2).sum(axis=1, keepdims=True) - self._squared_slopes
        )
        step_sizes = learning_rate / np.sqrt(self._squared_slopes + self._costs**2)
        updated = factors + step_sizes * gradients
        norms = np.linalg.norm(updated, axis=1, keepdims=True)
        self.model.factors = updated * (
            1 - step_sizes * self._costs / np.maximum(norms, step_sizes * self._costs)
        )
        self._margins += _pairwise_interactions(
            features, self.model.factors
        ) - _pairwise_interactions(features, factors)

    def step_weights(self, l1_penalty: float) -> None:
        """Run one sweep of coordinate descent over the bias and the weights in the active set."""
        model = self.model
        margins = self._margins
        targets = self._targets
        probs = sigmoid(margins)
        step = np.clip(
            (targets - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1
        )
        model.bias += step
        margins += step
        for term_index in self._admitted:
            term = self._postings.terms[term_index]
            rows = self._postings.holders(term_index)
            probs = sigmoid(margins[rows])
            old_weight = model.weights[term]
            curvature = (probs * (1 - probs)).sum()
            rho = curvature * old_weight + (targets[rows] - probs).sum()
            step = np.clip(
                np.sign(rho)
                * max(abs(rho) - l1_penalty, 0)
                / (curvature + _RIDGE_PENALTY)
                - old_weight,
                -2,
                2,
            )
            model.weights[term] += step
            margins[rows] += step

    def admit_terms(self, l1_penalty: float) -> bool:
        """Add the highest-gain terms whose gradient exceeds the penalty to the active set. Return whether any were added."""
        probs = sigmoid(self._margins)
        sum_by_term = self._postings.sums
        gradients = sum_by_term(self._targets - probs)
        curvatures = sum_by_term(probs * (1 - probs)) + 1
        gradients[self._admitted] = 0
        candidates = np.flatnonzero(np.abs(gradients) > l1_penalty)
        gains = (np.abs(gradients[candidates]) - l1_penalty) ** 2 / curvatures[
            candidates
        ]
        max_new_terms = max(_MIN_TERMS_PER_PASS, len(self._admitted) // 8)
        self._admitted += candidates[
            np.argsort(-gains, kind="stable")[:max_new_terms]
        ].tolist()
        return len(candidates) > 0

    def finish(self) -> ToxicityModel:
        """Fold the feature means into the weights and bias, and return the equivalent model for uncentred features."""
        model, means = self.model, self._means
        other_factor_sums = means @ model.factors - means[:, None] * model.factors
        model.weights[model.factor_terms] -= (model.factors * other_factor_sums).sum(
            axis=1
        )
        model.bias += float(_pairwise_interactions(means, model.factors))
        return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
    rank: int = 8,
    factor_terms: int = MAX_FACTOR_TERMS,
    learning_rate: float = 0.05,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Jointly fit weights and factors on at most ``max_examples`` labelled texts totalling at most ``max_bytes``.

    Any number of terms can get a weight, and up to ``factor_terms`` get a vector of length ``rank``. Training
    is deterministic regardless of partitioning. Without labels, every score is 0.5.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label_col, max_examples, max_bytes
    )
    if not len(texts):
        return ToxicityModel(
            0.0,
            np.zeros(NUM_BUCKETS, np.float32),
            np.zeros(0, np.int32),
            np.zeros((0, rank), np.float32),
        )
    trainer = _Trainer(_hash_terms(texts), targets, rank, factor_terms)
    for num_passes in count(1):
        # Start with a high penalty, or weights on spurious words would overfit examples that an interaction explains.
        penalty = l1_penalty * _EASING ** max(_EASING_PASSES - num_passes, 0)
        for _ in range(3):
            trainer.step_weights(penalty)
        for _ in range(_FACTOR_STEPS_PER_PASS):
            trainer.step_factors(learning_rate)
        if not trainer.admit_terms(penalty) and num_passes >= _LEAST_PASSES:
            return trainer.finish()


def with_scores(
    docs: DataFrame, model: ToxicityModel, name: str = "score", keep_text: bool = True
) -> DataFrame:
    """Add each row's toxicity probability. Null and empty texts are scored by the bias alone; duplicate rows are kept."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.predict(texts)],
        f"{name} double",
        keep_text=keep_text,
    )

"""Resample a corpus to target domain weights under uncertain domain membership, using native Spark expressions.

A naive Bayes classifier gives each document a posterior over the domains. Projected gradient descent
then fits a non-negative sampling rate per document, minimizing the squared error between each domain's
expected and target token counts. Tokens are whitespace-delimited.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.once import evaluate_once
from carespark.llm.corpus import (
    select_keyed_texts,
    unique_column_name,
    text_or_empty,
    join_decisions,
)
from carespark.session import write_through

NUM_BUCKETS = 1 << 15
# Number of domains scored per scan of the texts. Limits each broadcast weight table to 8 MiB.
DOMAINS_PER_PASS = 32
MAX_EXAMPLES = 8000
_SMOOTHING = 0.5
# Stop fitting when a full cycle of increasing step sizes reduces the loss by less than this fraction.
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes domain classifier.

    Each table in ``weights`` has at most ``NUM_BUCKETS`` rows: a ``bucket`` and its log likelihoods for a
    subset of the domains.
    """

    domains: list[str]
    log_priors: list[float]
    weights: list[DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, one row per distinct id and text, with target and expected tokens per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def warn_of_misses(self) -> None:
        """Warn with each domain's expected and target token counts if the fit did not converge."""
        if not self.converged:
            details = [
                f"{name} {self.expected[name]:.0f} for {target:.0f}"
                for name, target in self.targets.items()
            ]
            warnings.warn(
                f"The mix misses its token targets: {', '.join(details)}",
                RuntimeWarning,
                stacklevel=2,
            )


def _tokenize() -> Column:
    return F.regexp_extract_all("text", F.lit(r"\S+"), 0)


def _token_bucket() -> Column:
    return F.when(
        F.col("token").isNotNull(), F.pmod(F.xxhash64("token"), F.lit(NUM_BUCKETS))
    ).alias("bucket")


def train(
    labelled_docs: DataFrame, domain_col: str, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train a naive Bayes model on hashed token counts from a table of ``doc_id``, ``text`` and a domain column.

    The counts come from a hash-based sample of about ``max_examples`` rows, stratified equally across domains.
    Rows with a null domain are ignored; if no labelled rows remain, the only domain is ``unknown``.
    """
    examples = labelled_docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.col(domain_col).cast("string").alias("domain"),
    )
    domain_sizes = dict(
        sorted(examples.dropna(subset="domain").groupBy("domain").count().collect())
    ) or {"unknown": 1}
    sample_fractions = F.lit(
        [max_examples / len(domain_sizes) / size for size in domain_sizes.values()]
    )
    indexed = examples.withColumn(
        "number",
        F.array_position(F.lit(list(domain_sizes)), F.col("domain")).cast("int") - 1,
    )
    sample = indexed.filter(
        _deterministic_uniform("train") < F.get(sample_fractions, "number")
    )
    tokens = sample.select("number", F.explode(_tokenize()).alias("token"))
    domain_batches = [
        range(len(domain_sizes))[i : i + DOMAINS_PER_PASS]
        for i in range(0, len(domain_sizes), DOMAINS_PER_PASS)
    ]
    log_priors = [
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    ]
    return DomainModel(
        list(domain_sizes),
        log_priors,
        [_log_likelihoods(tokens, indices) for indices in domain_batches],
    )


def _log_likelihoods(tokens: DataFrame, domain_indices: range) -> DataFrame:
    count_exprs = [
        F.expr(f"count_if(number = {k}) + {_SMOOTHING}D AS w{k}")
        for k in domain_indices
    ]
    counts = write_through(tokens.groupBy(_token_bucket()).agg(*count_exprs))
    totals = counts.selectExpr(*[f"sum(w{k})" for k in domain_indices]).first()
    return counts.selectExpr(
        "bucket",
        *[
            f"ln(w{k} / {total or 1}D) AS w{k}"
            for k, total in zip(domain_indices, totals)
        ],
    )


def _deterministic_uniform(salt: str) -> Column:
    """Return a uniform value in [0, 1) hashed from ``salt`` and ``doc_id``, so task retries draw the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) / float(1 << 53)


def _sum_log_likelihoods(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate the row count (``repeats``), total ``tokens`` and log likelihood ``sums`` per distinct id and text."""
    return (
        select_keyed_texts(docs)
        .select(
            "doc_id",
            "text_key",
            F.posexplode_outer(_tokenize()).alias("position", "token"),
        )
        .select("doc_id", "text_key", "position", _token_bucket())
        .join(F.broadcast(weights), "bucket", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS repeats"),
            F.count("position").alias("tokens"),
            F.array(
                *[F.expr(f"sum(coalesce({name}, 0D))") for name in weights.columns[1:]]
            ).alias("sums"),
        )
    )


def most_likely_domain() -> Column:
    """Return the index of the domain with the highest ``posterior``; ties go to the first in sorted order."""
    return F.expr("int(array_position(posterior, array_max(posterior))) - 1")


def compute_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``repeats``, ``n_tokens`` and ``posterior`` (in ``model.domains`` order) per distinct id and text.

    Tokens aren't independent, so the log likelihood is divided by the square root of the token count. A text
    without tokens gets the priors.
    """
    partial_sums = [
        _sum_log_likelihoods(docs, weights).withColumn("pass", F.lit(n))
        for n, weights in enumerate(model.weights)
    ]
    damping = F.expr("repeats * sqrt(greatest(n_tokens, 1))")
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy(
            "doc_id", "text_key", "repeats", F.expr("tokens div repeats AS n_tokens")
        )
        .agg(
            F.expr("flatten(sort_array(collect_list(struct(pass, sums))).sums) AS sums")
        )
        .select(
            "*",
            evaluate_once(
                F.zip_with(
                    "sums",
                    F.lit(model.log_priors),
                    lambda s, prior: s / damping + prior,
                ),
                "logits",
            ),
        )
        .select("*", evaluate_once("array_max(logits)", "greatest"))
        .select("*", evaluate_once("transform(logits, x -> exp(x - greatest))", "odds"))
        .select(
            "*", evaluate_once("aggregate(odds, 0D, (total, x) -> total + x)", "total")
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "repeats",
            "n_tokens",
            "transform(odds, x -> x / total) AS posterior",
        )
    )


def _allocate_token_budget(
    budget: float, shares: list[float], limits: list[float], share_shortfall: bool
) -> tuple[list[float], list[int]]:
    """Return each domain's token target and the indices of the saturated domains, which are capped at their limit."""
    targets, saturated = [0.0] * len(shares), []
    allocation_order = sorted(
        (k for k, share in enumerate(shares) if share),
        key=lambda k: limits[k] / shares[k],
    )
    for position, k in enumerate(allocation_order):
        quota = (
            budget
            * shares[k]
            / sum(shares[other] for other in allocation_order[position:])
        )
        if limits[k] <= quota or math.isclose(limits[k], quota):
            saturated.append(k)
        targets[k] = min(quota, limits[k])
        budget -= targets[k] if share_shortfall else quota
    return targets, saturated


def _sampling_rate(
    initial_rate: float,
    gradients: list[list[float]],
    max_rate: float,
    saturated: list[int],
) -> Column:
    """Return a document's rate after the given gradient steps. Replaying them avoids rewriting a table per step.

    A document whose most likely domain is ``saturated`` is fixed at ``max_rate``.
    """

    def apply_step(rate: Column, gradient: Column) -> Column:
        delta = F.aggregate(
            F.zip_with("posterior", gradient, lambda p, g: p * g),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.least(F.greatest(rate - delta, F.lit(0.0)), F.lit(max_rate))

    fitted = (
        F.aggregate(F.array(*map(F.lit, gradients)), F.lit(initial_rate), apply_step)
        if gradients
        else F.lit(initial_rate)
    )
    return (
        F.when(most_likely_domain().isin(saturated), float(max_rate)).otherwise(fitted)
        if saturated
        else fitted
    )


def _expected_tokens(
    posteriors: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    weighted = posteriors.select(
        "posterior", (rate * F.col("n_tokens") * F.col("repeats")).alias("tokens")
    )
    sums = weighted.agg(
        *[F.sum(F.col("tokens") * F.col("posterior")[k]) for k in range(num_domains)]
    ).first()
    return [total or 0.0 for total in sums]


def fit_sampling_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    token_share: float | None = None,
    share_shortfall: bool = True,
) -> Mixture:
    """Fit each document's sampling ``rate`` and stochastically round it to an integer number of ``copies``.

    ``weights`` are relative, and omitted domains get zero weight. By default each domain is weighted by the
    square root of its token count, which upsamples small domains. The budget is ``total_tokens``, or
    ``token_share`` times the corpus token count. A domain that can't meet its quota is sampled entirely at
    ``max_rate``, and with ``share_shortfall`` its shortfall is redistributed to the others. The default budget
    is the corpus size; only explicit ``weights`` lower it, to the largest budget that satisfies them within
    ``max_rate``.

    Fitting stops when every domain is within ``tolerance`` times the budget of its target, or when the loss
    plateaus; the result's ``converged`` flag indicates which.
    """
    if weights is not None and (
        set(weights) - set(model.domains) or min(weights.values(), default=-1) < 0
    ):
        raise ValueError(
            f"weights must give non-negative numbers for some of {model.domains}"
        )
    if token_share is not None and (total_tokens is not None or token_share <= 0):
        raise ValueError(
            "token_share must be positive, and can't be given together with total_tokens"
        )
    posteriors = write_through(compute_posteriors(docs, model))
    domain_tokens = _expected_tokens(posteriors, F.lit(1.0), len(model.domains))
    raw_weights = (
        [weights.get(name, 0) for name in model.domains]
        if weights
        else [math.sqrt(tokens) for tokens in domain_tokens]
    )
    shares = [weight / (sum(raw_weights) or 1) for weight in raw_weights]
    limits = [max_rate * tokens if tokens else 0.0 for tokens in domain_tokens]
    if token_share is not None:
        total_tokens = token_share * sum(domain_tokens)
    elif total_tokens is None:
        budget_caps = [
            limit / share for limit, share in zip(limits, shares) if limit and share
        ]
        total_tokens = (
            min([sum(domain_tokens), *budget_caps]) if weights else sum(domain_tokens)
        )
    targets, saturated = _allocate_token_budget(
        total_tokens, shares, limits, share_shortfall
    )
    saturated = [k for k in saturated if domain_tokens[k]]

    def loss(estimates: list[float]) -> float:
        return sum(
            (estimate - target) ** 2 / (tokens or 1)
            for estimate, target, tokens in zip(estimates, targets, domain_tokens)
        )

    initial_rate = float(min(total_tokens / (sum(domain_tokens) or 1), max_rate))
    gradients = []
    expected = _expected_tokens(
        posteriors,
        _sampling_rate(initial_rate, gradients, max_rate, saturated),
        len(domain_tokens),
    )
    step_size, cycle_start_loss = 1.0, loss(expected)
    while True:
        residuals = [estimate - target for estimate, target in zip(expected, targets)]
        converged = max(map(abs, residuals)) <= tolerance * total_tokens
        if converged:
            break
        # A step size of 1 never overshoots but converges slowly where domains overlap, so double it while the loss improves.
        trial_gradients = [
            *gradients,
            [
                step_size * residual / (tokens or 1)
                for residual, tokens in zip(residuals, domain_tokens)
            ],
        ]
        trial_expected = _expected_tokens(
            posteriors,
            _sampling_rate(initial_rate, trial_gradients, max_rate, saturated),
            len(domain_tokens),
        )
        if loss(trial_expected) < loss(expected):
            gradients, expected, step_size = (
                trial_gradients,
                trial_expected,
                2 * step_size,
            )
        elif loss(expected) < (1 - _MIN_IMPROVEMENT) * cycle_start_loss:
            step_size, cycle_start_loss = 1.0, loss(expected)
        else:
            break

    rates = posteriors.withColumn(
        "rate", _sampling_rate(initial_rate, gradients, max_rate, saturated)
    )
    rates = rates.withColumn(
        "copies", F.floor(F.col("rate") + _deterministic_uniform("copies"))
    )
    return Mixture(
        rates,
        dict(zip(model.domains, targets)),
        dict(zip(model.domains, expected)),
        converged,
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row, unchanged, ``copies`` times. Duplicate rows share the same sampling decision."""
    decision_col = unique_column_name(docs, "drawn")
    sampled = join_decisions(
        docs,
        mixture.rates.filter("copies > 0").select("doc_id", "text_key", "copies"),
        decision_col,
    )
    return sampled.withColumn(
        decision_col, F.explode(F.sequence(F.lit(1), F.col(decision_col)["copies"]))
    ).drop(decision_col)

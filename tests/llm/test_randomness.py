"""Check the randomness tests and false discovery rate cutoff against a Python reference. All tokens are synthetic."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise
from statistics import NormalDist

import pytest

from carespark.llm import secret_scan
from tests.llm.corpora import make_documents_df


def logistic_tail(z: float) -> float:
    return 1 / (1 + math.exp(min(1.5976 * z + 0.070566 * z**3, 200)))


def reference_p_value(token: str, tail=logistic_tail) -> float:
    alphabet = next(
        (symbols for symbols in secret_scan.ALPHABETS if set(token) <= set(symbols)),
        None,
    )
    if alphabet is None:
        return 0.0
    n, k = len(token), len(alphabet)

    def chi_square_p_value(categorize) -> float:
        observed = Counter(map(categorize, token))
        sizes = Counter(map(categorize, alphabet))
        statistic = sum(
            (observed[category] - n * size / k) ** 2 / (n * size / k)
            for category, size in sizes.items()
        )
        dof = len(sizes) - 1
        return tail(
            ((statistic / dof) ** (1 / 3) - 1 + 2 / (9 * dof))
            / math.sqrt(2 / (9 * dof))
        )

    lag_products = [
        a * b
        for a, b in pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in token)
    ]
    n_common, p_common = (
        sum(c.lower() in "etaoinshrdlcu" for c in text) / size
        for text, size in [(token, 1), (alphabet, k)]
    )
    p_values = [
        chi_square_p_value(str),
        chi_square_p_value(lambda symbol: (symbol.isdigit(), symbol.isupper())),
        2
        * tail(
            abs(2 * sum(product < 0 for product in lag_products) - (n - 1))
            / math.sqrt(n - 1)
        ),
        2 * tail(abs(sum(lag_products)) / ((k * k - 1) / 12) / math.sqrt(n - 1)),
        tail(
            (n_common - 0.5 - n * p_common) / math.sqrt(n * p_common * (1 - p_common))
        ),
    ]
    neg_log_sum = -sum(math.log(max(p, 1e-300)) for p in p_values)
    return math.exp(-neg_log_sum) * sum(
        neg_log_sum**i / math.factorial(i) for i in range(len(p_values))
    )


@pytest.fixture(scope="module")
def tokens() -> list[str]:
    """Return tokens of several lengths, sampled from each full alphabet and from subsets of it."""
    rng = random.Random(11)
    return [
        "".join(rng.choices(rng.sample(alphabet, len(alphabet) // divisor), k=length))
        for alphabet in secret_scan.ALPHABETS
        for length in (16, 24, 40, 70, 150)
        for divisor in (1, 1, 2, 3, 5)
    ]


def test_p_values_match_reference(spark, tokens):
    tokens_df = spark.createDataFrame(
        list(zip([*tokens, "fits+no_alphabet/at-all"])), "token string"
    )
    for token, p_value in tokens_df.selectExpr(
        "token", secret_scan.randomness_p_value("token")
    ).collect():
        assert p_value == pytest.approx(reference_p_value(token), rel=1e-4, abs=1e-200)
        assert p_value == pytest.approx(
            reference_p_value(token, lambda z: NormalDist().cdf(-z)), abs=0.01
        )


@pytest.mark.parametrize("rate", [0.01, 0.2])
def test_rejected_tokens_match_benjamini_hochberg_per_length_bucket(
    spark, tokens, rate
):
    quantized_p = {
        token: math.exp(
            math.ceil(8 * math.log(max(reference_p_value(token), 1e-300))) / 8
        )
        for token in tokens
    }
    random_tokens = set()
    for _, bucket in groupby(
        sorted(tokens, key=len), lambda token: len(token).bit_length()
    ):
        ranked = sorted(bucket, key=quantized_p.get)
        significant_ranks = [
            rank
            for rank, token in enumerate(ranked, 1)
            if quantized_p[token] <= rate * rank / len(ranked)
        ]
        random_tokens.update(ranked[max(significant_ranks, default=0) :])
    assert len(tokens) / 4 < len(random_tokens) < len(tokens) * 3 / 4
    for doc_id, spans in secret_scan.find_secrets(
        make_documents_df(spark, list(enumerate(tokens))), rate
    ).collect():
        full_match_kinds = {
            span.kind
            for span in spans
            if (span.start, span.end) == (0, len(tokens[doc_id]))
        }
        assert ("random" in full_match_kinds) == (
            tokens[doc_id] in random_tokens and "hex" not in full_match_kinds
        )
